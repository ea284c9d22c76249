"""The whole text pipeline on small documents; all texts and keys are made up for the test."""

import random

import corpus_pipeline
from tokenizers import Tokenizer

from tabaudit.llm import bpe


def test_pipeline_drops_copies_benchmarks_and_secrets(spark, tmp_path):
    draw = random.Random(8)
    words = {lang: ["".join(draw.choice(letters) for _ in range(draw.randint(3, 8))) for _ in range(300)]
             for lang, letters in (("en", "abcdefgh"), ("xx", "ijklmnop"))}

    def text(lang, n=80):
        return " ".join(draw.choice(words[lang]) for _ in range(n))

    docs = {i: (text(lang), lang) for i in range(60) for lang in [("en", "xx")[i % 2]]}
    item = text("en", 30)
    docs[100] = (docs[0][0] + " more", "en")
    docs[101] = (item, "en")
    docs[102] = (text("en") + " password=made0up1value " + text("en"), "en")
    docs[103] = (None, "en")
    docs[104] = ("12345 67890", None)
    rows = [(i, t, lang, "made-up") for i, (t, lang) in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item-1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not got.keys() & {100, 101, 103, 104}
    # The language model may reject a text of its own language only rarely.
    assert len(got.keys() & set(range(60))) >= 57 and 102 in got
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    for doc_id in got.keys() & set(range(60)):
        assert got[doc_id].n_tokens == len(tokenizer.encode(docs[doc_id][0], add_special_tokens=False).ids)
    assert got[102].n_tokens != len(tokenizer.encode(docs[102][0], add_special_tokens=False).ids)
