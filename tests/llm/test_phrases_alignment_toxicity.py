"""Phrase mining and token alignment against brute force, and toxicity on held-out rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabaudit.llm import alignment, collocations, toxicity


def all_phrases(rows, least, top):
    """Every language's phrases by counting all runs of one to four words."""
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            found[lang].update(tuple(own[i:i + k]) for i in range(len(own)) for k in range(1, 5) if i + k <= len(own))
    out = []
    for lang, count in found.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * phrases[p[i:j]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("group_suffixes", [30, 1_000_000])
def test_phrases_equal_brute_force(spark, group_suffixes):
    draw = random.Random(11)
    vocabulary = ["a", "b", "É", "new", "York", "don't", "\x01", "x-y", "日本"]
    lines = [" ".join(draw.choices(vocabulary, weights=[9, 5, 1, 3, 3, 1, 1, 1, 1], k=draw.randint(0, 30))) for _ in range(300)]
    rows = [(draw.choice(", ; ! \n \t  ".split(" ")).join(draw.sample(lines, 3)), draw.choice(["en", "fr", None])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), ("...", None), ("New york " * 400, "de"), ("single", "xx")] + rows[:20]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, phrase string, n int")
    got = collocations.mine_phrases(docs, least=5, top=40, group_suffixes=group_suffixes).collect()
    assert sorted(map(tuple, got)) == all_phrases(rows, 5, 40)


def test_document_phrases_and_an_empty_table(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, collocations.document_phrases(spark, odd_dir).collect())) == all_phrases(rows, 30, 2000)
    assert collocations.mine_phrases(spark.createDataFrame([], "text string, lang string")).isEmpty()


class Reference:
    """Both tokenizers by other libraries and, for the byte-level one, another file than the job's."""

    def __init__(self, folder):
        self.a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = plain + [b for b in range(256) if b not in plain]
        characters = [chr(b) for b in plain] + [chr(256 + i) for i in range(256 - len(plain))]
        byte_of = dict(zip(characters, shown))
        self.bytes_a = {i: bytes(byte_of.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}

    def bytes_b(self, i):
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def groups(self, text):
        if not text:
            return []
        a, b, whole = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text), (" " + text).encode()
        if b"".join(map(self.bytes_a.get, a)) != whole or b"".join(map(self.bytes_b, b)) != whole:
            return []
        out, i, j, at, to = [], 0, 0, 0, 0
        while i < len(a):
            own = ([], [])
            while True:
                if at <= to:
                    own[0].append(a[i])
                    at += len(self.bytes_a[a[i]])
                    i += 1
                else:
                    own[1].append(b[j])
                    to += len(self.bytes_b(b[j]))
                    j += 1
                if at == to:
                    break
            out.append(own)
        return out


def aligned(rows, folder):
    tokenizers = Reference(folder)
    groups = [(key, tokenizers.groups(text)) for key, text in rows]
    links = [[(a, b) for left, right in own for a in left for b in right] for _, own in groups]
    held = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    out = []
    for (key, own), pairs in zip(groups, links):
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        out.append((key, sum(len(left) for left, _ in own), sum(len(right) for _, right in own), len(own), len(pairs),
                    sum(held[pair] == most[pair[0]] for pair in pairs), sum(held[pair] for pair in pairs),
                    hashlib.sha256(text.encode()).hexdigest() if own else ""))
    return sorted(out, key=str)


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 3000)
    draw = random.Random(2)
    odd = list("aabehinorstu  .,'é日🙂\n\t\x00=_") + ["<|endoftext|>", "</s>", "▁", "ing ", " the "]
    rows = [(i, "".join(draw.choices(odd, k=draw.randint(0, 60)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "=" * 3000), (403, " " * 700), (None, "the thing"), (1, rows[1][1]), (404, "word " * 2000)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, chunk string")
    got = alignment.align_tokens(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert sorted(map(tuple, got), key=str) == aligned(rows, os.environ["TOKENIZER_DIR"])
    assert alignment.align_tokens(docs.limit(0), os.environ["TOKENIZER_DIR"]).isEmpty()


def test_overlaps_share_bytes():
    product = alignment.tokens_by_bytes(alignment.np.array([2, 3])).times(alignment.tokens_by_bytes(alignment.np.array([1, 3, 1])).transposed())
    assert [*zip(product.rows(), product.columns, product.values)] == [(0, 0, 1), (0, 1, 1), (1, 1, 2), (1, 2, 1)]


def test_toxic_words_are_found_in_held_out_rows(spark):
    draw = random.Random(6)
    mild = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(400)]
    rude = ["grumblix", "snarkol", "vexomere", "vexominu"]
    rows = []
    for i in range(900):
        words, toxic = draw.choices(mild, k=draw.randint(20, 80)), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(rude))
        rows.append((i, " ".join(words) + ".", toxic))
    # A beginning that is known tells a new word; letters of several bytes move no offsets.
    rows += [(900, "İ é 日本. Grumblix vexomera", None), (901, None, None), (902, "", None), (903, "clean " * 3000, None)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text, _ in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 != 1"))
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    wrong = sum((found[i].score >= toxicity.THRESHOLD) != toxic for i, _, toxic in rows[:900] if i % 3 == 1)
    assert wrong <= 6
    text = rows[900][1]
    assert [text[s.start:s.end] for s in found[900].spans] == ["Grumblix vexomera"]
    assert max(found[i].score for i in (901, 902, 903)) < 0.1 and all(0 <= f.score <= 1 for f in found.values())


def test_toxicity_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, None), (None, 1)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r.toxicity.score < 0.1 for r in toxicity.score_toxicity(docs, model).collect())


def test_document_toxicity_covers_every_document(spark, small_dir):
    rows = toxicity.document_toxicity(spark, small_dir)
    assert rows.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    assert rows.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert rows.where((F.col("predicted") == 1) != (F.col("score") >= 0.7)).isEmpty()
