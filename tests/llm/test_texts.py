"""Text preparation jobs against brute force on small rows; all texts, keys and secrets here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabaudit.llm import archives, bpe, decontaminate, jaccard, language, neighbours, repeats, secret_scan, shards, urls

DOCS = "doc_id long, text string"


def test_bpe_equals_the_tokenizer(spark):
    draw = random.Random(5)
    odd = "aabbcdeehinorst'’.,!?-_ \t\n\x00\x1c\x85\xa0éÉßİΣς́日本語한국어🙂٣４Ǆ"
    texts = ["".join(draw.choice(odd) for _ in range(draw.randint(0, 40))) for _ in range(2000)]
    texts += [None, "", "a" * 5000, "x<|endoftext|>Y<|startoftext|>", "<|endoftext|", "don't stop. WORLD'S"]
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], f"{DOCS}, token_ids string")
    for row in bpe.encode_texts(docs, bpe.default_tokenizer()).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_repeated_strings(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice("ab") for _ in range(draw.randint(0, 60))) for _ in range(100)]
    texts += ["a" * 50, None, "", "é" * 20, "abcab" * 7, "abcab" * 7]
    data, length = [(text or "").encode() for text in texts], 16
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS), length)
    for row in found.collect():
        own = data[row.doc_id]
        gone = {at for i in range(len(own) - length + 1) if seen[own[i:i + length]] > 1 for at in range(i, i + length)}
        assert bytes(row.cut.kept) == bytes(b for i, b in enumerate(own) if i not in gone)
        assert (row.cut.n_removed, row.cut.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_near_copies(spark):
    draw = random.Random(7)
    texts = [None, "", "one two", "ONE\ttwo", "one two three four"]
    for size in (12, 40, 200, 400):
        for _ in range(6):
            base = [f"w{draw.randint(0, 5000)}" for _ in range(size)]
            for edits in (0, 1, 2, size // 60, size // 45, size // 35):
                copy = list(base)
                for _ in range(edits):
                    copy[draw.randrange(size)] = f"e{draw.random()}"
                texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in range(len(texts))}


def test_signatures_meet_for_every_similar_pair():
    draw = np.random.default_rng(2)
    for size in (7, 13, 30, 50, 90, 300, 1000):
        for _ in range(60):
            base = draw.integers(0, 2**63, size, np.uint64)
            edits = int(size * 15 / 185)
            other = np.concatenate((base[edits:], draw.integers(0, 2**63, edits, np.uint64)))
            if edits:
                assert np.intersect1d(jaccard.signatures(np.unique(base), 85, jaccard.Choices()), jaccard.signatures(np.unique(other), 85, jaccard.Choices())).size


def test_signatures_of_long_texts_meet_and_stay_few():
    draw = np.random.default_rng(6)
    for size in (60, 400, 3000, 20_000):
        for _ in range(10):
            base = draw.integers(0, 2**63, size, np.uint64)
            other = np.concatenate((base[size // 9:], draw.integers(0, 2**63, size // 9, np.uint64)))
            found = jaccard.signatures(np.unique(base), 80, jaccard.Choices())
            assert np.intersect1d(found, jaccard.signatures(np.unique(other), 80, jaccard.Choices())).size and len(found) < 4 * size


def test_cleaning_keeps_one_of_two_texts_with_four_fifths_in_common(spark):
    text = lambda name, more: " ".join([f"{name}{i}" for i in range(200)] + [f"new{name}{i}" for i in range(more)])
    # Of 196 + more five-word shingles, 196 are common: 0.82 and 0.79.
    docs = spark.createDataFrame([(1, text("a", 0)), (2, text("a", 43)), (3, text("b", 0)), (4, text("b", 52))], DOCS)
    assert sorted(row.doc_id for row in jaccard.keep_one_of_near_copies(docs).collect()) == [1, 3, 4]


def test_cleaning_loses_no_text_where_ids_are_repeated_or_null(spark):
    rows = [(1, "one text"), (1, "another text"), (1, "one text"), (None, "third text"), (None, "Third  text"), (None, "one text"), (None, "fourth text"),
            (6, "fifth text"), (5, "fifth text"), (None, "fifth text"), (7, ""), (7, ""), (None, None)]
    found = [(row.doc_id, (row.text or "").lower().split()) for row in jaccard.keep_one_of_near_copies(spark.createDataFrame(rows, DOCS)).collect()]
    want = [(1, "one text"), (1, "another text"), (None, "third text"), (None, "fourth text"), (5, "fifth text"), (7, ""), (7, ""), (None, "")]
    assert sorted(found, key=str) == sorted(((key, text.split()) for key, text in want), key=str)


def test_decontamination(spark):
    item = " ".join(f"q{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "short Item"), (3, None), (None, "no id")], "item_id long, text string")
    rows = [(1, item.upper()), (2, " ".join(item.split()[:12])), (3, "a short-item! b"), (4, None), (5, "x " * 600 + item + " y"), (6, "no id")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.passages for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].items, found[i].contaminated) for i in range(1, 7)] == [
        (20, 20, ["1"], True), (12, 0, [], False), (4, 2, ["2"], True), (0, 0, [], False), (621, 20, ["1"], False), (2, 2, [], True)]
    kept = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, benchmark).collect()}
    assert kept == {2: rows[1][1], 4: None, 5: "x " * 600 + " y"}


def test_secrets_are_scanned_once_and_found_everywhere(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    secret = "é password: abcdef1 AKIA" + "Q" * 16 + " " + "0f" * 12 + " token=abc"
    docs = spark.createDataFrame([(1, secret), (2, secret), (2, secret), (3, None), (4, "password=token: abcdefgh")], DOCS)
    spans = [(2, "assign:1", 19), (20, "access:1", 40), (41, "hex:1", 65)]
    for _ in range(2):
        found = secret_scan.scan_versions(docs, ledger).collect()
        assert sorted((r.doc_id, [tuple(x) for x in r.findings]) for r in found) == [(1, spans), (2, spans), (2, spans), (3, []), (4, [])]
    assert spark.read.parquet(ledger).count() == 3
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, ledger).collect()}
    assert clean[1] == "é [secret] [secret] [secret] token=abc" and clean[3] is None


def test_url_rules(spark):
    rules = spark.createDataFrame(urls.RULES, "host string, path string, action string")
    links = ["http://a.NET/x?y", "https://example.net/en/1#t", "http://m.example.net/fr/", "http://net", "no scheme", None, "http://xnet/", "s://example.com:80/de/", "s://w.example.com/de/"]
    found = urls.judge_urls(spark.createDataFrame([(u,) for u in links * 2], "url string"), rules, sweeps=3).collect()
    want = {links[0]: ("net/", "block"), links[1]: ("example.net/en/", "allow"), links[2]: ("net/", "block"), links[8]: ("example.com/de/", "block")}
    assert len(found) == 18
    assert all((r.judged.rule, r.judged.verdict) == want.get(r.url, (None, "allow")) for r in found)
    assert {r.judged.host for r in found if r.url in (None, "no scheme")} == {""}


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/ü\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "x" * 200_000)]
    written = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "files"))
    found = {int(re.search(r"\d+", r.headers["WARC-Record-ID"])[0]): r for r in archives.read_archives(written).collect()}
    assert {i: found[i].headers["WARC-Type"] for i in found} == {1: "response", 3: "revisit", 2: "response", 4: "revisit", 5: "response"}
    assert found[3].url == rows[0][1] and bytes(found[1].content).decode() == "<p>é</p>" and len(found[5].content) == 200_000
    assert found[3].headers["WARC-Refers-To"] == "<urn:page:1>"


def test_shards_are_even_and_gapless(spark):
    draw = random.Random(1)
    rows = [(i, draw.randint(1, 100), draw.randint(0, 99)) for i in range(3000)] + [(i, 50, 7) for i in range(3000, 4500)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, group long").withColumn("tie", F.col("group") * 4096 + F.pmod(F.xxhash64("doc_id"), F.lit(4096)))
    found = shards.shard_rows(docs, {"size": F.col("size"), "group": F.col("group")}, 5).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 4500 and len(sizes) == 5 and sizes.max() - sizes.min() < 0.01 * sizes.sum()
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard")["slot"])
    assert shards.shard_rows(docs.limit(0), {"size": F.col("size")}, 4).count() == 0


def test_neighbours_find_most_of_the_nearest(spark):
    draw = np.random.default_rng(4)
    vectors = [[float(x) for x in row] for row in draw.normal(size=(400, 8))] + [[1.0] * 8] * 60
    rows = list(enumerate(vectors)) + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    own, hits = np.array(vectors), 0
    for query, part in found.groupby("query_id"):
        scores = own @ own[query]
        scores[query] = -np.inf
        hits += len(set(part.vec_id) & set(np.lexsort((np.arange(len(own)), -scores.round(9)))[:10].tolist()))
        assert part.sort_values("rank").score.is_monotonic_decreasing and len(part) == 10
    assert hits >= 0.9 * len(found) and found.query_id.nunique() == 23


def test_language_accuracy_and_rejection(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    held = found[found.held_out]
    assert (held.lang == held.lang_pred).mean() > 0.97 and found.score.between(0, 1).all()
    model = language.CentroidModel(np.ones(language.DIMENSIONS), np.eye(1, language.DIMENSIONS), ["en"], np.array([0.0]))
    assert model.predict([b"", b"12 !", b"ab"])["lang"].tolist() == ["und", "und", "en"]


def test_far_texts_are_rejected_although_labelled_texts_are_empty(spark):
    draw = random.Random(8)
    words = "the quick brown fox jumps over a lazy dog while seven other animals watch from their hill".split()
    rows = [(i, " ".join(draw.choices(words, k=30)), "en") for i in range(30)] + [(30, "", "en"), (31, "a", "en"), (32, "12 !", "en"), (33, "\u212a", "en")]
    model = language.fit_languages(spark.createDataFrame(rows, f"{DOCS}, lang string"))
    assert len(model.languages) == language.CENTROIDS and (model.floors > 0.05).all()
    assert model.predict(["日本語の文章".encode(), rows[0][1].encode()])["rejected"].tolist() == [True, False]


@pytest.mark.parametrize("job", [jaccard.near_copies, repeats.remove_repeats])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], DOCS)).count() == 0
