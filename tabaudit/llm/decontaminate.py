"""Benchmark passages in training documents, found with a generalised suffix automaton.

All benchmark items go into one automaton over words.  A document's words are streamed through
it; the length of the longest match that ends at each word tells which passages have just ended.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabaudit.llm.texts import utf8_blocks
from tabaudit.session import materialize

#: Maps a UTF-8 byte to itself in lower case if it belongs to a word, else to a space.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
WINDOW = 13
COVERAGE = 0.05
#: UTF-8 bytes of items in one automaton; a larger benchmark takes several passes over the documents.
AUTOMATON_BYTES = 32_000_000
FOUND = "n_words long, spans array<int>, items array<string>"


class PassageAutomaton:
    """The words of all items, and the passages to look for: ``window`` words, or a shorter item's all."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, [self.ids.setdefault(w, len(self.ids)) for w in (text or "").encode().translate(WORD_BYTES).split()]) for name, text in items]
        for _, words in texts:
            state = 0
            for word in words:
                state = self.extend(state, word)
        own: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        self.shortest, pairs = window, set()
        for name, words in texts:
            size = min(window, len(words))
            pairs.update(zip(words, words[1:]))
            self.shortest = min(self.shortest, size or window)
            for at in range(len(words) - size + 1 if size else 0):
                state = 0
                for word in words[at:at + size]:
                    state = self.next[state][word]
                own[state][size].add(name)
        self.passages: dict[int, list[tuple[int, set]]] = {}
        for state in sorted(range(len(self.link)), key=self.length.__getitem__):
            found = self.passages.get(self.link[state], []) + list(own[state].items() if state in own else [])
            if found:
                self.passages[state] = found
        self.pair_bits = np.zeros(1 << 22, bool)
        if pairs:
            self.pair_bits[self.pair_slots(*np.array(list(pairs), np.int64).T)] = True

    @staticmethod
    def pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 1_000_003 + right) & ((1 << 22) - 1)

    def extend(self, last: int, word: int) -> int:
        """Adds ``word`` after the text that ends in state ``last``; returns the state of the longer text."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None
        if known is None:
            new = self.add(self.length[last] + 1, {})
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last < 0:
                self.link[new] = 0
                return new
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[new] = known
                return new
        split = self.add(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = split
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = split
            last = self.link[last]
        if new is None:
            return split
        self.link[new] = split
        return new

    def add(self, length: int, following: dict[int, int], link: int = 0) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def stretches(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of the document that may hold a passage: each pair of neighbours occurs in some item."""
        if self.shortest == 1:
            fits, more = words >= 0, 0
        else:
            fits, more = (words[:-1] >= 0) & (words[1:] >= 0), 1
            fits &= self.pair_bits[self.pair_slots(words[:-1], words[1:])]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], fits, [False])).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            if end - start + more >= self.shortest:
                yield int(start), int(end) + more

    def search(self, data: bytes) -> tuple[int, np.ndarray, set]:
        """Number of words, which of them lie in a passage, and the items whose passages occur."""
        found = data.translate(WORD_BYTES).split()
        words = np.fromiter(map(self.ids.get, found, repeat(-1)), np.int64, len(found))
        hit, items = np.zeros(len(words), bool), set()
        for start, end in self.stretches(words):
            state = length = 0
            for at, word in enumerate(words[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                for size, names in self.passages.get(state, ()):
                    if size <= length:
                        hit[at - size:at] = True
                        items |= names
        return len(words), hit, items


def spans_of(hit: np.ndarray) -> np.ndarray:
    """Starts and ends, in turn, of the runs of True."""
    return np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))


def passage_finder(items: list[tuple[str | None, str | None]], window: int) -> Callable[..., Column]:
    """A column function of the text and what was found before (or null); it returns FOUND."""

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        automaton = PassageAutomaton(items, window)
        for texts, before in batches:
            rows, earlier = [], zip(before["spans"], before["items"])
            for block in utf8_blocks(texts):
                for data in block:
                    n, hit, names = automaton.search(data)
                    spans, more = next(earlier)
                    for start, end in np.reshape(spans if spans is not None else [], (-1, 2)).astype(int):
                        hit[start:end] = True
                    names = {name for name in names if name is not None}.union(more if more is not None else ())
                    rows.append((n, spans_of(hit), sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return find.asNondeterministic()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE,
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``passages``: n_words, spans, items, n_hit and contaminated.

    ``spans`` holds the first word and the word after the last of each stretch that occurs in the
    benchmark, in turn.  ``contaminated`` means that these hold at least ``coverage`` of the words.
    A null or empty text has no words and is clean; an item without words is never found; one
    without an id marks words but is not listed.  A column of ``docs`` named ``passages`` is replaced.

    The benchmark is split so that one automaton stays within AUTOMATON_BYTES; with more than one,
    the documents are written after each pass, so no task holds two.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    passes = 1 + size // AUTOMATON_BYTES
    out = docs.withColumn("passages", F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    for turn in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64(item_text), F.lit(passes)) == turn)
        items = [tuple(row) for row in part.select(F.col(item_id).cast("string"), item_text).distinct().collect()]
        out = out.withColumn("passages", passage_finder(items, window)(F.col(text), F.col("passages")))
        if passes > 1:
            out = materialize(out, docs.sparkSession, "decontaminate")
    hits = F.aggregate("passages.spans", F.struct(F.lit(0).alias("sum"), F.lit(-1).alias("sign")),
                       lambda acc, at: F.struct((acc["sum"] + acc["sign"] * at).alias("sum"), (-acc["sign"]).alias("sign")))["sum"]
    out = out.withColumn("passages", F.col("passages").withField("n_hit", hits.cast("long")))
    share = F.col("passages.n_hit") >= F.lit(coverage).cast("decimal(10,6)") * F.col("passages.n_words")
    return out.withColumn("passages", F.col("passages").withField("contaminated", (F.col("passages.n_hit") > 0) & share))


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The text without the stretches of words that ``find_passages`` lists; null stays null."""

    def cut(text: str, edges: np.ndarray) -> str:
        data, kept, done = text.encode(), [], 0
        words = [match.span() for match in WORD.finditer(data)]
        for start, end in np.reshape(edges, (-1, 2)):
            kept.append(data[done:words[start][0]])
            done = words[end - 1][1]
        return b"".join([*kept, data[done:]]).decode()

    return pd.Series([None if t is None else cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without contaminated rows; shorter benchmark passages are cut out of the others' text.

    Texts without any passage stay as they are, null and empty ones included.
    """
    found = find_passages(docs, benchmark, window, coverage).where(~F.col("passages.contaminated"))
    hit = F.col("passages.n_hit") > 0
    # Spark runs Python functions on every row, so untouched texts are kept from it by a null.
    clean = F.coalesce(without_spans(F.when(hit, F.col("text")), "passages.spans"), "text")
    return found.withColumn("text", clean).select(docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of words, of words in benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        "passages.contaminated")
