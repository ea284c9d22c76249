"""Phrases that a corpus repeats more than their parts would suggest, from suffix subtrees built in parallel.

The suffixes of all texts, cut off after a few words, form one tree whose nodes are phrases.  It is too
large for one machine, so it is partitioned vertically: two-word prefixes are counted first and packed into
groups whose suffixes fit a memory budget, and every group's subtrees are built on their own.  There a
phrase's count is the total of the leaves below its node.  As no phrase is more frequent than its parts,
suffixes end where a word or pair of words is already too rare.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.llm.bitmaps import bitmap_of, may_hold
from tabaudit.llm.texts import utf8_blocks
from tabaudit.llm.windows import WindowHashes, mixed
from tabaudit.session import materialize

LONGEST = 4
#: Occurrences that make a phrase a candidate.
LEAST = 30
#: A candidate goes if a longer one around it has at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
UNKNOWN = "und"
#: Suffixes in one group of subtrees, about.
GROUP_SUFFIXES = 1_000_000
SLOT_BITS = 12
#: Different phrases that a task keeps counting before it passes them on.
COUNTED = 1_500_000
ODD = np.uint64(0x9E3779B97F4A7C15)
BREAK, SPACE = 10, 32
#: Lower case for A-Z; a space or tab parts words, and punctuation and line ends part pieces.
WORD_BYTES = bytes(SPACE if b in b" \t" else BREAK if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
COUNTS = "phrase long, n long, lang string, word string"


def longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of phrases with one more word."""
    return mixed(phrase * ODD + word)


def language_key(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode())


class Tally:
    """Rows of (hash, count, anything else), added up by hash."""

    def __init__(self, width: int):
        self.width, self.parts, self.size = width, [], 0

    def add(self, rows: np.ndarray) -> None:
        self.parts.append(summed(rows))
        self.size += len(self.parts[-1])
        if self.size > COUNTED and len(self.parts) > 1:
            self.parts = [summed(np.concatenate(self.parts))]
            self.size = len(self.parts[0])

    def full(self) -> bool:
        return len(self.parts) == 1 and self.size > COUNTED // 2

    def drain(self, chunk: int = 200_000) -> Iterator[np.ndarray]:
        rows = summed(np.concatenate(self.parts or [np.zeros((0, self.width), np.uint64)]))
        self.parts, self.size = [], 0
        for at in range(0, len(rows), chunk):
            yield rows[at:at + chunk]


def summed(rows: np.ndarray) -> np.ndarray:
    """One row for each hash (column 0) with the sum of the counts (column 1)."""
    if not len(rows):
        return rows
    order = np.argsort(rows[:, 0], kind="stable")
    keys = rows[order, 0]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    out = rows[order[first]]
    out[:, 1] = np.add.reduceat(rows[order, 1], first)
    return out


class Words:
    """The words of a block of texts: hashes that differ by language, and how many words the piece still has from each on."""

    def __init__(self, texts: list[bytes], keys: np.ndarray, hashes: WindowHashes):
        self.data = b"\n".join(texts).translate(WORD_BYTES)
        codes = np.frombuffer(self.data, np.uint8)
        inside = np.concatenate(([False], (codes != SPACE) & (codes != BREAK), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), self.start, side="right")
        prefixes = hashes.prefixes(self.data)
        self.hash = mixed(hashes.between(prefixes, self.start, self.end) + keys[self.text])
        piece = np.searchsorted(np.flatnonzero(codes == BREAK), self.start)
        last = np.searchsorted(piece, piece, side="right")
        self.left = last - np.arange(len(piece))

    def spelled(self, at: int) -> str:
        return self.data[self.start[at]:self.end[at]].decode()


def blocks(batches: Iterator[pd.DataFrame], hashes: WindowHashes) -> Iterator[tuple[list[str], np.ndarray, Words]]:
    """The languages of each block's texts, their keys, and the words."""
    for batch in batches:
        langs, at = [lang if isinstance(lang, str) else UNKNOWN for lang in batch["lang"]], 0
        for texts in utf8_blocks(batch["text"]):
            own = langs[at:at + len(texts)]
            known = {lang: language_key(lang) for lang in set(own)}
            keys = np.array([known[lang] for lang in own], np.uint64)
            yield own, keys, Words(texts, keys, hashes)
            at += len(texts)


def columns_of(rows: np.ndarray) -> pd.DataFrame:
    values = rows.view(np.int64)
    return pd.DataFrame({"phrase": values[:, 0], "n": values[:, 1], "lang": None, "word": None})


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of single words; the key of a language, its empty phrase, counts all its words."""
    tally, hashes = Tally(2), WindowHashes()
    for _, keys, words in blocks(batches, hashes):
        every = np.concatenate((words.hash, keys[words.text]))
        tally.add(np.stack((every, np.ones_like(every)), axis=1))
        if tally.full():
            yield from map(columns_of, tally.drain())
    yield from map(columns_of, tally.drain())


def count_pairs(frequent: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts of pairs of frequent words, and the spelling (with count 0) of every frequent word and language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally, hashes, told = Tally(2), WindowHashes(), np.zeros(0, np.uint64)
        for langs, keys, words in blocks(batches, hashes):
            common = may_hold(frequent, words.hash)
            at = np.flatnonzero(common[:-1] & common[1:] & (words.left[:-1] > 1))
            pairs = longer(words.hash[at], words.hash[at + 1])
            tally.add(np.stack((pairs, np.ones_like(pairs)), axis=1))
            found, first = np.unique(words.hash[common], return_index=True)
            new = ~np.isin(found, told)
            places = np.flatnonzero(common)[first[new]]
            roots = {lang: int(key) for lang, key in zip(langs, keys.view(np.int64))}
            yield pd.DataFrame({"phrase": [*roots.values(), *found[new].view(np.int64).tolist()], "n": 0,
                                "lang": [*roots, *(langs[t] for t in words.text[places])],
                                "word": [*[""] * len(roots), *map(words.spelled, places)]})
            told = np.union1d(told, found) if len(told) < COUNTED else found
            if tally.full():
                yield from map(columns_of, tally.drain())
        yield from map(columns_of, tally.drain())

    return count


class Groups:
    """Which group a suffix belongs to, by its two-word prefix or, where that alone passes the budget, by its first three words."""

    def __init__(self, slots: np.ndarray, heavy: np.ndarray, budget: int):
        group, filled = np.zeros(len(slots), np.int64), 0
        for slot, n in enumerate(slots.tolist()):
            group[slot] = group[slot - 1] if slot else 0
            if filled and filled + n > budget:
                group[slot] += 1
                filled = 0
            filled += n
        self.group, self.heavy = group, np.sort(heavy)

    def of(self, pairs: np.ndarray, triples: np.ndarray) -> np.ndarray:
        prefix = np.where(np.isin(pairs, self.heavy), triples, pairs)
        return self.group[(prefix >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]


def cut_suffixes(frequent: np.ndarray, groups: Groups) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """All suffixes of up to ``LONGEST`` words whose neighbouring words are frequent pairs, with their counts and groups."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally, hashes = Tally(3 + LONGEST), WindowHashes()
        for _, _, words in blocks(batches, hashes):
            size = len(words.hash)
            if size < 2:
                continue
            pairs = longer(words.hash[:-1], words.hash[1:])
            common = np.concatenate((may_hold(frequent, pairs) & (words.left[:-1] > 1), np.zeros(LONGEST, bool)))
            at = np.flatnonzero(common)
            own = [words.hash[at], words.hash[at + 1]]
            phrase, goes_on = pairs[at], np.ones(len(at), bool)
            triples = phrase
            for more in range(2, LONGEST):
                goes_on = goes_on & common[at + more - 1]
                word = np.where(goes_on, words.hash[np.minimum(at + more, size - 1)], np.uint64(0))
                phrase = np.where(goes_on, longer(phrase, word), phrase)
                triples = phrase if more == 2 else triples
                own.append(word)
            group = groups.of(pairs[at], triples).astype(np.uint64)
            tally.add(np.stack((phrase, np.ones_like(phrase), group, *own), axis=1))
            if tally.full():
                yield from map(suffix_rows, tally.drain())
        yield from map(suffix_rows, tally.drain())

    return cut


def suffix_rows(rows: np.ndarray) -> pd.DataFrame:
    values = rows.view(np.int64)
    return pd.DataFrame({"group": values[:, 2], "n": values[:, 1], **{f"w{i}": values[:, 3 + i] for i in range(LONGEST)}})


def subtree(least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Builds one group's subtrees and returns their nodes of two words and more with the totals of their leaves.

    Pairs whose suffixes are spread over groups have part of their total in each, so pairs are all returned.
    """

    def build(leaves: pd.DataFrame) -> pd.DataFrame:
        words = np.stack([leaves[f"w{i}"].to_numpy(np.int64).view(np.uint64) for i in range(LONGEST)])
        order = np.lexsort(words[::-1])
        words, n = words[:, order], leaves["n"].to_numpy(np.int64)[order]
        new = np.concatenate(([True], (words[0, 1:] != words[0, :-1])))
        phrase, out = words[0], []
        for depth in range(1, LONGEST):
            new[1:] |= words[depth, 1:] != words[depth, :-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            phrase = longer(phrase, words[depth])
            kept = (words[depth, first] != 0) & ((total >= least) | (depth == 1))
            at = first[kept]
            spelled = [words[i, at].view(np.int64) if i <= depth else np.zeros(len(at), np.int64) for i in range(LONGEST)]
            out.append(pd.DataFrame({"phrase": phrase[at].view(np.int64), "size": depth + 1, "n": total[kept],
                                     **{f"w{i}": spelled[i] for i in range(LONGEST)}}))
        return pd.concat(out, ignore_index=True)

    return build


def part_hashes(phrases: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every phrase its cuts (first and last part), and the shorter phrases inside it."""
    for rows in phrases:
        words = [rows[f"w{i}"].to_numpy(np.int64).view(np.uint64) for i in range(LONGEST)]
        size, spans = rows["size"].to_numpy(), {}
        for start in range(LONGEST):
            spans[start, start + 1] = words[start]
            for end in range(start + 2, LONGEST + 1):
                spans[start, end] = longer(spans[start, end - 1], words[end - 1])
        for n in range(2, LONGEST + 1):
            own = size == n
            for (start, end), part in spans.items():
                if own.any() and end <= n and end - start < n:
                    yield pd.DataFrame({"phrase": rows["phrase"][own], "a": rows["n"][own], "start": start, "end": end, "size": n, "part": part[own].view(np.int64)})


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP, text: str = "text", lang: str = "lang",
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: lang, rank, phrase, a, l, r, n and score.

    a counts the phrase, n all words of the language.  Cut in two, a phrase scores 2,000,000 a / (l + r), where l and r
    count the parts; the lowest-scoring cut counts.  A phrase that mostly occurs inside a longer one is left out.
    Null and empty texts have no words, a null language is ``und``, and repeated rows count each time.  Only ``text`` and
    ``lang`` are read, so other columns do not matter.  Phrases are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    add_up = lambda rows: rows.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = materialize(add_up(texts.mapInPandas(count_words, COUNTS)), spark, "words")
    counted = materialize(texts.mapInPandas(count_pairs(filter_of(words)), COUNTS).groupBy("phrase", "lang", "word").agg(F.sum("n").alias("n")), spark, "pairs")
    names = materialize(counted.where("lang is not null").select("phrase", "lang", "word").join(words, "phrase"), spark, "names")
    pairs = counted.where(F.col("lang").isNull() & (F.col("n") >= least)).select("phrase", "n")

    slot = F.shiftrightunsigned("phrase", 64 - SLOT_BITS)
    slots, heavy = np.zeros(1 << SLOT_BITS, np.int64), pairs.where(F.col("n") > group_suffixes)
    for row in pairs.groupBy(slot.alias("slot")).agg(F.sum(F.least("n", F.lit(group_suffixes))).alias("n")).collect():
        slots[row.slot] = row.n
    groups = Groups(slots, np.array([row.phrase for row in heavy.collect()], np.int64).view(np.uint64), group_suffixes)
    keys = ", ".join(f"w{i} long" for i in range(LONGEST))
    suffixes = texts.mapInPandas(cut_suffixes(filter_of(pairs), groups), f"group long, n long, {keys}")
    nodes = suffixes.groupBy("group").applyInPandas(subtree(least), f"phrase long, size int, n long, {keys}")
    own = [f"w{i}" for i in range(LONGEST)]
    phrases = materialize(nodes.groupBy("phrase", "size", *own).agg(F.sum("n").alias("n")).where(F.col("n") >= least), spark, "phrases")

    parts = materialize(phrases.mapInPandas(part_hashes, "phrase long, a long, start int, end int, size int, part long"), spark, "parts")
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    inner = parts.where("end - start > 1").groupBy(F.col("part").alias("phrase")).agg(F.max("a").alias("longest"))
    counts = phrases.select(F.col("phrase").alias("part"), "n").unionByName(words.select(F.col("phrase").alias("part"), "n"))
    sides = parts.where("start = 0 or end = size").join(counts, "part")
    cut = F.when(F.col("start") == 0, F.col("end")).otherwise(F.col("start"))
    cuts = sides.groupBy("phrase", "a", cut.alias("cut")).agg(
        F.max(F.when(F.col("start") == 0, F.col("n"))).alias("l"), F.max(F.when(F.col("start") > 0, F.col("n"))).alias("r"))
    score = F.expr("cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as long)")
    best = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select("phrase", "a", "best.*")
    free = best.join(inner, "phrase", "left").where(F.col("longest").isNull() | (exact("longest") * 100 < exact("a") * ABSORBED_PERCENT))

    named = names.select(F.col("phrase").alias("w0"), "lang")
    ranked = free.join(phrases.select("phrase", "size", *own), "phrase").join(named, "w0")
    by = [F.desc("score"), F.desc("a")]
    # First within parts of a language, then across them, so no task ranks a whole language.
    for keyed in (["lang", F.pmod("phrase", F.lit(64))], ["lang"]):
        ranked = ranked.withColumn("place", F.rank().over(Window.partitionBy(*keyed).orderBy(*by))).where(F.col("place") <= top)
    ranked = materialize(ranked, spark, "ranked")
    spelled = ranked.select("phrase", F.posexplode(F.array(*own)).alias("at", "key")).where("key != 0").join(
        names.select(F.col("phrase").alias("key"), "word"), "key")
    texts_of = spelled.groupBy("phrase").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("text"))
    totals = names.where("word = ''").select("lang", F.col("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(*by, "text")
    out = ranked.join(texts_of, "phrase").join(F.broadcast(totals), "lang").withColumn("rank", F.row_number().over(order).cast("long"))
    return out.where(F.col("rank") <= top).select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", F.col("total").alias("n"), "score")


def filter_of(rows: DataFrame) -> np.ndarray:
    """A bitmap of the phrases in ``rows``, with 16 slots for each up to a size of 32 MB."""
    bits = min(28, max(16, math.ceil(math.log2(16 * rows.count() + 1))))
    return bitmap_of(rows, F.col("phrase"), bits)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language in ``documents``."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
