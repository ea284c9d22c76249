"""Removal of long strings that occur more than once, in any text or twice in one.

Suffixes are sampled: of every ``length`` bytes that a text holds, the least of some hashes within picks
one suffix, so equal strings pick equal ones.  New batches get a sorted run of their suffixes'
fingerprints, which is merged with the runs of earlier batches to find long matches; runs of equal
size are merged into one, so there are few.  Around matching suffixes, strings are then compared by
hashes of all their windows, which gives the exact bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.llm.bitmaps import bitmap_of, may_hold
from tabaudit.llm.texts import utf8_blocks
from tabaudit.llm.windows import WindowHashes, mixed, window_anchors
from tabaudit.session import materialize

LENGTH = 400
#: Leading bytes of a suffix that its fingerprint covers, as a share of the length.
PREFIX_SHARE = 0.625
FILTER_BITS = 26
BATCHES = 2


def sampled_suffixes(hashes: WindowHashes, data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that pick the same suffix: first window, number, fingerprint, hash of the whole, and all windows' prefixes."""
    prefixes = hashes.prefixes(data)
    prefix = max(1, int(length * PREFIX_SHARE))
    marks = hashes.windows(prefixes, prefix)
    picked = window_anchors(marks, length - prefix + 1)
    start = np.flatnonzero(np.diff(picked, prepend=-1))
    end = np.append(start[1:], len(picked))
    whole = mixed(hashes.between(prefixes, start, end - 1 + length) + (picked[start] - start).astype(np.uint64))
    return start, end - start, marks[picked[start]], whole, prefixes


def suffix_column(fields: str, length: int, rows_of: Callable[..., list], copies: int) -> Callable[..., Column]:
    """From text and its hash to what ``rows_of`` makes of its suffixes; of equal texts only the first ``copies`` in a task count."""

    @F.pandas_udf(f"array<{fields}>")
    def sample(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes, seen = WindowHashes(), {}
        for texts, names in batches:
            out, name = [], iter(names)
            for block in utf8_blocks(texts):
                for data in block:
                    own = next(name)
                    if len(data) >= length:
                        seen[own] = seen.get(own, 0) + 1
                    out.append(rows_of(hashes, *sampled_suffixes(hashes, data, length)) if len(data) >= length and seen[own] <= copies else [])
            yield pd.Series(out, dtype=object)

    return sample.asNondeterministic()


class SuffixRuns:
    """Sorted runs of fingerprints; merging equal sizes keeps their number logarithmic in that of the batches."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.runs: list[tuple[int, DataFrame]] = []

    def add(self, marks: DataFrame) -> DataFrame:
        """Adds a batch's fingerprints (``mark``) as a run; returns those that it holds twice or that an earlier run has."""
        run = self.sorted(marks.groupBy("mark").agg(F.least(F.count("*"), F.lit(2)).cast("byte").alias("n")))
        found = run.where("n > 1").select("mark")
        for _, earlier in self.runs:
            found = found.unionByName(run.join(earlier, "mark", "left_semi").select("mark"))
        found = materialize(found, self.spark, "matches")
        size = 1
        while self.runs and self.runs[-1][0] == size:
            _, earlier = self.runs.pop()
            run = self.sorted(run.unionByName(earlier).groupBy("mark").agg(F.least(F.sum("n"), F.lit(2)).cast("byte").alias("n")))
            size *= 2
        self.runs.append((size, run))
        return found

    def sorted(self, run: DataFrame) -> DataFrame:
        return materialize(run.sortWithinPartitions("mark"), self.spark, "runs")


def repeated_windows(texts: DataFrame, length: int, batches: int) -> DataFrame:
    """Per text hash (``name``) the runs of windows that occur elsewhere too: each one's first and their number, in turn."""
    spark = texts.sparkSession
    signed = lambda values: values.view(np.int64)

    def marks(hashes, start, number, mark, whole, prefixes):
        values, counts = np.unique(signed(mark), return_counts=True)
        return np.repeat(values, np.minimum(counts, 2))

    runs, found = SuffixRuns(spark), []
    for batch in range(batches):
        part = texts.where(F.pmod("name", F.lit(batches)) == batch)
        found.append(runs.add(part.select(F.explode(suffix_column("long", length, marks, 2)("text", "name")).alias("mark"))))
    matching = bitmap_of(union(found), F.col("mark"), FILTER_BITS)

    def contexts(hashes, start, number, mark, whole, prefixes):
        at = np.flatnonzero(may_hold(matching, mark))
        return [{"start": s, "number": n, "mark": m, "whole": w} for s, n, m, w in zip(start[at].tolist(), number[at].tolist(), signed(mark)[at].tolist(), signed(whole)[at].tolist())]

    fields = "struct<start: int, number: int, mark: long, whole: long>"
    placed = texts.select("name", F.explode(suffix_column(fields, length, contexts, 2)("text", "name")).alias("c")).select("name", "c.*")
    placed = materialize(placed, spark, "suffixes")
    counted = materialize(placed.groupBy("mark", "whole").agg(F.count("*").alias("n")), spark, "contexts")
    # Where a suffix has several surroundings, one of them unique, parts of that may still occur elsewhere.
    partly = counted.groupBy("mark").agg(F.count("*").alias("kinds"), F.min("n").alias("n")).where("kinds > 1 and n = 1")
    unclear = bitmap_of(partly, F.col("mark"), FILTER_BITS)

    def windows(hashes, start, number, mark, whole, prefixes):
        at = np.flatnonzero(may_hold(unclear, mark))
        every = signed(hashes.windows(prefixes, length)) if len(at) else None
        # Copies, since a slice would keep the whole text's hashes in memory.
        return [{"whole": w, "windows": every[s:s + n].copy()} for w, s, n in zip(signed(whole)[at].tolist(), start[at].tolist(), number[at].tolist())]

    listed = texts.select(F.explode(suffix_column("struct<whole: long, windows: array<long>>", length, windows, 1)("text", "name")).alias("c"))
    listed = listed.select("c.*").dropDuplicates(["whole"]).select("whole", F.posexplode("windows").alias("at", "window"))
    same = Window.partitionBy("window")
    parts = listed.withColumn("low", F.min("whole").over(same)).withColumn("high", F.max("whole").over(same)).where("low != high")
    parts = parts.groupBy("whole").agg(F.collect_list("at").alias("some"))
    everywhere = counted.where("n > 1").select("whole").distinct()
    parts = parts.join(everywhere, "whole", "left_anti").unionByName(everywhere.withColumn("some", F.lit(None).cast("array<int>")))
    single = F.flatten(F.transform("some", lambda at: F.array(F.col("start") + at, F.lit(1))))
    repeated = placed.join(parts, "whole").select("name", F.coalesce(single, F.array("start", "number")).alias("runs"))
    return repeated.groupBy("name").agg(F.flatten(F.collect_list("runs")).alias("repeats"))


def union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cutter(length: int) -> Callable[..., Column]:
    """From text and its repeated windows to the numbers of removed bytes and stretches and the bytes that are left."""

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, repeats):
            if runs is None:
                rows.append((0, 0, None))
                continue
            data, (first, number) = np.frombuffer(text.encode(), np.uint8), np.reshape(runs, (-1, 2)).T
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, first, 1)
            np.add.at(change, first + number - 1 + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows.append((int(gone.sum()), int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum()), data[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return cut.asNondeterministic()


def remove_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, text: str = "text") -> DataFrame:
    """``docs`` with a column ``cut``: n_removed, n_spans and kept, the text's UTF-8 bytes without repeated strings.

    A byte goes if some string of ``length`` bytes over it starts anywhere else too, in the same text or in another; all
    of its places lose it.  A null text is empty; shorter texts stay whole; so do rows and other columns, but
    one named ``cut`` is replaced.  Texts and strings are told apart by 64-bit hashes.
    """
    texts = docs.select(F.xxhash64(text).alias("name"), F.col(text).alias("text"))
    repeats = repeated_windows(texts, length, batches).withColumnRenamed("name", "_name").withColumnRenamed("repeats", "_repeats")
    joined = docs.withColumn("_name", F.xxhash64(text)).join(repeats, "_name", "left")
    cut = joined.withColumn("cut", cutter(length)(F.when(F.col("_repeats").isNotNull(), F.col(text)), "_repeats"))
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return cut.withColumn("cut", F.col("cut").withField("kept", F.coalesce("cut.kept", whole))).drop("_name", "_repeats")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated string of 400 bytes takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
