"""Exact join of texts whose sets of word n-grams have a high Jaccard similarity.

Similar sets differ in few elements.  Every element falls into one of a number of segments by its hash,
and with more segments than two similar sets can have differences, some segment is equal in both:
its content is a signature.  Sets only meet within bands of similar size, which fix the
number of segments.  Where sets are small it costs less to take half the segments and to add, for
each, the contents with one element left out.  Texts that share a signature, such as those with a passage in common, are
first told apart by short parity sketches, which never part similar sets; what is left is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.llm.bitmaps import bitmap_of, may_hold
from tabaudit.llm.components import components
from tabaudit.llm.texts import arrow_blocks
from tabaudit.session import materialize

WORDS, PERCENT = 4, 85
#: What counts as a near copy when a corpus is cleaned.
CLEANING_WORDS, CLEANING_PERCENT = 5, 80
#: Each band's smallest set is so much larger than that of the band before.
BAND = 1.35
#: Up to so many differences, segments also have their one-deletion neighbourhoods.
FEW_DIFFERENCES = 7
#: Differences for which there is one more group of segments.  Small segments are only joined within a group, so the joined ones grow in number with the set, not faster.
GROUP_DIFFERENCES = 20
#: Segments of one element or none that make a signature together; fewer would often be equal by chance.
JOINED = 3
#: Nodes of a bucket that are compared with all others in one round; doubles with every round.
LEADERS = 8
FILTER_BITS = 24
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 8
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * ODD[4]
    return values ^ (values >> np.uint64(29))


def shingles(data: bytes, hashes: WordHashes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles; a shorter text's words are one shingle."""
    found = data.lower().split()
    ids = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(ids))
    if not width:
        return ids
    total = np.zeros(len(ids) - width + 1, np.uint64)
    for at in range(width):
        total = mixed(total + ids[at:len(ids) - width + 1 + at] * ODD[0])
    return np.unique(total)


def bands_of(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """The bands in which sets of this size meet similar ones: number, and most differences of a pair."""
    out = []
    top = math.floor(math.log(size) / math.log(BAND)) + 1
    for band in range(max(0, top - 3), top + 1):
        low, high = BAND ** band, BAND ** (band + 1)
        if low <= size < high * 100 / percent:
            out.append((band, (100 - percent) * (math.ceil(high) - 1) // percent))
    return tuple(out)


class Choices(dict):
    """For a number of places all ways to take ``JOINED`` of them, one a column; remembered."""

    def __missing__(self, n: int) -> np.ndarray:
        found = self[n] = np.array(list(combinations(range(n), JOINED)), np.int64).reshape(-1, JOINED).T
        return found


def signatures(found: np.ndarray, percent: int, choices: Choices) -> np.ndarray:
    """Hashes of which any two sets that are similar, but not equal, have one in common."""
    out = [np.zeros(0, np.uint64)]
    for band, differences in bands_of(len(found), percent) if len(found) else ():
        if not differences:
            continue
        few = differences <= FEW_DIFFERENCES
        # So many equal segments that some group has ``JOINED`` of them: segments of one element or none only count together.
        groups = 1 + differences // GROUP_DIFFERENCES
        segments = differences // 2 + 1 if few else differences + (JOINED - 1) * groups + 1
        place = ((found >> np.uint64(17)) % np.uint64(segments)).astype(np.int64)
        size = np.bincount(place, minlength=segments)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(found)[np.argsort(place, kind="stable")], dtype=np.uint64)))
        ends = np.cumsum(size)
        content = sums[ends] - sums[ends - size]
        name = (np.arange(segments, dtype=np.uint64) + np.uint64(band << 32)) * ODD[1]
        if few:
            out += [mixed(content + name), mixed(content[place] - mixed(found) + name[place])]
        else:
            whole = mixed(content + name)
            out.append(whole[size > 1])
            for group in range(groups):
                thin = whole[group::groups][size[group::groups] <= 1]
                joined = np.zeros(1, np.uint64)
                for places in choices[len(thin)]:
                    joined = mixed(joined * ODD[2] + thin[places])
                out.append(joined)
    return np.unique(np.concatenate(out))


def set_hash(found: np.ndarray) -> int:
    """A signed 64-bit hash of the set."""
    return int(mixed(mixed(found ^ ODD[3]).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def sketch(found: np.ndarray) -> np.ndarray:
    """The parity of the set's elements in each of 512 slots.

    An element in only one of two sets changes one slot, so sketches differ in at most as many slots as the sets have different elements.
    """
    odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_similar(percent: int) -> Column:
    """Whether the sizes and sketches of a row's two sets, ``a_`` and ``b_``, leave it open that they are similar."""
    slots = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    least = F.greatest(slots, F.abs(F.col("a_size") - F.col("b_size")))
    return least * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)


def signature_column(words: int, percent: int) -> Callable[..., Column]:
    """From text to its set's hash and signatures; a set that the task has seen before has none."""

    @F.arrow_udf("node long, signatures array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, seen, choices = WordHashes(), set(), Choices()
        for texts in batches:
            for block in arrow_blocks(texts):
                nodes, own = [], []
                for data in block:
                    found = shingles(data, hashes, words)
                    node = set_hash(found)
                    nodes.append(node)
                    own.append(np.zeros(0, np.int64) if node in seen else signatures(found, percent, choices).view(np.int64))
                    seen.add(node)
                yield pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(own, pa.list_(pa.int64()))], ["node", "signatures"])

    return sign.asNondeterministic()


def set_column(words: int, wanted: np.ndarray) -> Callable[..., Column]:
    """From text to its set's size and hash, and to its sketch and the set itself if ``wanted`` has the hash's slot."""

    @F.arrow_udf("size long, node long, sketch array<long>, elements binary")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            for block in arrow_blocks(texts):
                rows = []
                for data in block:
                    found = shingles(data, hashes, words)
                    node = set_hash(found)
                    own = (sketch(found), found.tobytes()) if may_hold(wanted, np.array([node]))[0] else (None, None)
                    rows.append((len(found), node, *own))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()))]
                yield pa.StructArray.from_arrays(columns, ["size", "node", "sketch", "elements"])

    return describe.asNondeterministic()


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets have at least ``percent`` per cent of their union in common."""
    named = bitmap_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), F.col("node"), FILTER_BITS)

    @F.pandas_udf("boolean")
    def is_named(nodes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(named, nodes.to_numpy(np.int64)))

    # Sets that no pair names stay where they are.
    own = sets.where(is_named("node")).dropDuplicates(["node"])
    side = lambda name: own.select(F.col("node").alias(name), F.col("elements").alias(f"{name}_elements"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")

    @F.pandas_udf("boolean")
    def is_similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            total = (len(a) + len(b)) // 8
            union = len(np.unique(np.concatenate((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)))))
            out.append(100 * (total - union) >= percent * union)
        return pd.Series(out, dtype=bool)

    return both.where(is_similar("a_elements", "b_elements")).select("a", "b")


def linked_nodes(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The components (node, root) of all links between nodes that share a bucket.

    Links within a component need not be known, so a bucket is done once its nodes are in one
    component or have been compared.  First every node is compared with the least one it meets, then,
    in the buckets that are left, some nodes of different components with all others.
    """
    spark = buckets.sparkSession
    sketches = materialize(sets.select("node", "size", "sketch").dropDuplicates(["node"]), spark, "sketches")
    known = lambda name: sketches.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))
    first = buckets.where("node != least").groupBy(F.col("node").alias("b")).agg(F.min("least").alias("a"))
    first = first.join(known("b"), "b").join(known("a"), "a").where(may_be_similar(percent))
    tested = materialize(first.select("a", "b"), spark, "pairs")
    links, leaders = materialize(similar(tested, sets, percent), spark, "similar"), LEADERS
    while True:
        roots = materialize(components(links), spark, "roots")
        named = buckets.select("bucket", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        bucket = Window.partitionBy("bucket")
        live = named.withColumn("low", F.min("root").over(bucket)).withColumn("high", F.max("root").over(bucket)).where("low != high")
        turn = F.row_number().over(Window.partitionBy("bucket", "root").orderBy("node"))
        live = live.withColumn("turn", turn).withColumn("place", F.row_number().over(bucket.orderBy("turn", "node")))
        live = materialize(live.select("bucket", F.col("node").alias("a"), F.col("root").alias("a_root"), "place").join(known("a"), "a"), spark, "buckets")
        if live.isEmpty():
            return roots
        lead = live.where(F.col("place") <= leaders).select("bucket", *[F.col(f"a{name}").alias(f"b{name}") for name in ("", "_root", "_size", "_sketch")])
        pairs = live.join(lead, "bucket").where((F.col("a_root") != F.col("b_root")) & may_be_similar(percent))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = materialize(pairs.join(tested, ["a", "b"], "left_anti"), spark, "pairs")
        links = links.unionByName(materialize(similar(pairs, sets, percent), spark, "similar"))
        tested, leaders = tested.unionByName(pairs), 2 * leaders
        buckets = live.where(F.col("place") > leaders // 2).select("bucket", F.col("a").alias("node"))


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, n_shingles and component_id, the smallest key reachable over links, for every row.

    Two texts are linked if their sets of ``words``-word shingles have at least ``percent`` per cent of their union in
    common.  A null or empty text has an empty set and is its own component, also if its key is null.
    Repeated rows stay.  Sets and shingles are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    signed = docs.select(signature_column(words, percent)(F.col(text)).alias("s")).select("s.node", F.explode("s.signatures").alias("bucket"))
    bucket = Window.partitionBy("bucket")
    shared = signed.withColumn("least", F.min("node").over(bucket)).withColumn("most", F.max("node").over(bucket)).where("least != most")
    buckets = materialize(shared.select("bucket", "node", "least").distinct(), spark, "buckets")
    described = docs.select(F.col(key).alias("key"), set_column(words, bitmap_of(buckets, F.col("node"), FILTER_BITS))(F.col(text)).alias("s")).select("key", "s.*")
    described = materialize(described, spark, "sets")
    sets = described.where(F.col("elements").isNotNull()).select("node", "size", "sketch", "elements")
    roots = linked_nodes(buckets, sets, percent)
    rows = described.select("key", "size", "node").join(roots, "node", "left").withColumn("root", F.when(F.col("size") > 0, F.coalesce("root", "node")))
    least = rows.where("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    return rows.join(least, "root", "left").select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))


def keep_one_of_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest doc_id, null last; texts without words all stay.

    Rows are told apart by doc_id and a hash of the text, since a doc_id may be null or repeated; of rows equal in both one stays.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    found = near_copies(docs.select(identity.alias("key"), "text"), CLEANING_WORDS, CLEANING_PERCENT, key="key")
    kept = found.where("n_shingles = 0 or key = component_id").groupBy("key").agg(((F.count("*") > 1) & (F.max("n_shingles") > 0)).alias("repeated"))
    kept = materialize(kept, docs.sparkSession, "kept")
    rows = docs.select(identity.alias("key"), F.struct("*").alias("row")).join(kept, "key")
    return rows.where("not repeated").unionByName(rows.where("repeated").dropDuplicates(["key"])).select("row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy component of every document."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
