"""Shards of near-equal size, cut by a k-d tree over document metadata.

Every node of the tree is cut at its weighted median along the dimension in which it is widest,
until a leaf holds the target size.  A cut needs only byte counts per node and digit of the rows' keys,
which Spark sums; the texts stay where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.session import materialize

#: A row's place along a dimension has 24 bits; 24 more, from its text, part rows in the same place.
PLACE_BITS, KEY_BITS, DIGIT_BITS = 24, 48, 16


def places(docs: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """``docs`` with dimensions d0, d1, ... scaled to whole numbers of PLACE_BITS bits; null counts as the least."""
    named = docs.select("*", *(column.cast("double").alias(f"d{i}") for i, column in enumerate(dimensions.values())))
    ends = named.agg(*(f(f"d{i}").alias(f"{name}{i}") for i in range(len(dimensions)) for f, name in ((F.min, "low"), (F.max, "high")))).first()
    top = (1 << PLACE_BITS) - 1
    for i in range(len(dimensions)):
        low, high = ends[f"low{i}"] or 0.0, ends[f"high{i}"] or 0.0
        share = (F.col(f"d{i}") - low) / (high - low) if high > low else F.lit(0.0)
        named = named.withColumn(f"d{i}", F.coalesce(F.floor(share * top), F.lit(0)).cast("long"))
    return named


class Tree:
    """Nodes are numbered as in a heap: node n is cut into 2n and 2n + 1."""

    def __init__(self, dimensions: int, leaves: int):
        self.names = [f"d{i}" for i in range(dimensions)] + ["tie"]
        self.leaves = {1: leaves}
        self.cuts: dict[int, tuple[int, int]] = {}

    def to_cut(self) -> list[int]:
        return [node for node, leaves in self.leaves.items() if leaves > 1]

    def cut(self, node: int, dimension: int, key: int) -> None:
        """Keys of ``key`` and above go to the upper half."""
        leaves = self.leaves.pop(node)
        self.cuts[node] = (dimension, key)
        self.leaves |= {2 * node: leaves // 2, 2 * node + 1: leaves - leaves // 2}

    def node(self) -> Column:
        """The row's node: the leaf, or what is still to be cut."""
        cuts = dict(sorted(self.cuts.items()))

        @F.pandas_udf("long")
        def descend(*values: pd.Series) -> pd.Series:
            node = np.ones(len(values[0]), np.int64)
            for at, (dimension, key) in cuts.items():
                here = np.flatnonzero(node == at)
                node[here] = 2 * at + (key_of(values, dimension)[here] >= key)
            return pd.Series(node)

        return descend(*self.names)

    def digit(self, widest: dict[int, int], found: dict[int, int], shift: int) -> Column:
        """The next digit of the row's key along its node's widest dimension; null if the digits before differ from ``found``."""

        @F.pandas_udf("long")
        def next_digit(nodes: pd.Series, *values: pd.Series) -> pd.Series:
            digit = np.full(len(nodes), -1)
            for node, dimension in widest.items():
                key = key_of(values, dimension) >> shift
                here = (nodes.to_numpy() == node) & (key >> DIGIT_BITS == found[node] >> (shift + DIGIT_BITS))
                digit[here] = key[here] & ((1 << DIGIT_BITS) - 1)
            return pd.Series(pd.array(digit, "Int64")).mask(digit < 0)

        return next_digit("node", *self.names)


def key_of(values: tuple[pd.Series, ...], dimension: int) -> np.ndarray:
    """Places along a dimension, then the bits that part equal places."""
    return (values[dimension].to_numpy() << (KEY_BITS - PLACE_BITS)) + values[-1].to_numpy()


def cut_nodes(rows: DataFrame, tree: Tree, dimensions: int) -> None:
    """Cuts every node with more than one leaf where the sizes below are in proportion to its lower leaves.

    The cut is found digit by digit: each pass sums the sizes by the next DIGIT_BITS bits among the
    rows that agree with the digits found so far.
    """
    rows = rows.withColumn("node", tree.node()).where(F.col("node").isin(tree.to_cut()))
    spread = rows.groupBy("node").agg(F.sum("size").alias("size"), *(F.stddev_pop(f"d{i}").alias(f"s{i}") for i in range(dimensions))).collect()
    widest = {r["node"]: max(range(dimensions), key=lambda i: r[f"s{i}"]) for r in spread}
    below = {r["node"]: r["size"] * (tree.leaves[r["node"]] // 2) / tree.leaves[r["node"]] for r in spread}
    found = dict.fromkeys(tree.to_cut(), 0)
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS) if widest else ():
        targets = rows.sparkSession.createDataFrame([(node, float(size)) for node, size in below.items()], "node long, target double")
        digits = rows.withColumn("digit", tree.digit(widest, found, shift)).where(F.col("digit").isNotNull()).groupBy("node", "digit").agg(F.sum("size").alias("size"))
        running = digits.withColumn("running", F.sum("size").over(Window.partitionBy("node").orderBy("digit")))
        reached = running.join(targets, "node").where(F.col("running") >= F.col("target")).groupBy("node").agg(F.min(F.struct("digit", "running", "size")).alias("at"))
        for r in reached.collect():
            found[r["node"]] += r["at"]["digit"] << shift
            below[r["node"]] -= r["at"]["running"] - r["at"]["size"]
    for node, key in found.items():
        tree.cut(node, widest.get(node, 0), key + (below.get(node, 0) > 0))


def shard_rows(rows: DataFrame, dimensions: dict[str, Column], shards: int | None = None, target: int | None = None) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, from 0 without gaps within its shard.

    ``rows`` has ``size`` (what is balanced, a long) and ``tie`` (KEY_BITS - PLACE_BITS bits; rows that agree in it and in
    their place stay together).  Give the number of shards or the target size of one.  An empty table gives an empty result.
    """
    kept = rows.columns
    # The row number must not change when a task is repeated, so it is written with the rows.
    rows = materialize(places(rows, dimensions).withColumn("row", F.monotonically_increasing_id()), rows.sparkSession, "shards")
    total = rows.agg(F.sum("size")).first()[0] or 0
    tree = Tree(len(dimensions), shards or max(1, round(total / target)))
    while tree.to_cut():
        cut_nodes(rows, tree, len(dimensions))
    order = sorted(tree.leaves, key=lambda node: (node / (1 << node.bit_length()), node))
    number = rows.sparkSession.createDataFrame(list(zip(order, range(len(order)))), "node long, shard int")
    rows = rows.withColumn("node", tree.node()).withColumn("task", F.shiftright("row", 33))
    counts = rows.groupBy("node", "task").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("node").orderBy("task")) - F.col("rows")
    place = F.row_number().over(Window.partitionBy("node", "task").orderBy("row")) - 1
    return rows.withColumn("place", place).join(counts.withColumn("before", before), ["node", "task"]).join(number, "node").select(
        *kept, "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in ``shards`` shards of near-equal bytes, cut by size, number of lines and checksum.

    Equal texts are next to each other along every dimension, so they stay together unless a cut
    has to go through them.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    checksum = F.crc32(text)
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), checksum.alias("text_crc32"),
        (F.pmod(F.xxhash64(checksum), F.lit(1 << 12)) * (1 << 12) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 12))).alias("tie"),
        F.regexp_count("text", F.lit("\n")).alias("lines"))
    dimensions = {"size": F.log("size"), "lines": F.log1p("lines"), "content": F.col("text_crc32")}
    return shard_rows(rows, dimensions, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
