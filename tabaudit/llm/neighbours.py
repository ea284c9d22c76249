"""Nearest neighbours by inner product with an inverted multi-index.

Each half of a vector has its own codebook, so every pair of centroids is a cell.  A query visits the
cells in order of the two halves' summed nearness, with a heap, until they hold enough vectors, and
those are ranked by their exact inner product.  How many are enough is measured: on a sample of the
vectors, the true neighbours of some of them show how far down the order they lie.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.session import materialize

#: Vectors that the codebooks are fitted to, at most about; all vectors are indexed.
FITTED_VECTORS = 20_000
#: Share of the true neighbours that the visited cells should hold, by the sample.
RECALL = 0.95
SAMPLED_QUERIES = 300
#: Centroids of each half, at least and at most; in between a cell holds about 50 vectors.
CENTROIDS = (64, 512)
#: Vectors, and queries, that one task compares with each other.
BLOCK = 4_096
NEAREST = 20


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids; starts are spread evenly over the given order, so it is repeatable."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(vectors, centroids)
        for i in range(len(centroids)):
            if (near == i).any():
                centroids[i] = vectors[near == i].mean(0)
    return centroids


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids ** 2).sum(1) / 2).argmax(1)


def needed_share(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, k: int, recall: float) -> float:
    """Share of the vectors that must be visited so that the nearest ones of ``recall`` of the cases are among them."""
    half, queries = left.shape[1], vectors[:SAMPLED_QUERIES]
    scores = queries @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    i, j = nearest(vectors[:, :half], left), nearest(vectors[:, half:], right)
    guess = (queries[:, :half] @ left.T)[:, i] + (queries[:, half:] @ right.T)[:, j]
    true = np.argsort(-scores, 1)[:, :k]
    place = np.argsort(np.argsort(-guess, 1), 1)
    return float(np.quantile(np.take_along_axis(place, true, 1) + 1, recall) / len(vectors))


def visit(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: float) -> tuple[float, set[int]]:
    """Visits cells by falling ``left[i] + right[j]`` until they hold ``enough`` vectors.

    Returns the last cell's sum, which tells the visited cells, and their first halves.
    """
    i_order, j_order = np.argsort(-left, kind="stable").tolist(), np.argsort(-right, kind="stable").tolist()
    first, second = np.sort(-left).tolist(), np.sort(-right).tolist()
    heap, held, reach, firsts = [(first[0] + second[0], 0, 0)], 0, 0.0, set()
    while heap and held < enough:
        reach, a, b = heapq.heappop(heap)
        size = sizes[i_order[a]][j_order[b]]
        if size:
            held += size
            firsts.add(i_order[a])
        # The cell (a + 1, b) follows (a, b), and the first one of each row also leads to the next column.
        if a + 1 < len(first):
            heapq.heappush(heap, (first[a + 1] + second[b], a + 1, b))
        if a == 0 and b + 1 < len(second):
            heapq.heappush(heap, (first[0] + second[b + 1], 0, b + 1))
    return -reach, firsts


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = NEAREST, recall: float = RECALL,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``queries`` holds: query_id, rank, vec_id, score.

    Rows without a key or with a vector that is null, zero or holds null or non-finite components take no part.
    Equal scores go to the smaller key.  Equal vectors are scored once: of these only the k + 1 smallest keys can be
    among the k nearest.  Rows that repeat a key count as one, by their least vector.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = materialize(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), spark, "vectors")
    copies = Window.partitionBy("vector").orderBy("id")
    entries = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)

    total = entries.count()
    fitted = entries.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(1_000_003 * min(1.0, FITTED_VECTORS / max(total, 1)))).orderBy(F.xxhash64("id")).select("vector").toPandas()
    if fitted.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack(fitted["vector"].tolist())
    half = sample.shape[1] // 2
    centroids = min(max(round((total / 50) ** 0.5), CENTROIDS[0]), CENTROIDS[1])
    left, right = codebook(sample[:, :half], centroids), codebook(sample[:, half:], centroids)
    enough = total * needed_share(sample, left, right, k, recall)

    @F.pandas_udf("i int, j int")
    def cell(found: pd.Series) -> pd.DataFrame:
        own = np.stack(found.tolist()) if len(found) else np.zeros((0, sample_width))
        return pd.DataFrame({"i": nearest(own[:, :half], left), "j": nearest(own[:, half:], right)})

    sample_width = sample.shape[1]
    entries = materialize(entries.withColumn("cell", cell("vector")).select("id", "vector", "cell.*"), spark, "cells")
    sizes = np.zeros((len(left), len(right)), np.int64)
    for r in entries.groupBy("i", "j").count().collect():
        sizes[r["i"], r["j"]] = r["count"]
    # First halves are put together in regions of about BLOCK vectors; larger ones are cut by a hash.
    region = np.cumsum(sizes.sum(1)) // BLOCK
    counts = sizes.tolist()

    @F.pandas_udf("reach double, regions array<long>")
    def visits(found: pd.Series) -> pd.DataFrame:
        seen = [visit(left @ own[:half], right @ own[half:], counts, enough) for own in found]
        return pd.DataFrame({"reach": [reach for reach, _ in seen], "regions": [np.unique(region[sorted(firsts)]) for _, firsts in seen]})

    asked = rows.where("asks").select("id", "vector", visits.asNondeterministic()("vector").alias("visit"))
    asked = materialize(asked.select("id", "vector", "visit.reach", F.explode("visit.regions").alias("region")), spark, "visits")
    regions = spark.createDataFrame([(i, int(r)) for i, r in enumerate(region)], "i int, region long")
    entries = entries.join(regions, "i")
    # Both sides of a region are cut into blocks, and each pair of blocks is one group.
    blocks = entries.groupBy("region").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("entry_blocks")).join(
        asked.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), "region")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    entry_side = entries.join(blocks, "region").withColumn("e", block("entry_blocks")).withColumn("q", every("query_blocks")).select("region", "e", "q", "id", "vector", "i", "j")
    query_side = asked.join(blocks, "region").withColumn("q", block("query_blocks")).withColumn("e", every("entry_blocks")).select("region", "e", "q", "id", "vector", "reach")

    def rank(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        found = found.sort_values("id")
        ids, i, j = (found[name].to_numpy() for name in ("id", "i", "j"))
        own = np.stack(found["vector"].tolist()) if len(found) else None
        for at in range(0, len(queries) if len(found) else 0, 128):
            part = queries.iloc[at:at + 128]
            asking, names = np.stack(part["vector"].tolist()), part["id"].to_numpy()
            guess = (asking[:, :half] @ left.T)[:, i] + (asking[:, half:] @ right.T)[:, j]
            seen = (guess >= part["reach"].to_numpy()[:, None] - 1e-9) & (ids != names[:, None])
            # einsum adds in one order for every pair, so equal vectors have equal scores.
            scores = np.where(seen, np.einsum("qd,ed->qe", asking, own), -np.inf)
            best = np.argsort(-scores, 1, kind="stable")[:, :k]
            scores = np.take_along_axis(scores, best, 1)
            good = np.isfinite(scores)
            out.append(pd.DataFrame({"query_id": np.broadcast_to(names[:, None], best.shape)[good], "vec_id": ids[best][good], "score": scores[good]}))
        return pd.concat(out)

    scored = entry_side.groupBy("region", "e", "q").cogroup(query_side.groupBy("region", "e", "q")).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
