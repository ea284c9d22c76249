"""Exact ranks, running totals and percentiles without one task per group.

A window ordered over a whole group sends that group to one task, and the
exact ``percentile`` aggregate keeps every distinct value of a group in one
buffer.  Both break when one group holds a third of a very large table.

Here each group is cut into order-preserving buckets whose bounds come from
``percentile_approx`` (a mergeable sketch of bounded size).  Per-bucket totals
form a small table whose running sum gives each bucket's offset; only the
ordering *inside* a bucket needs a window, and buckets are spread over tasks.
Results are exact: the sketch only decides where buckets are cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabaudit.session import materialize

# Tables of at most this many rows are broadcast to every task.  Bucket
# tables hold (groups x buckets) rows, so callers with many groups get a
# shuffle join instead.
BROADCAST_ROWS = 200_000


# Tasks order about so many rows each; larger groups are cut into buckets of about this size.
ROWS_PER_TASK = 1_000_000


def bucket_of(value: Column, bounds: Column, n_bounds: int) -> Column:
    """Number of entries of the sorted array ``bounds`` that are below ``value``.

    A binary search by steps of halving length: the expression has the same
    size for any number of bounds, and a row costs log2(n_bounds) comparisons.
    """
    steps = [1 << i for i in reversed(range(n_bounds.bit_length()))]
    if not steps:
        return F.lit(0)
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0),
                       lambda at, step: F.when(F.get(bounds, at + step - 1) < value, at + step).otherwise(at))


def _bounds_table(df: DataFrame, by: list[str], lead: str, buckets: int) -> tuple[DataFrame, int | None]:
    """Per-group bucket bounds from a bounded quantile sketch, and the group count if a broadcast may hold them.

    The table is written once: a sketch merged in another order could give
    other bounds, and every pass over the rows must use the same ones.
    """
    probs = [i / buckets for i in range(1, buckets)]
    sketch = F.percentile_approx(F.col(lead), probs, max(10_000, 10 * buckets))
    bounds = materialize(df.groupBy(*by).agg(sketch.alias("_bounds")), df.sparkSession, "bounds")
    groups = bounds.count()
    return bounds, groups if groups * buckets <= BROADCAST_ROWS else None


def _bucket_count(df: DataFrame, by: list[str]) -> int:
    """Buckets needed so that no bucket of any group exceeds ROWS_PER_TASK rows (1 if none needed)."""
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).collect()[0][0] or 0
    return 1 if largest <= ROWS_PER_TASK else 4 * largest // ROWS_PER_TASK + 1


def running_totals(df: DataFrame, by: list[str], order: list[str], measures: list[str],
                   buckets: int | None = None) -> tuple[DataFrame, DataFrame, int | None]:
    """Exclusive running sums of ``measures`` within each ``by`` group.

    ``order`` must order the rows of a group uniquely, and its first column must
    be numeric and not null.  Returns ``(rows, bucket_table, groups)``: rows gain
    ``_bucket`` and ``<m>_before`` (the sum over rows strictly earlier in the
    group); the bucket table has ``by``, ``_bucket``, ``<m>_offset`` and
    ``<m>_total`` per non-empty bucket; ``groups`` is the number of groups
    when it is small enough to broadcast per-group tables, else None.

    ``buckets`` defaults to the fewest that keep every bucket within
    ``ROWS_PER_TASK`` rows; with one bucket the sketch step is skipped.
    """
    lead = order[0]
    if buckets is None:
        buckets = _bucket_count(df, by)
    if buckets <= 1:
        rows = df.withColumn("_bucket", F.lit(0))
        groups = None
    else:
        bounds, groups = _bounds_table(df, by, lead, buckets)
        if groups is not None:
            with_bounds = df.join(F.broadcast(bounds), by) if by else df.crossJoin(F.broadcast(bounds))
        else:
            with_bounds = df.join(bounds, by)
        rows = with_bounds.withColumn("_bucket", bucket_of(F.col(lead), F.col("_bounds"), buckets - 1)) \
            .drop("_bounds")

    totals = rows.groupBy(*by, "_bucket").agg(*[F.sum(m).alias(f"{m}_total") for m in measures])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    table = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"{m}_total").over(before), F.lit(0)).alias(f"{m}_offset") for m in measures],
        *[f"{m}_total" for m in measures],
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if buckets <= 1:
        out = rows.select("*", *[F.coalesce(F.sum(m).over(inside), F.lit(0)).alias(f"{m}_before")
                                 for m in measures])
        return out, table, groups
    offsets = table.select(*by, "_bucket", *[f"{m}_offset" for m in measures])
    if groups is not None:
        offsets = F.broadcast(offsets)
    joined = rows.join(offsets, by + ["_bucket"])
    out = joined.select(
        *[c for c in joined.columns if not c.endswith("_offset")],
        *[(F.col(f"{m}_offset") + F.coalesce(F.sum(m).over(inside), F.lit(0))).alias(f"{m}_before")
          for m in measures],
    )
    return out, table, groups


def exact_percentiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation, per group.

    For sorted non-null values v[0..n-1] and probability p, the position is
    p * (n - 1); the result interpolates between the neighbouring values.
    Returns one row per group with columns ``by`` plus ``n`` and ``q0``,
    ``q1``... in the order of ``probs``; groups without values are absent.
    """
    by = list(by or [])
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    if buckets is None:
        buckets = _bucket_count(counts, by)
    if buckets <= 1:
        # Every group has few distinct values: the built-in exact percentile over
        # (value, count) pairs holds at most ROWS_PER_TASK entries per group.
        agg = counts.groupBy(*by).agg(
            F.sum("_c").alias("n"),
            F.percentile(F.col("_v"), F.array(*[F.lit(float(p)) for p in probs]), F.col("_c")).alias("_q"))
        return agg.select(*by, "n", *[F.col("_q").getItem(i).alias(f"q{i}") for i in range(len(probs))])
    rows, table, groups = running_totals(counts, by, ["_v"], ["_c"], buckets=buckets)
    sizes = table.groupBy(*by).agg(F.sum("_c_total").alias("n"))
    prob_structs = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p"))
                             for i, p in enumerate(probs)])
    targets = (sizes.select(*by, "n", F.inline(prob_structs))
               .withColumn("pos", F.col("p") * (F.col("n") - 1))
               .withColumn("r0", F.floor("pos"))
               .withColumn("r1", F.least(F.ceil("pos"), F.col("n") - 1))
               .withColumn("frac", F.col("pos") - F.col("r0")))
    ranks = targets.select(*by, "qi", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("r0").alias("r")),
        F.struct(F.lit(1).alias("side"), F.col("r1").alias("r")))).alias("t")).select(*by, "qi", "t.side", "t.r")
    # Locate the bucket holding each target rank (small x small), then the value.
    located = (ranks.join(table, by) if by else ranks.crossJoin(table)).where(
        (F.col("_c_offset") <= F.col("r")) & (F.col("r") < F.col("_c_offset") + F.col("_c_total"))
    ).select(*by, "qi", "side", "r", "_bucket")
    if groups is not None and groups * 2 * len(probs) <= BROADCAST_ROWS:
        located = F.broadcast(located)
    hits = rows.join(located, by + ["_bucket"]).where((F.col("_c_before") <= F.col("r")) & (F.col("r") < F.col("_c_before") + F.col("_c")))
    picked = hits.groupBy(*by, "qi").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("v0"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("v1"),
    )
    result = picked.join(targets.select(*by, "qi", "n", "frac"), by + ["qi"]).withColumn(
        "q", F.col("v0") + (F.col("v1") - F.col("v0")) * F.col("frac"))
    wide = result.groupBy(*by).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))],
    )
    return wide


def rank_in_group(df: DataFrame, by: list[str], key: Column, tiebreak: list[str],
                  buckets: int | None = None) -> DataFrame:
    """Adds ``_rank`` (1-based) ordering each group by ``key`` then ``tiebreak``.

    The key is typically a seeded hash, so the order is a reproducible random
    permutation that does not depend on partitioning.
    """
    keyed = df.withColumn("_key", key).withColumn("_one", F.lit(1))
    rows, _, _ = running_totals(keyed, by, ["_key", *tiebreak], ["_one"], buckets=buckets)
    return rows.withColumn("_rank", F.col("_one_before") + 1).drop("_one", "_one_before", "_bucket", "_key")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
