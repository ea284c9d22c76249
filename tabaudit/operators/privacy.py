"""Local differential privacy by randomized response, and the distortion it causes.

Each noised cell uses its own keyed draw (key, column, record), so columns
flip independently, reruns and retries give the same table, and the whole
operation is a projection with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabaudit.functions.columns import safe_ratio
from tabaudit.functions.draws import keyed_uniform


def randomized_response(value: Column, draw: Column, p: float, q: float) -> Column:
    """Keep a 1 with probability p and a 0 with probability q, otherwise flip; null stays null."""
    keep_one = F.when(draw < F.lit(float(p)), F.lit(1)).otherwise(F.lit(0))
    keep_zero = F.when(draw < F.lit(float(q)), F.lit(0)).otherwise(F.lit(1))
    return F.when(value.isNull(), F.lit(None).cast("int")).when(value == 1, keep_one).otherwise(keep_zero).cast("int")


def true_ones(noised: Column, p: float, q: float) -> Column:
    """What a noised flag adds to an estimate of how many true flags are 1.

    Noise turns t1 ones and t0 zeros into p t1 + (1 - q) t0 expected ones.  These weights solve that for t1, so
    their sum over many rows has the true count as its expectation.  The product of two flags' weights does the same for
    rows where both are 1, since flags are noised independently.  Noise with p + q = 1 hides everything: null.
    """
    kept = p + q - 1
    if abs(kept) < 1e-12:
        return F.lit(None).cast("double")
    return F.when(noised == 1, F.lit(q / kept)).when(noised == 0, F.lit((q - 1) / kept))


def swap_labels(value: Column, draw: Column, p: float, pairs: list[tuple[str, str]]) -> Column:
    """Keep a label of a pair with probability p, else replace it by its partner; others pass."""
    expr = None
    for a, b in pairs:
        for this, other in ((a, b), (b, a)):
            cond = value == F.lit(this)
            swapped = F.when(draw < F.lit(float(p)), F.lit(this)).otherwise(F.lit(other))
            expr = F.when(cond, swapped) if expr is None else expr.when(cond, swapped)
    return expr.otherwise(value)


def privatize(df: DataFrame, key: str, plan: dict[str, tuple[float, float]], id_column: str = "record_id",
              suffix: str = "_private") -> DataFrame:
    """Add ``<column><suffix>`` for each planned column, noised with its (p, q)."""
    return df.withColumns({
        f"{c}{suffix}": randomized_response(F.col(c), keyed_uniform(key, c, F.col(id_column)), p, q)
        for c, (p, q) in plan.items()
    })


def cell_grid(spark, a: str, b: str) -> DataFrame:
    """The four cells of two 0/1 columns."""
    return spark.createDataFrame([(x, y) for x in (0, 1) for y in (0, 1)], f"{a} int, {b} int")


def crosstab(df: DataFrame, a: str, b: str, out: str = "n") -> DataFrame:
    """Counts of all four (a, b) cells; empty cells get 0."""
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).cast("long").alias(out))
    grid = F.broadcast(cell_grid(df.sparkSession, a, b))
    return grid.join(counts, [a, b], "left").select(a, b, F.coalesce(F.col(out), F.lit(0).cast("long")).alias(out))


def cell_errors(df: DataFrame, a: str, b: str, a_noisy: str, b_noisy: str) -> DataFrame:
    """Per cell: true and noised counts, their signed difference and percentage error."""
    both = df.select(F.inline(F.array(
        F.struct(F.col(a).alias("_a"), F.col(b).alias("_b"), F.lit(1).alias("_orig"), F.lit(0).alias("_priv")),
        F.struct(F.col(a_noisy).alias("_a"), F.col(b_noisy).alias("_b"), F.lit(0).alias("_orig"),
                 F.lit(1).alias("_priv")))))
    counts = both.groupBy("_a", "_b").agg(F.sum("_orig").alias("n_original"), F.sum("_priv").alias("n_private"))
    grid = F.broadcast(cell_grid(df.sparkSession, "_a", "_b"))
    out = grid.join(counts, ["_a", "_b"], "left").select(
        F.col("_a").alias(a), F.col("_b").alias(b),
        F.coalesce(F.col("n_original"), F.lit(0)).cast("long").alias("n_original"),
        F.coalesce(F.col("n_private"), F.lit(0)).cast("long").alias("n_private"))
    return with_errors(out)


def with_errors(df: DataFrame) -> DataFrame:
    diff = F.col("n_private") - F.col("n_original")
    return df.withColumn("difference", diff.cast("long")).withColumn(
        "pct_error", safe_ratio(F.lit(100.0) * diff, F.col("n_original")))


def marginal_counts(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """For each (true, noised) column pair and value 0/1: true and noised counts in one pass."""
    aggs = []
    for true_c, noisy_c in pairs:
        for v in (0, 1):
            aggs.append(F.count_if(F.col(true_c) == v).alias(f"o__{true_c}__{v}"))
            aggs.append(F.count_if(F.col(noisy_c) == v).alias(f"p__{true_c}__{v}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(true_c).alias("dimension"), F.lit(v).alias("value"),
                 F.col(f"o__{true_c}__{v}").cast("long").alias("n_original"),
                 F.col(f"p__{true_c}__{v}").cast("long").alias("n_private"))
        for true_c, _ in pairs for v in (0, 1)
    ])
    return with_errors(wide.select(F.inline(entries)))


def epsilon(p: float, q: float) -> float | None:
    """Privacy budget of randomized response with keep probabilities p and q: ln max(p/(1-q), q/(1-p))."""
    if p >= 1 or q >= 1:
        return None
    return math.log(max(p / (1 - q), q / (1 - p)))
