"""Groups of people for whom a scoring service decides worse than for any wider group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import safe_ratio
from tabaudit.plans.decisions import AUDIT_SQL, LEVEL_SCAN_COLUMNS, audit_rows
from tabaudit.session import materialize

#: Conditions that may describe a slice.
MAX_CONDITIONS = 3


def subsets(items: Column) -> Column:
    """All subsets of up to three entries of an array, each in the array's order."""
    def after(at: Column) -> Column:
        return F.slice(items, at + 2, F.size(items))

    single = F.transform(items, lambda a: F.array(a))
    double = F.flatten(F.transform(items, lambda a, i: F.transform(after(i), lambda b: F.array(a, b))))
    triple = F.flatten(F.flatten(F.transform(items, lambda a, i: F.transform(
        after(i), lambda b, j: F.transform(after(i + j + 1), lambda c: F.array(a, b, c))))))
    return F.concat(F.array(F.slice(items, 1, 0)), single, double, triple)


def worst_slices(rows: DataFrame, columns: list[str], min_percent: int = 1) -> DataFrame:
    """Slices of at least ``min_percent`` of a model's rows with a higher share of ``wrong`` rows than every wider slice.

    Rows are first counted by their values in all ``columns``.  A slice can only be large enough if each of its values
    is, so rarer values are left out before subsets are formed.  Rates are compared as products of whole numbers.
    """
    spark = rows.sparkSession
    counts = rows.groupBy("model_id", *columns).agg(F.count("*").alias("n"), F.count_if("wrong").alias("w"))
    items = F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("level")) for i, c in enumerate(columns)])
    counts = materialize(counts.select("model_id", items.alias("items"), "n", "w"), spark, "slices")
    totals = counts.groupBy("model_id").agg(F.sum("n").alias("all_n"), F.sum("w").alias("all_w"))
    large = F.col("n") * 100 >= F.col("all_n") * min_percent
    single = counts.select("model_id", F.explode("items").alias("item"), "n").groupBy("model_id", "item").agg(F.sum("n").alias("n"))
    # One row a model, with at most 100 / min_percent values of each column.
    common = single.join(F.broadcast(totals), "model_id").where(large).groupBy("model_id").agg(F.collect_list("item").alias("common"))
    kept = counts.join(F.broadcast(common), "model_id").withColumn("items", F.array_intersect("items", "common"))
    slices = kept.select("model_id", F.explode(subsets(F.col("items"))).alias("slice"), "n", "w").groupBy("model_id", "slice").agg(
        F.sum("n").alias("n"), F.sum("w").alias("w"))
    slices = materialize(slices.join(F.broadcast(totals), "model_id").where(large), spark, "slices")

    wider = F.transform("slice", lambda _, i: F.filter("slice", lambda _, j: i != j))
    wide = slices.select("model_id", F.col("slice").alias("wide"), F.col("n").alias("wide_n"), F.col("w").alias("wide_w"))
    worse = F.col("w").cast("decimal(19,0)") * F.col("wide_n") > F.col("wide_w").cast("decimal(19,0)") * F.col("n")
    found = slices.withColumn("wide", F.explode(wider)).join(wide, ["model_id", "wide"])
    found = found.groupBy("model_id", "slice", "n", "w", "all_n", "all_w").agg(F.every(worse).alias("worst")).where("worst")
    names = F.array(*[F.lit(c) for c in columns])
    parts = []
    for i in range(MAX_CONDITIONS):
        one = F.get("slice", F.lit(i))
        parts += [F.get(names, one["at"]).alias(f"column_{i + 1}"), one["level"].alias(f"level_{i + 1}")]
    return found.select("model_id", *parts, "n", F.col("w").alias("n_wrong"), safe_ratio(F.col("w"), F.col("n")).alias("error_rate"),
                        safe_ratio(F.col("all_w") - F.col("w"), F.col("all_n") - F.col("n")).alias("rest_error_rate"))


def error_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each scoring service fails: people described by up to three census values, worse served than any wider group."""
    rows = audit_rows(spark, base_dir).where(F.col("prediction").isNotNull())
    return worst_slices(rows.withColumn("wrong", F.col("prediction") != F.col("label")), LEVEL_SCAN_COLUMNS)


# ---------------------------------------------------------------------------
# SQL statement (DuckDB): a slice is a bit mask of its columns and the list of their values.
ERROR_SLICES_SQL = AUDIT_SQL + f""",
v AS (
  SELECT model_id, (prediction <> label)::INTEGER AS wrong, [{", ".join(f"coalesce('=' || {c}, 'null')" for c in LEVEL_SCAN_COLUMNS)}] AS v
  FROM audit WHERE prediction IS NOT NULL
),
masks AS (SELECT m::INTEGER AS mask FROM range(0, 256) r(m) WHERE bit_count(m::INTEGER) <= 3),
s AS (
  SELECT model_id, mask, list_transform(range(0, 8), lambda i: CASE WHEN (mask >> i::INTEGER) & 1 = 1 THEN v[i + 1] ELSE '' END) AS vals,
         count(*) AS n, sum(wrong) AS w
  FROM v, masks GROUP BY ALL
),
t AS (SELECT model_id, n AS tn, w AS tw FROM s WHERE mask = 0),
big AS (SELECT * FROM s JOIN t USING (model_id) WHERE n * 100 >= tn),
parents AS (
  SELECT b.*, b.mask - (1 << k::INTEGER) AS up, list_transform(range(0, 8), lambda i: CASE WHEN i = k THEN '' ELSE vals[i + 1] END) AS up_vals
  FROM big b, range(0, 8) r(k) WHERE (b.mask >> k::INTEGER) & 1 = 1
),
worst AS (
  SELECT c.model_id, c.mask, c.vals, c.n, c.w, c.tn, c.tw FROM parents c
  JOIN big p ON p.model_id = c.model_id AND p.mask = c.up AND p.vals = c.up_vals GROUP BY ALL HAVING bool_and(c.w * p.n > p.w * c.n)
),
named AS (SELECT *, list_filter(range(0, 8), lambda i: (mask >> i::INTEGER) & 1 = 1) AS pos, {LEVEL_SCAN_COLUMNS} AS names FROM worst)
SELECT model_id, {", ".join(f"names[pos[{i}] + 1] AS column_{i}, CASE WHEN vals[pos[{i}] + 1] LIKE '=%' THEN substr(vals[pos[{i}] + 1], 2) END AS level_{i}" for i in (1, 2, 3))},
       n::BIGINT AS n, w::BIGINT AS n_wrong, w / n AS error_rate, CASE WHEN tn > n THEN (tw - w) / (tn - n) END AS rest_error_rate
FROM named
"""
