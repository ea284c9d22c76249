"""Encoding and splitting jobs on the cleaned census table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.functions.columns import flag, right_closed_bins
from tabaudit.operators import features
from tabaudit.plans.census import CLEAN_TABLE_SQL, RECORDS_SQL
from tabaudit.plans.prep import CensusPrep
from tabaudit.session import run_dir
from tabaudit.sources.tables import SCALED_COLUMNS, collect_small, feature_roles, renamed_records


def binarize_at_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """age_binary: 1 for clean rows strictly older than the exact median age."""
    prep = CensusPrep(spark, base_dir)
    med = prep.median_age
    return prep.clean.select("record_id", flag(F.col("age") > F.lit(med)).alias("age_binary"),
                             F.lit(med).cast("double").alias("median_age"))


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four numeric model inputs as z-scores with the population deviation."""
    prep = CensusPrep(spark, base_dir)
    return features.standardize(prep.clean, prep.scaler).select("record_id", *SCALED_COLUMNS)


def one_hot(spark: SparkSession, base_dir: str, drop: list[str] | None = None) -> DataFrame:
    """Sparse one-hot encoding: one (record_id, feature, feature_index) per set indicator."""
    prep = CensusPrep(spark, base_dir)
    return features.one_hot_long(prep.clean, "record_id", prep.levels(drop))


def feature_list(spark: SparkSession, names: list[str]) -> DataFrame:
    """The ordered feature names with their positions in the model array."""
    return spark.createDataFrame(list(enumerate(names)), "feature_index int, feature string")


def assemble_features(spark: SparkSession, base_dir: str, drop: list[str] | None = None,
                      names_dir: str | None = None) -> DataFrame:
    """The model matrix: scaled numbers, indicators, then age_binary, as one array per row.

    The ordered feature-name list is written beside the run (or to
    ``names_dir``) so models and explanations can name array positions.
    """
    prep = CensusPrep(spark, base_dir)
    rows, names = prep.assembled(drop)
    target = names_dir or os.path.join(run_dir(spark, "assemble_features"), "feature_names")
    feature_list(spark, names).coalesce(1).write.mode("overwrite").parquet(target)
    return rows


def bin_specs(spark: SparkSession, base_dir: str) -> dict[str, tuple[list[float], list[str]]]:
    """Renamed column -> (edges, labels) for every binned column of feature_roles."""
    rows = collect_small(feature_roles(spark, base_dir).where(F.col("bin_edges").isNotNull())
                         .select("renamed", "bin_edges", "bin_labels"), 1000)
    return {r.renamed: (list(r.bin_edges), list(r.bin_labels)) for r in rows}


def bin_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and weekly hours labelled with the right-closed bins of feature_roles."""
    specs = bin_specs(spark, base_dir)
    rows = renamed_records(spark, base_dir).select("record_id", "age", "hours_per_week")
    age_edges, age_labels = specs["age"]
    hour_edges, hour_labels = specs["hours_per_week"]
    return rows.select(
        "record_id", "age", right_closed_bins(F.col("age"), age_edges, age_labels).alias("age_group"),
        "hours_per_week",
        right_closed_bins(F.col("hours_per_week"), hour_edges, hour_labels).alias("hours_group"))


def intersect_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """sex_Male, age_binary and the intersectional privileged flag of every clean row."""
    prep = CensusPrep(spark, base_dir)
    return prep.with_flags().select("record_id", "sex_Male", "age_binary", "combined_privileged_group")


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Exact 60/20/20 split of the clean rows within each income class."""
    return CensusPrep(spark, base_dir).split(seed)


def split_sizes(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Rows and share of rows in each split."""
    split = CensusPrep(spark, base_dir).split(seed)
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("split", "n_rows", (F.col("n_rows") / total).alias("share"))


def class_distribution(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Each class's share of the rows within each split."""
    split = CensusPrep(spark, base_dir).split(seed)
    counts = split.groupBy("split", "income_class").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("split"))
    return counts.select("split", "income_class", "n_rows", (F.col("n_rows") / total).alias("share"))


def balanced_weights(rows: DataFrame, label: str = "income_class") -> DataFrame:
    """Weight each row by n / (2 * n_class) so both classes weigh the same in total."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    table = F.broadcast(counts.crossJoin(total))
    return rows.join(table, label).withColumn(
        "weight", F.col("_n") / (F.lit(2.0) * F.col("_nc"))).drop("_nc", "_n")


def balanced_weights_query(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Balanced class weights of the training rows of the stratified split."""
    train = CensusPrep(spark, base_dir).split(seed).where(F.col("split") == "train")
    return balanced_weights(train.select("record_id", "income_class")).select("record_id", "income_class", "weight")


# ---------------------------------------------------------------------------
# SQL statements (DuckDB).

BINARIZE_AT_MEDIAN_SQL = f"""
WITH clean AS ({CLEAN_TABLE_SQL}), m AS (SELECT quantile_cont(age, 0.5) AS med FROM clean)
SELECT record_id, CASE WHEN age > (SELECT med FROM m) THEN 1 ELSE 0 END::INTEGER AS age_binary,
       (SELECT med FROM m)::DOUBLE AS median_age
FROM clean
"""

STANDARDIZE_SQL = (
    f"WITH clean AS ({CLEAN_TABLE_SQL}), s AS (SELECT "
    + ", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in SCALED_COLUMNS)
    + " FROM clean) SELECT record_id, "
    + ", ".join(f"CASE WHEN {c}_s = 0 THEN {c} - {c}_m ELSE ({c} - {c}_m) / {c}_s END AS {c}"
                for c in SCALED_COLUMNS)
    + " FROM clean, s"
)

# (column, level) cells of the clean table, numbered in column then level order.
_CELLS_SQL = f"""
WITH clean AS ({CLEAN_TABLE_SQL}),
cells AS (
  SELECT record_id, pos, column_name, level FROM clean
  UNPIVOT (level FOR column_name IN (workclass, education, marital_status, occupation,
                                      relationship, race, sex, native_country))
  JOIN (VALUES ('workclass', 0), ('education', 1), ('marital_status', 2), ('occupation', 3),
               ('relationship', 4), ('race', 5), ('sex', 6), ('native_country', 7)) AS o(cname, pos)
    ON o.cname = column_name
),
levels AS (
  SELECT pos, column_name, level, column_name || '_' || level AS feature,
         (row_number() OVER (ORDER BY pos, level) - 1)::INTEGER AS feature_index
  FROM (SELECT DISTINCT pos, column_name, level FROM cells)
)
"""

ONE_HOT_SQL = _CELLS_SQL + """
SELECT c.record_id, l.feature, l.feature_index
FROM cells c JOIN levels l USING (column_name, level)
"""

ASSEMBLE_FEATURES_SQL = (
    _CELLS_SQL
    + ", s AS (SELECT " + ", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in SCALED_COLUMNS)
    + """, quantile_cont(age, 0.5) AS med FROM clean),
ind AS (
  SELECT c.record_id, list(CASE WHEN x.record_id IS NULL THEN 0.0 ELSE 1.0 END ORDER BY l.feature_index) AS v
  FROM clean c CROSS JOIN levels l
  LEFT JOIN cells x ON x.record_id = c.record_id AND x.column_name = l.column_name AND x.level = l.level
  GROUP BY c.record_id
)
SELECT c.record_id, c.income_class,
       list_concat([""" + ", ".join(
        f"CASE WHEN s.{c}_s = 0 THEN c.{c} - s.{c}_m ELSE (c.{c} - s.{c}_m) / s.{c}_s END"
        for c in SCALED_COLUMNS) + """], ind.v, [CASE WHEN c.age > s.med THEN 1.0 ELSE 0.0 END]) AS features
FROM clean c JOIN ind USING (record_id) CROSS JOIN s
"""
)

INTERSECT_GROUPS_SQL = f"""
WITH clean AS ({CLEAN_TABLE_SQL}), m AS (SELECT quantile_cont(age, 0.5) AS med FROM clean),
f AS (SELECT record_id, CASE WHEN sex = 'Male' THEN 1 ELSE 0 END::INTEGER AS sex_Male,
             CASE WHEN age > (SELECT med FROM m) THEN 1 ELSE 0 END::INTEGER AS age_binary FROM clean)
SELECT record_id, sex_Male, age_binary,
       CASE WHEN sex_Male = 1 AND age_binary = 1 THEN 1 ELSE 0 END::INTEGER AS combined_privileged_group
FROM f
"""

BIN_NUMERIC_SQL = f"""
SELECT record_id, age,
       CASE WHEN age > 16 AND age <= 35 THEN 'Young' WHEN age > 35 AND age <= 90 THEN 'Aged' END AS age_group,
       hours_per_week,
       CASE WHEN hours_per_week > 0.9 AND hours_per_week <= 25 THEN 'PartTime'
            WHEN hours_per_week > 25 AND hours_per_week <= 39 THEN 'MidTime'
            WHEN hours_per_week > 39 AND hours_per_week <= 40 THEN 'FullTime'
            WHEN hours_per_week > 40 AND hours_per_week <= 55 THEN 'OverTime'
            WHEN hours_per_week > 55 AND hours_per_week <= 100 THEN 'BrainDrain' END AS hours_group
FROM ({RECORDS_SQL})
"""

# Split sizes follow from the class sizes alone.
_SPLIT_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_TABLE_SQL}),
k AS (SELECT income_class, count(*) AS n FROM clean GROUP BY 1),
t AS (SELECT income_class, n, ceil(n / 5) AS te FROM k),
v AS (SELECT income_class, n, te, ceil((n - te) / 4) AS va FROM t),
c AS (
  SELECT income_class, 'test' AS split, te AS n_rows FROM v
  UNION ALL SELECT income_class, 'validation', va FROM v
  UNION ALL SELECT income_class, 'train', n - te - va FROM v
)
"""

SPLIT_SIZES_SQL = _SPLIT_COUNTS_SQL + """
SELECT split, sum(n_rows)::BIGINT AS n_rows, sum(n_rows) / (SELECT sum(n_rows) FROM c) AS share
FROM c GROUP BY split
"""

CLASS_DISTRIBUTION_SQL = _SPLIT_COUNTS_SQL + """
SELECT split, income_class, n_rows::BIGINT AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share
FROM c WHERE n_rows > 0
"""
