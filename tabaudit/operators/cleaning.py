"""Cleaning operators: profile, dedupe, label coding and imputation.

Fitting an imputer reads the whole table once and returns a handful of fill
values (one per column) to the Spark driver; applying it is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabaudit.functions.columns import MISSING_TOKEN, income_class, is_missing, unknown_to_null
from tabaudit.functions.ranks import exact_percentiles


def profile_table(df: DataFrame) -> DataFrame:
    """Row count, nulls and exact '?' values per column, in table order.

    One aggregate pass computes every count; the result is unpivoted into one
    row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null_{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(c == F.lit(MISSING_TOKEN)).alias(f"_unk_{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_unk_{i}"))
    totals = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), F.lit(i).alias("position"),
                 F.col(f"_null_{i}").cast("long").alias("n_null"), F.col(f"_unk_{i}").cast("long").alias("n_unknown"))
        for i, field in enumerate(df.schema.fields)
    ])
    return totals.select(F.col("_n_rows").cast("long").alias("n_rows"), F.inline(entries)).select(
        "column_name", "position", "n_rows", "n_null", "n_unknown")


def dedupe_rows(df: DataFrame, answer_columns: list[str], id_column: str = "record_id") -> DataFrame:
    """One row per group of rows equal in ``answer_columns`` (nulls equal), with the smallest id.

    Grouping aggregates map-side first, so a group of many identical answers
    is reduced before the shuffle and never lands whole on one task.
    """
    return df.groupBy(*answer_columns).agg(F.min(id_column).alias(id_column)).select(id_column, *answer_columns)


def binarize_label(df: DataFrame, income: str = "income", out: str = "income_class") -> DataFrame:
    """Add the 0/1 class: 1 when the income text contains '>50K'."""
    return df.withColumn(out, income_class(F.col(income)))


def fit_mode(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-missing value per column; ties go to the smallest value.

    The columns are unpivoted to (column, value) pairs and counted with a
    map-side combine; the winner per column is a min over (-count, value).
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))).where(~is_missing(F.col("value")))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("best"))
    found = {r.column_name: r.best.value for r in best.collect()}
    return {c: found.get(c) for c in columns}


def fit_median(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of the non-null values per column (mean of the middle two for even counts)."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])))
    med = exact_percentiles(pairs, "value", [0.5], by=["column_name"])
    found = {r.column_name: r.q0 for r in med.collect()}
    return {c: found.get(c) for c in columns}


def fit_approx_median(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Approximate median per column from a bounded sketch; the rank error is at most 1/accuracy."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def fill_values(df: DataFrame, fills: dict, treat_unknown: bool = False) -> DataFrame:
    """Replace missing values of each column by its fill value.

    With ``treat_unknown`` the exact '?' token also counts as missing.
    """
    out = {}
    for c, v in fills.items():
        col = F.col(c)
        missing = is_missing(col) if treat_unknown else col.isNull()
        out[c] = F.when(missing, F.lit(v)).otherwise(col) if v is not None else col
    return df.withColumns(out)


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows in which none of ``columns`` is null or exactly '?'."""
    types = dict(df.dtypes)
    cond = None
    for c in columns:
        ok = ~is_missing(F.col(c)) if types[c] == "string" else F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def unknown_as_null(df: DataFrame) -> DataFrame:
    """Every string column: exactly '?' becomes null."""
    return df.withColumns({f.name: unknown_to_null(F.col(f.name))
                           for f in df.schema.fields if isinstance(f.dataType, StringType)})
