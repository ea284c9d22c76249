"""Readers for the census audit tables.

Every table lives as ``<base_dir>/<name>.parquet``.  Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The fourteen answer columns of a census record, after renaming, in the order
# of the delivered files (the sampling weight fnlwgt is left out).
CENSUS_COLUMNS = [
    "age", "workclass", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain",
    "capital_loss", "hours_per_week", "native_country", "income",
]
TEXT_COLUMNS = [
    "workclass", "education", "marital_status", "occupation",
    "relationship", "race", "sex", "native_country",
]
NUMERIC_COLUMNS = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
SCALED_COLUMNS = ["education_num", "capital_gain", "capital_loss", "hours_per_week"]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def collect_small(df: DataFrame, limit: int = 100_000) -> list:
    """Collect a metadata table, refusing one that is larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of metadata, found more")
    return rows


def rename_map(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Stored census_records column name -> renamed column, from feature_roles.

    The delivered names use '-', which the stored table writes as '_'.
    """
    rows = collect_small(table(spark, base_dir, "feature_roles").select("column_name", "renamed"), 1000)
    return {r.column_name.replace("-", "_"): r.renamed for r in rows}


def renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Apply a rename map to the columns that are present."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def census_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """census_records as stored, repeats included."""
    return table(spark, base_dir, "census_records")


def records_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """census_records with each record_id once.

    Rows sharing a record_id are identical copies, so any copy may stay.  The
    shuffle is on record_id, whose copies are few, so no task gets a hot key.
    """
    return census_records(spark, base_dir).dropDuplicates(["record_id"])


def renamed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records once each, with the renamed census columns."""
    return renamed(records_once(spark, base_dir), rename_map(spark, base_dir))


def renamed_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored rows, repeats included, with the renamed census columns."""
    return renamed(census_records(spark, base_dir), rename_map(spark, base_dir))


def feature_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "feature_roles")
