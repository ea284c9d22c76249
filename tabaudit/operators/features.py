"""Feature encoders: median flag, z-scores, one-hot levels, bins and the model matrix.

Fitting returns small statistics (a mean and deviation per column, a sorted
level list); applying them is a single projection over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabaudit.functions.columns import flag
from tabaudit.functions.ranks import BROADCAST_ROWS, exact_percentiles


def fit_median_value(df: DataFrame, column: str) -> float | None:
    """Exact median of one column over all rows."""
    rows = exact_percentiles(df, column, [0.5]).collect()
    return rows[0].q0 if rows else None


def binarize_at(df: DataFrame, column: str, cut: float, out: str) -> DataFrame:
    """``out`` is 1 when ``column`` is strictly greater than ``cut``, else 0."""
    return df.withColumn(out, flag(F.col(column) > F.lit(cut)))


def fit_standardizer(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in columns}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / deviation, or x - mean for a constant column."""
    out = {}
    for c, (mean, sd) in stats.items():
        centred = F.col(c) - F.lit(mean)
        out[c] = centred / F.lit(sd) if sd else centred
    return df.withColumns(out)


@dataclass
class LevelTable:
    """Ordered one-hot features: (column, level, feature name, index)."""

    entries: list[tuple[str, str, str, int]] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [e[2] for e in self.entries]

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            self.entries, "column_name string, level string, feature string, feature_index int")


def fit_levels(df: DataFrame, columns: list[str], drop: list[str] | None = None,
               max_levels: int = BROADCAST_ROWS) -> LevelTable:
    """Distinct non-null levels of each column, ordered by column then level (code-point order).

    Feature names are ``<column>_<level>``; names in ``drop`` are removed
    before numbering.  The level list is the fitted state of the encoder, so
    it must stay small: more than ``max_levels`` levels is an error.
    """
    drop = set(drop or [])
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for i, c in enumerate(columns)
    ]))).where(F.col("level").isNotNull()).distinct()
    rows = pairs.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"more than {max_levels} one-hot levels")
    ordered = sorted(rows, key=lambda r: (r.pos, r.level.encode("utf-8")))
    entries = []
    for r in ordered:
        name = f"{r.column_name}_{r.level}"
        if name in drop:
            continue
        entries.append((r.column_name, r.level, name, len(entries)))
    return LevelTable(entries)


def one_hot_long(df: DataFrame, id_column: str, levels: LevelTable) -> DataFrame:
    """One row per (row, column) whose level is a kept feature: id, feature, feature_index.

    The row's value is matched against the broadcast level table; unseen
    levels and nulls produce no row (all indicators zero).
    """
    columns = sorted({e[0] for e in levels.entries}, key=lambda c: [e[0] for e in levels.entries].index(c))
    spark = df.sparkSession
    table = F.broadcast(levels.to_frame(spark))
    cells = df.select(id_column, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns
    ])))
    return cells.join(table, ["column_name", "level"]).select(id_column, "feature", "feature_index")


def indicator_columns(levels: LevelTable):
    """One 0/1 double expression per kept feature, in feature order."""
    return [F.when(F.col(col) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
            for col, level, _, _ in levels.entries]


def decode_features(rows: DataFrame, levels: LevelTable, scaler: dict[str, tuple[float, float]],
                    features: str = "features", scaled: list[str] | None = None) -> DataFrame:
    """Readable columns back from model arrays: numbers unscaled, each category's set level.

    The array layout is the one ``assemble``-style encoders write: the scaled
    numbers, then one indicator per level, then ``age_binary``.  A category
    whose indicators are all zero (an unseen level) decodes to null.
    """
    scaled = list(scaled or scaler.keys())
    arr = F.col(features)
    out = {}
    for i, c in enumerate(scaled):
        mean, sd = scaler[c]
        out[c] = arr.getItem(i) * F.lit(sd if sd else 1.0) + F.lit(mean)
    start = len(scaled)
    by_column: dict[str, list[tuple[int, str]]] = {}
    for pos, (col, level, _, _) in enumerate(levels.entries):
        by_column.setdefault(col, []).append((start + pos, level))
    for col, items in by_column.items():
        out[col] = F.coalesce(*[F.when(arr.getItem(p) == 1.0, F.lit(level)) for p, level in items],
                              F.lit(None).cast("string"))
    out["age_binary"] = arr.getItem(start + len(levels.entries)).cast("int")
    return rows.withColumns(out)
