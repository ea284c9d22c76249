"""The prepared census table shared by the feature, split and privacy jobs.

``CensusPrep`` cleans the records once, writes the cleaned table to the
shared folder (so later steps read files instead of re-running the dedupe
shuffle, and survive executor loss), and fits the small encoders on it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import flag
from tabaudit.functions.draws import seeded_hash
from tabaudit.functions.ranks import rank_in_group
from tabaudit.operators import features
from tabaudit.plans.census import clean_records
from tabaudit.session import materialize
from tabaudit.sources.tables import SCALED_COLUMNS, TEXT_COLUMNS, renamed_raw_records


class CensusPrep:
    """Cleaned census rows and the encoders fitted on them."""

    def __init__(self, spark: SparkSession, base_dir: str, persist: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.persist = persist

    @cached_property
    def _cleaned(self) -> tuple[DataFrame, dict]:
        raw = renamed_raw_records(self.spark, self.base_dir)
        return clean_records(raw, self.persist)

    @property
    def clean(self) -> DataFrame:
        return self._cleaned[0]

    @cached_property
    def median_age(self) -> float:
        """Exact median age of the clean rows.

        Cleaning fills missing ages with the median of the known ones, and
        adding copies of a median leaves it unchanged, so the fitted fill
        value is the clean table's median.
        """
        fitted = self._cleaned[1]["medians"].get("age")
        return fitted if fitted is not None else features.fit_median_value(self.clean, "age")

    @cached_property
    def scaler(self) -> dict[str, tuple[float, float]]:
        return features.fit_standardizer(self.clean, SCALED_COLUMNS)

    def levels(self, drop: list[str] | None = None) -> features.LevelTable:
        return features.fit_levels(self.clean, TEXT_COLUMNS, drop)

    def with_flags(self) -> DataFrame:
        """Clean rows with sex_Male, age_binary and the intersectional group flag."""
        rows = self.clean.withColumn("sex_Male", flag(F.col("sex") == F.lit("Male")))
        rows = features.binarize_at(rows, "age", self.median_age, "age_binary")
        return rows.withColumn("combined_privileged_group",
                               flag((F.col("sex_Male") == 1) & (F.col("age_binary") == 1)))

    def assembled(self, drop: list[str] | None = None) -> tuple[DataFrame, list[str]]:
        """record_id, income_class and the ordered feature array, with the feature names."""
        levels = self.levels(drop)
        scaled = features.standardize(self.clean, self.scaler)
        rows = features.binarize_at(scaled, "age", self.median_age, "age_binary")
        values = [F.col(c).cast("double") for c in SCALED_COLUMNS] + features.indicator_columns(levels) \
            + [F.col("age_binary").cast("double")]
        names = SCALED_COLUMNS + levels.names + ["age_binary"]
        out = rows.select("record_id", "income_class", F.array(*values).alias("features"))
        return out, names

    def split(self, seed: int = 42) -> DataFrame:
        """record_id, income_class, split: exact 60/20/20 within each class."""
        return stratified_split(self.clean.select("record_id", "income_class"), "income_class", seed)


def split_counts(n: F.Column) -> tuple[F.Column, F.Column]:
    """Test and validation sizes for a class of n rows: ceil(n/5), then ceil(rest/4)."""
    test = F.ceil(n / F.lit(5))
    validation = F.ceil((n - test) / F.lit(4))
    return test, validation


def stratified_split(rows: DataFrame, label: str, seed: int = 42, id_column: str = "record_id") -> DataFrame:
    """Assign each row to test, validation or train with exact counts per class.

    Rows of a class are ordered by a seeded hash of their id (a reproducible
    random permutation, independent of partitioning); the first ceil(n/5)
    are test and the next ceil((n - test)/4) validation.  Ranks come from
    bucketed running counts, so no class is ever sorted on a single task.
    """
    ranked = rank_in_group(rows, [label], seeded_hash(seed, F.col(id_column)), [id_column])
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    test, validation = split_counts(F.col("_n"))
    sizes = sizes.select(label, test.alias("_test"), validation.alias("_val"))
    joined = ranked.join(F.broadcast(sizes), label)
    split = (F.when(F.col("_rank") <= F.col("_test"), F.lit("test"))
             .when(F.col("_rank") <= F.col("_test") + F.col("_val"), F.lit("validation"))
             .otherwise(F.lit("train")))
    return joined.select(*rows.columns, split.alias("split"))


def random_split(rows: DataFrame, key_columns: list[str], seed: int = 42) -> DataFrame:
    """Unstratified split: n - floor(0.8 n) test, then of the m others floor(0.75 m) train.

    The order is a seeded hash of the key columns, as in ``stratified_split``.  Rows are written first, as
    counting and ranking read them several times.
    """
    rows = materialize(rows, rows.sparkSession, "rows_to_split")
    keyed = rows.withColumn("_all", F.lit(0))
    ranked = rank_in_group(keyed, ["_all"], seeded_hash(seed, *[F.col(c) for c in key_columns]), key_columns)
    n = rows.agg(F.count(F.lit(1)).alias("n")).collect()[0].n
    m = (n * 8) // 10
    train = (m * 3) // 4
    split = (F.when(F.col("_rank") <= F.lit(train), F.lit("train"))
             .when(F.col("_rank") <= F.lit(m), F.lit("validation"))
             .otherwise(F.lit("test")))
    return ranked.select(*rows.columns, split.alias("split"))
