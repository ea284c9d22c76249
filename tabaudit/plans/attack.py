"""What the noise on age and sex really hides: an attacker guesses the true flags from the private table."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.ranks import union_all
from tabaudit.operators.encoder import LevelEncoder
from tabaudit.plans.privacy import OPEN_COLUMNS, SENSITIVE, private_rows
from tabaudit.session import materialize, run_dir
from tabaudit.sources.tables import SCALED_COLUMNS


def attack_flag(rows: DataFrame, flag: str, noised: list[str], categorical: list[str], numeric: list[str]) -> DataFrame:
    """record_id, flag, truth, noised and p1: each half of ``rows`` (column ``half``, 0 or 1) guessed by a model of the other.

    Given the truth, the noise is independent of everything else, so its evidence and that of the other columns add
    up in log-odds, which is what a logistic regression fits.  Without rows to learn from, the noised value is the guess.
    """
    parts = []
    for half in (0, 1):
        known, target = rows.where(F.col("half") != half), rows.where(F.col("half") == half)
        encoder = LevelEncoder(categorical, [*noised, *numeric]).fit(known)

        def inputs(part: DataFrame, encoder=encoder) -> DataFrame:
            filled = F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))
            return encoder.transform(part).withColumn("inputs", array_to_vector(filled))

        if known.isEmpty():
            guessed = target.withColumn("p1", F.col(f"{flag}_private").cast("double"))
        else:
            model = LogisticRegression(featuresCol="inputs", labelCol=flag, regParam=1e-4).fit(inputs(known))
            # A model that only saw zeros knows a single class.
            guessed = model.transform(inputs(target)).withColumn("p1", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))
        parts.append(guessed.select("record_id", F.lit(flag).alias("flag"), F.col(flag).cast("int").alias("truth"),
                                    F.col(f"{flag}_private").cast("int").alias("noised"), "p1"))
    return union_all(parts)


def private_flag_attack(spark: SparkSession, base_dir: str, key: str | None = None, seed: int = 42) -> DataFrame:
    """Everyone's true age and sex flag guessed by a model that never saw it, from the private table.

    Writes how often the guess and the noised value are right, per flag, to a new folder (``success``).
    """
    noised = [f"{flag}_private" for flag in SENSITIVE]
    rows = private_rows(spark, base_dir, key=key).withColumn("half", F.pmod(F.xxhash64(F.lit(seed), "record_id"), F.lit(2)))
    numeric = [*SCALED_COLUMNS, "income_class"]
    rows = materialize(rows.select("record_id", "half", *SENSITIVE, *noised, *OPEN_COLUMNS, *numeric), spark, "attacked_rows")
    found = union_all([attack_flag(rows, flag, noised, OPEN_COLUMNS, numeric) for flag in SENSITIVE])
    found = materialize(found.withColumn("guess", (F.col("p1") > 0.5).cast("int")), spark, "private_flag_attack")
    right = [F.avg((F.col(c) == F.col("truth")).cast("int")).alias(f"{c}_right") for c in ("guess", "noised")]
    found.groupBy("flag").agg(*right).coalesce(1).write.parquet(f"{run_dir(spark, 'private_flag_attack')}/success")
    return found
