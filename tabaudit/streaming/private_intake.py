"""Streaming intake under local privacy: sensitive flags are noised before anything is stored.

The stream's first step replaces age and gender by their noised flags, so state, shuffle files and the table
only ever hold noised values.  A draw depends on the secret key, the column and the record alone: a
record resent in a later batch, or read again after a restart, gets the same flags, and noise cannot be averaged out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.draws import noise_key
from tabaudit.operators import privacy, trees
from tabaudit.plans.explain import PRIVATE_MODEL
from tabaudit.plans.privacy import MAIN_PLAN, noise_plan
from tabaudit.session import run_dir
from tabaudit.sources.arrivals import arriving_rows, stored_table
from tabaudit.sources.tables import table

#: Answers that are kept as they are, besides relationship.
KEPT = ["workclass", "education", "educational_num", "marital_status", "occupation", "relationship", "race", "capital_gain",
        "capital_loss", "hours_per_week", "native_country", "income"]
#: Relationships that tell a person's sex, and what replaces them.
TELLING, NEUTRAL = ("Husband", "Wife"), "Married"


def private_answers(records: DataFrame, flags: list[trees.FeatureSpec], plan: dict[str, tuple[float, float]], key: str) -> DataFrame:
    """record_id, the noised flags and the answers that do not give them away; the flags are read as the model's inputs."""
    true_flags = [column.cast("int").alias(spec.name) for spec, column in zip(flags, trees.feature_columns(flags))]
    relationship = F.when(F.col("relationship").isin(*TELLING), F.lit(NEUTRAL)).otherwise(F.col("relationship"))
    rows = records.select("record_id", *true_flags, *KEPT).withColumn("relationship", relationship)
    noised = privacy.privatize(rows, key, {spec.name: plan[spec.name] for spec in flags})
    return noised.select("record_id", *[f"{spec.name}_private" for spec in flags], *KEPT)


def run_private_intake(spark: SparkSession, source_dir: str, flags: list[trees.FeatureSpec], plan: dict[str, tuple[float, float]],
                       table_dir: str, checkpoint_dir: str, key: str | None = None, file_glob: str = "census_records*.parquet",
                       files_per_batch: int = 64) -> DataFrame:
    """Appends every record that has arrived since the last run to the private table, once; returns the table.

    Seen ids are kept in the checkpoint's state.  On large streams use the RocksDB state store provider.
    """
    stream = arriving_rows(spark, source_dir, file_glob, files_per_batch)
    # Noise comes before the shuffle by record, which writes rows to disk.
    rows = private_answers(stream, flags, plan, noise_key(spark, key)).dropDuplicates(["record_id"])
    query = (rows.writeStream.format("parquet").outputMode("append").option("path", table_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table_dir)


def sensitive_inputs(spark: SparkSession, base_dir: str) -> list[trees.FeatureSpec]:
    """How the private model reads the age and sex flags from a record."""
    specs = trees.load_features(table(spark, base_dir, "model_features"), PRIVATE_MODEL)
    return [next(spec for spec in specs if spec.name == name) for name in ("age_binary", "sex_Male")]


def streaming_private_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """census_records collected as a stream into a fresh table that never holds a true age or gender."""
    out = run_dir(spark, "streaming_private_intake")
    return run_private_intake(spark, base_dir, sensitive_inputs(spark, base_dir), noise_plan(spark, base_dir, MAIN_PLAN),
                              os.path.join(out, "records"), os.path.join(out, "checkpoint"), file_glob=stored_table("census_records"))
