"""Streaming scoring: each census record scored by every stored ensemble once, when it first arrives.

One streaming dedupe on record_id feeds a single projection that scores
every model (vectorized UDFs over Arrow batches); the scores are then
unpivoted to one row per (record, model) and appended through the file sink,
which commits each micro-batch exactly once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.operators import trees
from tabaudit.plans.models import ensemble, model_ids
from tabaudit.session import run_dir
from tabaudit.sources.arrivals import arriving_rows, stored_table

# Files read per micro-batch: bounds each batch's size on a large landing folder.
FILES_PER_BATCH = 64


def start_record_scoring(spark: SparkSession, source_dir: str, ensembles: list[trees.Ensemble], table_dir: str,
                         checkpoint_dir: str, file_glob: str = "census_records*.parquet"):
    """Start the scoring stream over Parquet files of ``source_dir``; returns the streaming query."""
    stream = arriving_rows(spark, source_dir, file_glob, FILES_PER_BATCH)
    unique = stream.dropDuplicates(["record_id"])
    raw = [trees.raw_score(e).alias(f"_s{i}") for i, e in enumerate(ensembles)]
    scored = unique.select("record_id", *raw)
    rows = scored.select("record_id", F.inline(F.array(*[
        F.struct(F.lit(e.model_id).alias("model_id"), F.col(f"_s{i}").alias("raw_score"))
        for i, e in enumerate(ensembles)])))
    out = rows.select("record_id", "model_id", "raw_score",
                      (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw_score")))).alias("p1"),
                      F.when(F.col("raw_score") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("prediction"))
    return (out.writeStream.format("parquet").outputMode("append")
            .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def run_record_scoring(spark: SparkSession, source_dir: str, ensembles: list[trees.Ensemble], table_dir: str,
                       checkpoint_dir: str, file_glob: str = "census_records*.parquet") -> DataFrame:
    """Score every record now available, then return the score table."""
    start_record_scoring(spark, source_dir, ensembles, table_dir, checkpoint_dir, file_glob).awaitTermination()
    return spark.read.parquet(table_dir)


def streaming_record_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """census_records scored as a stream by every stored ensemble into a fresh score table."""
    out = run_dir(spark, "streaming_record_scoring")
    ensembles = [ensemble(spark, base_dir, m) for m in model_ids(spark, base_dir)]
    return run_record_scoring(spark, base_dir, ensembles, os.path.join(out, "scores"),
                              os.path.join(out, "checkpoint"), stored_table("census_records"))
