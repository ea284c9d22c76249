"""Streaming intake of census records: each record_id written once, across batches and restarts.

The stream deduplicates on record_id with Structured Streaming's state
store (kept in the checkpoint), and the Parquet file sink commits each
micro-batch through its metadata log, so a restart from the checkpoint
neither loses nor repeats a row.  Late rows carry no watermark and are kept
like any other.  On large streams, run with the RocksDB state store
provider so the record_id state spills to disk on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabaudit.session import run_dir
from tabaudit.sources.arrivals import arriving_rows, stored_table


def start_record_intake(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        file_glob: str = "census_records*.parquet", files_per_batch: int = 64):
    """Start the intake stream over Parquet files of ``source_dir``; returns the streaming query."""
    stream = arriving_rows(spark, source_dir, file_glob, files_per_batch)
    unique = stream.dropDuplicates(["record_id"])
    return (unique.writeStream.format("parquet").outputMode("append")
            .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def run_record_intake(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      file_glob: str = "census_records*.parquet") -> DataFrame:
    """Process every file now available, then return the record table."""
    query = start_record_intake(spark, source_dir, table_dir, checkpoint_dir, file_glob)
    query.awaitTermination()
    return spark.read.parquet(table_dir)


def streaming_record_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """The census_records table ingested as a stream into a fresh record table."""
    out = run_dir(spark, "streaming_record_intake")
    return run_record_intake(spark, base_dir, os.path.join(out, "records"), os.path.join(out, "checkpoint"),
                             stored_table("census_records"))
