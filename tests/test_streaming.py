"""Streaming intake: each record_id once across batches and a restart from the checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from tabaudit.streaming.intake import run_record_intake, streaming_record_intake
from tabaudit.streaming.private_intake import streaming_private_intake
from tabaudit.streaming.scoring import streaming_record_scoring


def land(df, path):
    """Write a DataFrame as one Parquet file, keeping timestamps as UTC instants."""
    pdf = df.toPandas()
    for name, kind in df.dtypes:
        if kind == "timestamp":
            pdf[name] = pdf[name].dt.tz_localize("UTC")
    pdf.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_intake_survives_restart(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/census_records.parquet")
    src = tmp_path / "landing"
    # Three arrival files; the third repeats rows of the first, as resubmitted copies would.
    parts = records.randomSplit([0.5, 0.5], seed=1)
    src.mkdir()
    land(parts[0], src / "census_records_1.parquet")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = run_record_intake(spark, str(src), table, ckpt)
    assert first.count() == parts[0].select("record_id").distinct().count()
    land(parts[1], src / "census_records_2.parquet")
    land(parts[0].limit(50), src / "census_records_3.parquet")
    final = run_record_intake(spark, str(src), table, ckpt)
    assert final.count() == final.select("record_id").distinct().count()
    expected = records.distinct()
    assert final.exceptAll(expected).count() == 0
    assert expected.exceptAll(final).count() == 0
    assert os.path.isdir(os.path.join(table, "_spark_metadata"))


def in_folders(spark, small_dir, to):
    """A copy of the small tables in which every table is a folder of several files."""
    for name in ("census_records", "score_log", "model_features", "tree_nodes", "group_rules", "noise_plans", "feature_roles"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{to}/{name}.parquet")
    return str(to)


@pytest.mark.parametrize("query", [streaming_record_intake, streaming_record_scoring, streaming_private_intake])
def test_streams_read_tables_of_several_files(spark, small_dir, tmp_path, query):
    got, want = query(spark, in_folders(spark, small_dir, tmp_path)), query(spark, small_dir)
    assert want.count() > 0
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_streaming_scores_equal_batch_scores(spark, small_dir, tmp_path):
    from tabaudit.plans import models
    from tabaudit.plans.models import ensemble, model_ids
    from tabaudit.streaming.scoring import run_record_scoring
    records = spark.read.parquet(f"{small_dir}/census_records.parquet")
    src = tmp_path / "landing"
    src.mkdir()
    parts = records.randomSplit([0.5, 0.5], seed=2)
    ensembles = [ensemble(spark, small_dir, m) for m in model_ids(spark, small_dir)]
    table, ckpt = str(tmp_path / "scores"), str(tmp_path / "ckpt")
    for i, part in enumerate([parts[0], parts[1], parts[0].limit(40)]):
        land(part, src / f"census_records_{i}.parquet")
        got = run_record_scoring(spark, str(src), ensembles, table, ckpt)
    want = models.score_rows(spark, small_dir)
    assert got.count() == want.count()
    joined = got.alias("g").join(want.alias("w"), ["record_id", "model_id"])
    assert joined.count() == want.count()
    assert joined.where(F.abs(F.col("g.raw_score") - F.col("w.raw_score")) > 1e-12).count() == 0
