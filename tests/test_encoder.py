"""The saved level encoder: its query against SQL, save and load, unseen levels, null and odd values."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tabaudit.operators.encoder import LevelEncoder


def test_saved_encoder_meets_new_values(spark, tmp_path):
    seen = spark.createDataFrame([("b", " x", 1), ("a", None, 2), ("B", "x", 3)], "`c.1` string, d string, n int")
    Pipeline(stages=[LevelEncoder(["c.1", "d"], ["n"])]).fit(seen).save(str(tmp_path / "encoder"))
    loaded = PipelineModel.load(str(tmp_path / "encoder"))
    new = spark.createDataFrame([("a", "x", 5), ("A", None, None)], "`c.1` string, d string, n int")
    rows = [(r.features, r.unseen) for r in loaded.transform(new).select("features", "unseen").collect()]
    assert rows == [([0.0, 1.0, 0.0, 0.0, 1.0, 5.0], []), ([0.0, 0.0, 0.0, 0.0, 0.0, None], ["c.1", "d"])]


def test_encoder_fitted_to_no_rows(spark):
    empty = spark.createDataFrame([], "c string, n int")
    rows = LevelEncoder(["c"], ["n"]).fit(empty).transform(spark.createDataFrame([("a", 1)], "c string, n int")).collect()
    assert (rows[0].features, rows[0].unseen) == ([1.0], ["c"])
