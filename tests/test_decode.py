"""Decoding model arrays gives back the cleaned values (an exact round trip)."""

import numpy as np
import pytest

from tabaudit.operators import features
from tabaudit.plans.prep import CensusPrep
from tabaudit.sources.tables import SCALED_COLUMNS, TEXT_COLUMNS


def test_round_trip(spark, small_dir):
    prep = CensusPrep(spark, small_dir)
    rows, _ = prep.assembled()
    decoded = features.decode_features(rows, prep.levels(), prep.scaler).drop("features", "income_class")
    clean = prep.clean.select("record_id", *SCALED_COLUMNS, *TEXT_COLUMNS)
    got = decoded.select("record_id", *SCALED_COLUMNS, *TEXT_COLUMNS).toPandas().sort_values("record_id")
    want = clean.toPandas().sort_values("record_id")
    assert (got[TEXT_COLUMNS].values == want[TEXT_COLUMNS].values).all()
    assert np.allclose(got[SCALED_COLUMNS].values, want[SCALED_COLUMNS].values, atol=1e-9)


def test_unseen_level_decodes_to_null(spark):
    levels = features.LevelTable([("c", "a", "c_a", 0), ("c", "b", "c_b", 1)])
    df = spark.createDataFrame([([0.5, 0.0, 0.0, 1.0],)], "features array<double>")
    row = features.decode_features(df, levels, {"x": (1.0, 2.0)}).collect()[0]
    assert row.c is None and row.x == 2.0 and row.age_binary == 1
