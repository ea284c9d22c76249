"""Model inputs reach a task as one column per source, with the values of one column per input."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabaudit.operators import trees


def test_packed_inputs_equal_one_column_per_input(spark):
    specs = [trees.FeatureSpec(0, "age", "age", "value", None, None), trees.FeatureSpec(1, "sex_F", "sex", "indicator", "F", None),
             trees.FeatureSpec(2, "old", "age", "above", None, 37.0), trees.FeatureSpec(3, "sex_M", "sex", "indicator", "M", None),
             trees.FeatureSpec(4, "sex_F_again", "sex", "indicator", "F", None), trees.FeatureSpec(5, "job_x", "job", "indicator", "x", None)]
    rows = spark.createDataFrame([(20.0, "F", "x"), (None, "M", None), (float("nan"), None, "y"), (38.0, "?", "x")], "age double, s string, job string")
    for overrides in (None, {"sex_M": F.lit(7)}):
        columns, unpack = trees.packed_inputs(specs, {"sex": "s"}, overrides)
        assert len(columns) == 4 + bool(overrides)
        packed = rows.coalesce(1).select(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).toArrow()
        want = rows.coalesce(1).select(*trees.feature_columns(specs, {"sex": "s"}, overrides)).toArrow()
        got = unpack(*[c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in packed.columns])
        assert np.array_equal(got, np.column_stack([c.to_numpy() for c in want.columns]), equal_nan=True)
