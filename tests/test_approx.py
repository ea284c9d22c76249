"""Approximate jobs: every sketch value is a real value whose rank is within 1% of the target."""

import numpy as np
from pyspark.sql import functions as F

from tabaudit.plans import census, decisions
from tabaudit.sources.tables import NUMERIC_COLUMNS


def _rank_ok(values: np.ndarray, chosen: float, position: float, slack: float) -> bool:
    # A half-integer position is 0.5 from every rank, so 0.5 is the least slack any value can meet.
    slack = max(slack, 0.5)
    ordered = np.sort(values)
    ranks = np.nonzero(ordered == chosen)[0]
    return len(ranks) > 0 and np.min(np.abs(ranks - position)) <= slack


def test_approx_median_fill_is_near_the_middle(spark, small_dir):
    filled = census.approx_impute_median(spark, small_dir).toPandas()
    raw = spark.read.parquet(f"{small_dir}/census_records.parquet").dropDuplicates(["record_id"]) \
        .withColumnRenamed("educational_num", "education_num").toPandas().set_index("record_id")
    for c in NUMERIC_COLUMNS:
        known = raw[c].dropna().to_numpy()
        missing = raw.index[raw[c].isna()]
        if len(missing) == 0:
            continue
        fill = filled.set_index("record_id").loc[missing, c].unique()
        assert len(fill) == 1
        assert _rank_ok(known, fill[0], (len(known) - 1) / 2, 0.01 * len(known))


def test_approx_confident_errors_threshold(spark, small_dir):
    rows = decisions.approx_confident_errors(spark, small_dir).toPandas()
    conf = decisions.prediction_confidence(spark, small_dir).where(F.col("wrong")).toPandas()
    for model, g in rows.groupby("model_id"):
        wrong = conf[conf.model_id == model].confidence.to_numpy()
        threshold = g.threshold.iloc[0]
        assert _rank_ok(wrong, threshold, 0.75 * (len(wrong) - 1), 0.01 * len(wrong))
        assert set(g.record_id) == set(conf[(conf.model_id == model) & (conf.confidence >= threshold)].record_id)
