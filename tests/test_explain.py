"""Explanation jobs: additivity against scores, ranking, prompt text, error summaries."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from tabaudit.functions.columns import fixed_4
from tabaudit.plans import explain, models


def test_contributions_add_up_to_scores(spark, small_dir):
    contrib = explain.shapley_contributions(spark, small_dir).groupBy("record_id", "base_value") \
        .agg(F.sum("contribution").alias("s"))
    scores = models.score_rows(spark, small_dir).where(F.col("model_id") == explain.PRIVATE_MODEL)
    joined = contrib.join(scores, "record_id").select("s", "base_value", "raw_score").toPandas()
    assert len(joined) > 0
    assert np.allclose(joined.base_value + joined.s, joined.raw_score, atol=1e-9)


def test_top_contributions_order(spark, small_dir):
    top = explain.top_contributions(spark, small_dir, n=5).toPandas()
    for _, g in top.groupby("record_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        mags = list(np.abs(g.contribution))
        assert mags == sorted(mags, reverse=True)


def test_prompt_layout(spark, small_dir):
    row = explain.explanation_prompts(spark, small_dir).limit(1).collect()[0]
    lines = row.prompt.split("\n")
    assert lines[0] == explain.PROMPT_INSTRUCTION
    assert lines[1] == explain.PROMPT_LEAD
    assert len(lines) == 8 and lines[-1] == ""
    assert all(line.startswith("- ") and line.endswith(" contribution") for line in lines[2:7])


def test_fixed_four_decimals(spark):
    df = spark.createDataFrame([(0.03125,), (-0.03125,), (0.00004,), (-0.00004,), (1.23456,), (-2.0,)], "x double")
    got = [r.t for r in df.select(fixed_4(F.col("x")).alias("t")).collect()]
    assert got == ["0.0313", "-0.0312", "0.0000", "0.0000", "1.2346", "-2.0000"]


def test_error_summary_consistent(spark, small_dir):
    summary = explain.error_summary(spark, small_dir).collect()[0]
    impact = explain.privacy_impact(spark, small_dir).toPandas()
    assert summary.n_confident_errors == len(impact)
    assert summary.n_errors >= summary.n_confident_errors
    if len(impact):
        assert abs(summary.pct_age_changed - 100 * impact.age_binary_changed.mean()) < 1e-9
    audit = explain.audit_true_attributes(spark, small_dir).toPandas().set_index("basis")
    assert audit.loc["true"].n_privileged + audit.loc["true"].n_unprivileged == summary.n_rows


def test_confident_error_prompts(spark, small_dir):
    rows = explain.confident_error_explanations(spark, small_dir).toPandas()
    impact = explain.privacy_impact(spark, small_dir).toPandas()
    assert sorted(rows.record_id) == sorted(impact.record_id)
    for _, r in rows.iterrows():
        assert len(r.top_contributions) == 5
        assert r.prompt.count(" contribution\n") == 5



@pytest.mark.parametrize("query,sql,key", [
    (explain.privacy_impact, explain.PRIVACY_IMPACT_SQL, ["record_id"]),
    (explain.error_summary, explain.ERROR_SUMMARY_SQL, ["n_rows"]),
    (explain.audit_true_attributes, explain.AUDIT_TRUE_ATTRIBUTES_SQL, ["basis"]),
], ids=["privacy_impact", "error_summary", "audit_true_attributes"])
def test_private_model_matches_sql(spark, small_dir, query, sql, key):
    from tests.conftest import check_against_sql
    check_against_sql(spark, small_dir, query, sql, key)
