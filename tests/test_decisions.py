"""Decision-log audits against their SQL statements."""

import pytest

from tabaudit.plans import decisions as d
from tests.conftest import check_against_sql

CASES = [
    ("current_decisions", d.current_decisions, d.CURRENT_DECISIONS_SQL, ["record_id", "model_id"]),
    ("prediction_confidence", d.prediction_confidence, d.PREDICTION_CONFIDENCE_SQL, ["record_id", "model_id"]),
    ("confusion_matrix", d.confusion_matrix, d.CONFUSION_MATRIX_SQL, ["model_id"]),
    ("binary_metrics", d.binary_metrics, d.BINARY_METRICS_SQL, ["model_id"]),
    ("classification_report", d.classification_report, d.CLASSIFICATION_REPORT_SQL, ["model_id", "row_label"]),
    ("roc_auc", d.roc_auc, d.ROC_AUC_SQL, ["model_id"]),
    ("group_rates", d.group_rates, d.GROUP_RATES_SQL, ["model_id", "rule_set", "side"]),
    ("disparate_impact", d.disparate_impact, d.DISPARATE_IMPACT_SQL, ["model_id", "rule_set"]),
    ("parity_difference", d.parity_difference, d.PARITY_DIFFERENCE_SQL, ["model_id", "rule_set"]),
    ("group_error_rates", d.group_error_rates, d.GROUP_ERROR_RATES_SQL, ["model_id", "rule_set", "side"]),
    ("fairness_comparison", d.fairness_comparison, d.FAIRNESS_COMPARISON_SQL, ["model_id", "rule_set"]),
    ("fairness_by_area", d.fairness_by_area, d.FAIRNESS_BY_AREA_SQL, ["model_id", "area_code"]),
    ("fairness_by_threshold", d.fairness_by_threshold, d.FAIRNESS_BY_THRESHOLD_SQL, ["model_id", "threshold_pct"]),
    ("decision_changes", d.decision_changes, d.DECISION_CHANGES_SQL, ["model_id", "rule_set", "side"]),
    ("level_parity_scan", d.level_parity_scan, d.LEVEL_PARITY_SCAN_SQL, ["model_id", "column_name", "level"]),
    ("confident_errors_percentile", d.confident_errors_percentile, d.CONFIDENT_ERRORS_PERCENTILE_SQL,
     ["record_id", "model_id"]),
    ("confident_errors_threshold", d.confident_errors_threshold, d.CONFIDENT_ERRORS_THRESHOLD_SQL, ["model_id"]),
    ("confidence_histogram", d.confidence_histogram, d.CONFIDENCE_HISTOGRAM_SQL, ["model_id", "cohort", "bin"]),
    ("cohort_summary", d.cohort_summary, d.COHORT_SUMMARY_SQL, ["model_id", "cohort", "feature"]),
    ("feature_divergence", d.feature_divergence, d.FEATURE_DIVERGENCE_SQL, ["model_id", "rank"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, query, sql, key):
    check_against_sql(spark, small_dir, query, sql, key)


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, query, sql, key):
    check_against_sql(spark, odd_dir, query, sql, key)


def test_approx_auc_close(spark, small_dir):
    exact = {r.model_id: r.auc for r in d.roc_auc(spark, small_dir).collect()}
    approx = {r.model_id: r.auc for r in d.approx_roc_auc(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for m in exact:
        assert abs(exact[m] - approx[m]) <= 0.002


def test_feature_divergence_ranks(spark, small_dir):
    rows = d.feature_divergence(spark, small_dir).collect()
    assert rows
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model_id, []).append(r)
    for model_rows in by_model.values():
        gaps = [r.gap for r in sorted(model_rows, key=lambda r: r.rank)]
        assert gaps == sorted(gaps, reverse=True)
        assert len(model_rows) <= 5
