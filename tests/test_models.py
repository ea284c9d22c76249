"""Tree-ensemble jobs: scoring against a SQL tree walk, split counts, early stopping."""

import numpy as np
import pandas as pd
import pytest

from tabaudit.operators import trees
from tabaudit.plans import models
from tests.conftest import check_against_sql


def test_score_rows_matches_sql(spark, small_dir):
    check_against_sql(spark, small_dir, models.score_rows, models.SCORE_ROWS_SQL, ["record_id", "model_id"], 1e-9)


def test_score_rows_odd(spark, odd_dir):
    check_against_sql(spark, odd_dir, models.score_rows, models.SCORE_ROWS_SQL, ["record_id", "model_id"], 1e-9)


@pytest.mark.parametrize("query,sql,key", [
    (models.feature_importance, models.FEATURE_IMPORTANCE_SQL, ["model_id", "feature_index"]),
    (models.top_features, models.TOP_FEATURES_SQL, ["model_id", "rank"]),
])
def test_importance_matches_sql(spark, small_dir, query, sql, key):
    check_against_sql(spark, small_dir, query, sql, key)


def test_best_round_rule():
    curve = [(1, 0.6), (2, 0.7), (3, 0.7)] + [(r, 0.65) for r in range(4, 60)] + [(60, 0.9)]
    assert trees.best_round(curve, patience=50) == 2
    assert trees.best_round([(1, 0.5), (2, 0.6), (3, 0.7)], patience=50) == 3


def _tiny_ensemble():
    # Two stumps on feature 0 and one tree on feature 1 with a missing-value rule.
    nodes = pd.DataFrame([
        (0, 0, 0, 1.5, 1, 2, True, None, 10.0), (0, 1, None, None, None, None, None, -1.0, 6.0),
        (0, 2, None, None, None, None, None, 2.0, 4.0),
        (1, 0, 1, 0.5, 1, 2, False, None, 10.0), (1, 1, None, None, None, None, None, 0.5, 5.0),
        (1, 2, None, None, None, None, None, -0.25, 5.0),
    ], columns=["tree_id", "node_id", "feature_index", "threshold", "left_child", "right_child", "missing_left",
                "leaf_value", "cover"])
    specs = [trees.FeatureSpec(0, "a", "a", "value", None, None), trees.FeatureSpec(1, "b", "b", "value", None, None)]
    return trees.ensemble_from_frame("tiny", specs, nodes)


def test_tree_walk_rules():
    ens = _tiny_ensemble()
    x = np.array([[1.0, 0.0], [2.0, 1.0], [np.nan, np.nan]])
    assert list(trees.raw_scores(ens, x)) == [-0.5, 1.75, -1.25]
    assert list(trees.raw_scores(ens, x, n_trees=1)) == [-1.0, 2.0, -1.0]


@pytest.mark.parametrize("query,sql,key", [
    (models.early_stopping_curve, models.EARLY_STOPPING_CURVE_SQL, ["model_id", "round"]),
    (models.score_best_round, models.SCORE_BEST_ROUND_SQL, ["record_id", "model_id"]),
])
def test_early_stopping_matches_sql(spark, small_dir, query, sql, key):
    check_against_sql(spark, small_dir, query, sql, key, 1e-9)
