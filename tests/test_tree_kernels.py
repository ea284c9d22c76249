"""Scoring compares a row once per different test, and Shapley values need one lookup per group of leaves."""

import numpy as np
import pandas as pd
import pytest

from tabaudit.operators import trees
from tabaudit.plans.models import ensemble


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return ensemble(spark, small_dir, "gbt-plain-a")


def test_walk_equals_following_the_links(model):
    tests = trees.conditions(model)
    assert len(tests.feature) < (model.feature >= 0).sum() / 10
    rng = np.random.default_rng(3)
    x = rng.choice([np.nan, 0.0, 1.0, 37.5], (300, model.n_features))
    x[np.arange(300), tests.feature[rng.integers(len(tests.feature), size=300)]] = rng.choice(tests.threshold, 300)
    found = trees.reached_leaves(model, x)
    for row, leaves in zip(x[:20], found):
        for node, leaf in zip(model.roots, leaves):
            while model.feature[node] >= 0:
                value = row[model.feature[node]]
                left = model.missing_left[node] if np.isnan(value) else value <= model.threshold[node]
                node = model.left[node] if left else model.right[node]
            assert node == leaf
    assert (trees.reached_leaves(model, x, 7) == found[:, :7]).all()


def test_scores_need_fewer_lookups_than_trees_have_leaves(model):
    _, groups, tables = trees.score_tables(model)
    assert len(groups) < 2 * model.n_trees and max(map(len, tables)) <= 2 ** trees.TESTS_PER_GROUP
    x = np.random.default_rng(5).choice([np.nan, 0.0, 1.0, 13.0, 40.0], (500, model.n_features))
    for n_trees in (None, 7):
        walked = model.leaf_value[trees.reached_leaves(model, x, n_trees)].sum(axis=1)
        assert np.allclose(trees.raw_scores(model, x, n_trees), walked, rtol=0, atol=1e-12)


def test_trees_with_too_many_tests_on_a_path_are_walked():
    depth = trees.TESTS_PER_GROUP + 2
    nodes = [(0, 2 * i, 0, float(-i), 2 * i + 2, 2 * i + 1, None) for i in range(depth)]
    nodes += [(0, 2 * i + 1, None, None, None, None, float(i)) for i in range(depth)] + [(0, 2 * depth, None, None, None, None, -1.0)]
    frame = pd.DataFrame(nodes, columns=["tree_id", "node_id", "feature_index", "threshold", "left_child", "right_child", "leaf_value"])
    deep = trees.ensemble_from_frame("deep", [trees.FeatureSpec(0, "age", "age", "value", None, None)], frame.assign(missing_left=True, cover=1.0))
    assert trees.score_tables(deep) is None
    assert list(trees.raw_scores(deep, np.array([[0.5], [-2.5], [-99.0], [np.nan]]))) == [0.0, 3.0, -1.0, -1.0]
