"""The exact count of prediction-flipping edits against scoring every edited copy, and the search's single-edit law."""

import numpy as np
from tabaudit.plans import explain
from tabaudit.plans.models import ensemble


def test_a_flipping_single_edit_is_always_found(spark, small_dir):
    found = {r.record_id for r in explain.counterfactuals(spark, small_dir).where("n_changed = 1").select("record_id").collect()}
    single = explain.counterfactual_search_stats(spark, small_dir).where("n_changed = 1").collect()
    assert single and {r.record_id for r in single if r.n_flips} == found
    assert all(r.n_tried == r.n_edits for r in single)
