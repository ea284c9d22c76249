"""Tables with a row per record are shuffled, not broadcast, however small their files are."""

import pytest

from tabaudit.plans import decisions


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [decisions.audit_rows, decisions.cohort_rows])
def test_decisions_meet_records_in_a_shuffle(spark, small_dir, rows):
    plan = plan_of(rows(spark, small_dir))
    assert "SortMergeJoin [record_id" in plan
    assert "BroadcastHashJoin [record_id" not in plan
