"""Randomized response: exact true counts, flip rates within binomial bounds, stable draws."""

import math

import pytest
from pyspark.sql import functions as F

from tabaudit.operators import privacy as ops
from tabaudit.plans import privacy
from tests.conftest import check_against_sql


def test_crosstab_matches_sql(spark, small_dir):
    check_against_sql(spark, small_dir, privacy.crosstab, privacy.CROSSTAB_SQL, ["age_binary", "sex_Male"])


def test_flip_rates_within_bounds(spark, small_dir):
    rows = privacy.randomized_response(spark, small_dir).toPandas()
    for (col, value), g in rows.groupby(["column_name", "value"]):
        m = len(g)
        kept = int((g.value_private == value).sum())
        p = 0.9
        assert abs(kept - m * p) <= 5 * math.sqrt(m * p * (1 - p)) + 1, (col, value, kept, m)


def test_draws_are_stable_and_independent(spark, small_dir):
    a = privacy.privatize_table(spark, small_dir).toPandas().sort_values("record_id").reset_index(drop=True)
    b = privacy.privatize_table(spark, small_dir).toPandas().sort_values("record_id").reset_index(drop=True)
    assert a.equals(b)
    both = ((a.age_binary != a.age_binary_private) & (a.sex_Male != a.sex_Male_private)).sum()
    n = len(a)
    assert abs(both - n * 0.01) <= 5 * math.sqrt(n * 0.01 * 0.99) + 1


def test_identity_plan_changes_nothing(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(999, None)], "record_id long, v int")
    out = ops.privatize(df, "k", {"v": (1.0, 1.0)}).where(~F.col("v").eqNullSafe(F.col("v_private")))
    assert out.count() == 0
    ones_only = ops.privatize(df, "k", {"v": (1.0, 0.5)}).where(F.col("v") != F.col("v_private"))
    assert ones_only.where(F.col("v") == 1).count() == 0


def test_marginal_errors_consistent(spark, small_dir):
    cells = privacy.crosstab_cell_errors(spark, small_dir).toPandas()
    margins = privacy.crosstab_marginal_errors(spark, small_dir).toPandas()
    n = cells.n_original.sum()
    assert cells.n_private.sum() == n
    age1 = margins[(margins.dimension == "age_binary") & (margins.value == 1)].iloc[0]
    assert age1.n_original == cells[cells.age_binary == 1].n_original.sum()
    assert age1.n_private == cells[cells.age_binary == 1].n_private.sum()
    n1 = age1.n_original
    expect = n1 * 0.9 + (n - n1) * 0.1
    assert abs(age1.n_private - expect) <= 3 * math.sqrt(n)


def test_sweep_epsilons(spark, small_dir):
    sweep = privacy.privacy_sweep(spark, small_dir).toPandas().set_index("plan_id")
    row = sweep.loc["sweep_090"]
    assert abs(row.epsilon_attribute - math.log(9)) < 1e-12
    assert abs(row.epsilon_total - 2 * math.log(9)) < 1e-12
    assert row.within_target == (row.max_abs_error_pct <= 10)


SQL_CASES = [
    ("privatize_table", privacy.privatize_table, privacy.PRIVATIZE_TABLE_SQL, ["record_id"]),
    ("randomized_response", privacy.randomized_response, privacy.RANDOMIZED_RESPONSE_SQL, ["record_id", "column_name"]),
    ("crosstab_cell_errors", privacy.crosstab_cell_errors, privacy.CROSSTAB_CELL_ERRORS_SQL, ["age_binary", "sex_Male"]),
    ("crosstab_marginal_errors", privacy.crosstab_marginal_errors, privacy.CROSSTAB_MARGINAL_ERRORS_SQL,
     ["dimension", "value"]),
    ("value_count_shift", privacy.value_count_shift, privacy.VALUE_COUNT_SHIFT_SQL, ["measure"]),
    ("privacy_sweep", privacy.privacy_sweep, privacy.PRIVACY_SWEEP_SQL, ["plan_id"]),
]



@pytest.mark.parametrize("name,query,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_demo_key_draws_match_sql(spark, small_dir, name, query, sql, key):
    check_against_sql(spark, small_dir, query, sql, key)
