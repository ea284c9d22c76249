"""Fairness estimated from noised flags, and the intake stream that stores nothing but noised flags."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tabaudit.operators import privacy as noise
from tabaudit.plans import privacy
from tests.conftest import check_against_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_corrected_fairness_matches_sql(spark, folder, request):
    check_against_sql(spark, request.getfixturevalue(folder), privacy.noise_corrected_fairness, privacy.NOISE_CORRECTED_FAIRNESS_SQL, ["model_id"])


def test_estimates_lie_near_the_true_counts(spark, small_dir):
    plan = privacy.noise_plan(spark, small_dir, privacy.MAIN_PLAN)
    rows = privacy.noised_audit_rows(spark, small_dir, plan)
    both = (F.col("age_binary") == 1) & (F.col("sex_Male") == 1)
    true = {r.model_id: r for r in rows.groupBy("model_id").agg(F.count_if(both).alias("n"), F.count("*").alias("total")).collect()}
    for row in privacy.corrected_group_rates(rows, plan).collect():
        assert abs(row.n_privileged - true[row.model_id].n) <= 3 * math.sqrt(row.n)
        assert row.n == true[row.model_id].total


def test_without_noise_the_counts_are_exact_and_with_full_noise_unknown(spark):
    rows = spark.createDataFrame([(1, "m", 1, 1, 1), (2, "m", 0, 1, 1), (3, "m", 1, 0, 1), (4, "m", 0, 0, 0), (5, "m", 0, 1, 0), (6, "none", 1, 0, 0)],
                                 "record_id long, model_id string, prediction int, age_binary int, sex_Male int")
    for p, q in ((1.0, 1.0), (0.5, 0.5)):
        plan = {"age_binary": (p, q), "sex_Male": (p, q)}
        got = {r.model_id: r for r in privacy.corrected_group_rates(noise.privatize(rows, "key of a test", plan), plan).collect()}
        if p == 1:
            assert (got["m"].n_privileged, got["m"].rate_privileged, got["m"].rate_unprivileged) == (2, 0.5, 1 / 3)
            assert got["none"].n_privileged == 0 and got["none"].rate_privileged is None and got["none"].disparate_impact is None
        else:
            assert got["m"].n == 5 and got["m"].n_privileged is None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_leaking_values_match_sql(spark, folder, request):
    got = check_against_sql(spark, request.getfixturevalue(folder), privacy.attribute_leakage, privacy.ATTRIBUTE_LEAKAGE_SQL,
                            ["flag", "column_name", "level"])
    assert got.groupby(["flag", "column_name"]).n.sum().nunique() == 1
    assert got[(got.flag == "sex_Male") & (got.level == "Husband")].exposed.all()
