"""Encoding and split jobs against their SQL statements, plus split properties."""

import pytest
from pyspark.sql import functions as F

from tabaudit.plans import features
from tests.conftest import check_against_sql, duck_for

CASES = [
    ("binarize_at_median", features.binarize_at_median, features.BINARIZE_AT_MEDIAN_SQL, ["record_id"]),
    ("standardize", features.standardize, features.STANDARDIZE_SQL, ["record_id"]),
    ("one_hot", features.one_hot, features.ONE_HOT_SQL, ["record_id", "feature"]),
    ("assemble_features", features.assemble_features, features.ASSEMBLE_FEATURES_SQL, ["record_id"]),
    ("intersect_groups", features.intersect_groups, features.INTERSECT_GROUPS_SQL, ["record_id"]),
    ("bin_numeric", features.bin_numeric, features.BIN_NUMERIC_SQL, ["record_id"]),
    ("split_sizes", features.split_sizes, features.SPLIT_SIZES_SQL, ["split"]),
    ("class_distribution", features.class_distribution, features.CLASS_DISTRIBUTION_SQL, ["split", "income_class"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, query, sql, key):
    check_against_sql(spark, small_dir, query, sql, key)


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, query, sql, key):
    check_against_sql(spark, odd_dir, query, sql, key)


def test_stratified_split_counts_and_stability(spark, small_dir):
    split = features.stratified_split(spark, small_dir)
    counts = {(r.income_class, r.split): r.n for r in
              split.groupBy("income_class", "split").agg(F.count("*").alias("n")).collect()}
    for label in {k[0] for k in counts}:
        n = sum(v for k, v in counts.items() if k[0] == label)
        test = -(-n // 5)
        val = -(-(n - test) // 4)
        assert counts.get((label, "test"), 0) == test
        assert counts.get((label, "validation"), 0) == val
        assert counts.get((label, "train"), 0) == n - test - val
    again = features.stratified_split(spark, small_dir).repartition(3)
    diff = split.exceptAll(again).count() + again.exceptAll(split).count()
    assert diff == 0
    other_seed = features.stratified_split(spark, small_dir, seed=7)
    assert split.exceptAll(other_seed).count() > 0


def test_balanced_weights_sum_to_half(spark, small_dir):
    w = features.balanced_weights_query(spark, small_dir).toPandas()
    n = len(w)
    for _, g in w.groupby("income_class"):
        assert abs(g.weight.sum() - n / 2) < 1e-6
