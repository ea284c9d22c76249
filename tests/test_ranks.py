"""Exact percentiles and ranks: the small-group path and the bucketed path agree with NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabaudit.functions.ranks import bucket_of, exact_percentiles, rank_in_group, running_totals

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("buckets", [None, 1, 4, 16])
def test_percentiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=300), 2)
    rows = [(int(i % 3), float(v)) for i, v in enumerate(vals)] + [(0, None), (2, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: [r[f"q{i}"] for i in range(len(PROBS))]
           for r in exact_percentiles(df, "v", PROBS, ["g"], buckets=buckets).collect()}
    for g in range(3):
        want = np.percentile(vals[np.arange(len(vals)) % 3 == g], [p * 100 for p in PROBS])
        assert np.allclose(got[g], want, atol=1e-12)


def test_percentile_without_groups(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = exact_percentiles(df, "v", [0.5], buckets=2).collect()[0]
    assert row.q0 == 2.5 and row.n == 4


@pytest.mark.parametrize("buckets", [None, 8])
def test_rank_in_group_is_a_permutation(spark, buckets):
    df = spark.createDataFrame([(i, i % 2) for i in range(500)], "id long, k int")
    ranked = rank_in_group(df, ["k"], F.xxhash64(F.lit(7), F.col("id")), ["id"], buckets=buckets).toPandas()
    for _, g in ranked.groupby("k"):
        assert sorted(g._rank) == list(range(1, len(g) + 1))
    again = rank_in_group(df.repartition(5), ["k"], F.xxhash64(F.lit(7), F.col("id")), ["id"], buckets=buckets)
    assert sorted(map(tuple, again.select("id", "_rank").collect())) == \
        sorted(map(tuple, ranked[["id", "_rank"]].itertuples(index=False)))


def test_running_totals_bucketed(spark):
    df = spark.createDataFrame([(i, float(i % 17)) for i in range(200)], "id long, w double")
    rows, _, _ = running_totals(df, [], ["id"], ["w"], buckets=8)
    got = rows.select("id", "w_before").toPandas().sort_values("id")
    want = np.concatenate([[0.0], np.cumsum([i % 17 for i in range(200)])[:-1]])
    assert np.allclose(got.w_before.values, want)


def test_thousands_of_buckets(spark):
    """The search for a row's bucket does not grow with the number of buckets."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=20_000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    row = exact_percentiles(df, "v", PROBS, buckets=5000).collect()[0]
    assert np.allclose([row[f"q{i}"] for i in range(len(PROBS))], np.percentile(values, [p * 100 for p in PROBS]), atol=1e-12)


def test_bucket_is_the_number_of_smaller_bounds(spark):
    bounds = [1.0, 2.0, 2.0, 5.0, 8.0]
    rows = spark.createDataFrame([(v, bounds) for v in (0.0, 1.0, 1.5, 2.0, 2.5, 5.0, 7.0, 8.0, 9.0)], "v double, b array<double>")
    got = rows.select("v", bucket_of(F.col("v"), F.col("b"), len(bounds)).alias("n")).collect()
    assert all(r.n == sum(b < r.v for b in bounds) for r in got)
