"""Accumulated local effects and counterfactuals: centring, bins, flips and immutable columns."""

from tabaudit.plans import explain


def test_ale_is_centred(spark, small_dir):
    ale = explain.accumulated_local_effects(spark, small_dir).toPandas()
    assert set(ale.feature) == {"education_num", "capital_gain", "capital_loss", "hours_per_week"}
    for _, g in ale.groupby("feature"):
        g = g.sort_values("bin")
        assert list(g.bin) == list(range(1, len(g) + 1))
        assert abs((g.ale * g.n).sum()) < 1e-9 * max(1, g.n.sum())
        assert (g.lower.values[1:] == g.upper.values[:-1]).all()
