"""The attack on noised flags: complete, fair to the attacked, and no worse than believing the noise."""

from math import sqrt

import pytest

from tabaudit.plans import attack, privacy


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_guesses_are_no_worse_than_the_noise(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = attack.private_flag_attack(spark, path).toPandas()
    private = privacy.privatize_table(spark, path).toPandas().set_index("record_id")
    assert len(got) == 2 * len(private) and got.p1.between(0, 1).all()
    for flag, rows in got.set_index("record_id").groupby("flag"):
        known = private.loc[rows.index]
        assert (rows.truth == known[flag]).all() and (rows.noised == known[f"{flag}_private"]).all()
        assert (rows.guess == rows.truth).sum() >= (rows.noised == rows.truth).sum() - 3 * sqrt(len(rows))


def test_halves_without_counterpart_or_positive_rows(spark):
    """Made-up rows: nobody to learn from, and only zeros to learn from."""
    schema = "record_id long, half int, f int, f_private int, c string"
    lone = spark.createDataFrame([(1, 0, 1, 0, "a"), (2, 0, 0, 1, None)], schema)
    assert {r.record_id: r.p1 for r in attack.attack_flag(lone, "f", ["f_private"], ["c"], []).collect()} == {1: 0.0, 2: 1.0}
    zeros = spark.createDataFrame([(i, i % 2, 0, i % 3 % 2, "a") for i in range(12)], schema)
    assert all(r.p1 < 0.5 for r in attack.attack_flag(zeros, "f", ["f_private"], ["c"], []).collect())
