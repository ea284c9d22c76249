"""Error slices against their SQL statement."""

import pytest

from tabaudit.plans import slices
from tests.conftest import duck_for

KEY = ["model_id", *[f"{part}_{i}" for i in (1, 2, 3) for part in ("column", "level")]]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_error_slices_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = slices.error_slices(spark, path).toPandas()
    want = duck_for(path).sql(slices.ERROR_SLICES_SQL).df()

    def keyed(frame):
        clean = frame.astype(object).where(frame.notna(), None)
        return {tuple(r[c] for c in KEY): (r["n"], r["n_wrong"], r["error_rate"], r["rest_error_rate"]) for _, r in clean.iterrows()}

    found, expected = keyed(got), keyed(want)
    assert len(found) == len(got) > 0 and found.keys() == expected.keys()
    for key, figures in expected.items():
        assert found[key] == pytest.approx(figures)


def test_empty_audit_has_no_slices(spark):
    empty = spark.createDataFrame([], "model_id string, a string, b string, wrong boolean")
    assert slices.worst_slices(empty, ["a", "b"]).isEmpty()
