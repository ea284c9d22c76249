"""Shared fixtures: a local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tabaudit.session import local_session

TABLES = [
    "census_records", "census_lines", "score_log", "model_features", "tree_nodes",
    "group_rules", "noise_plans", "feature_roles",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", 8, checkpoint_dir=tempfile.mkdtemp(prefix="tabaudit-test-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    candidate = scale_dir("odd") if os.path.isdir(scale_dir("odd")) else odd
    return candidate


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Compare two results row for row after sorting by ``key``."""
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got[list(want.columns)].sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    for col in want.columns:
        for i, (a, b) in enumerate(zip(got[col], want[col])):
            a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
            b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
            if a_null or b_null:
                assert a_null and b_null, (col, i, a, b, got.iloc[i].to_dict())
            elif isinstance(b, float) or isinstance(a, float):
                assert math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol), (col, i, a, b)
            elif hasattr(b, "__len__") and not isinstance(b, str):
                assert len(a) == len(b), (col, i, a, b)
                for x, y in zip(a, b):
                    if isinstance(x, float) or isinstance(y, float):
                        assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol), (col, i, x, y)
                    else:
                        assert x == y, (col, i, a, b)
            elif isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
                assert _naive_utc(a) == _naive_utc(b), (col, i, a, b)
            else:
                assert a == b, (col, i, a, b, got.iloc[i].to_dict())


def _naive_utc(ts) -> pd.Timestamp:
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts


def check_against_sql(spark, folder: str, query, sql: str, key: list[str], tol: float = 1e-9) -> pd.DataFrame:
    got = query(spark, folder).toPandas()
    want = duck_for(folder).sql(sql).df()
    frames_equal(got, want, key, tol)
    return got
