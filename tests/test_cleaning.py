"""Cleaning jobs against their SQL statements, on the small and the odd tables."""

import pytest

from tabaudit.plans import census
from tests.conftest import check_against_sql

CASES = [
    ("profile_table", census.profile_table, census.PROFILE_TABLE_SQL, ["column_name"]),
    ("dedupe_rows", census.dedupe_rows, census.DEDUPE_ROWS_SQL, ["record_id"]),
    ("binarize_label", census.binarize_label, census.BINARIZE_LABEL_SQL, ["record_id"]),
    ("impute_mode", census.impute_mode, census.IMPUTE_MODE_SQL, ["record_id"]),
    ("impute_median", census.impute_median, census.IMPUTE_MEDIAN_SQL, ["record_id"]),
    ("drop_missing", census.drop_missing, census.DROP_MISSING_SQL, ["record_id"]),
    ("clean_table", census.clean_table, census.CLEAN_TABLE_SQL, ["record_id"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, query, sql, key):
    check_against_sql(spark, small_dir, query, sql, key)


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, query, sql, key):
    check_against_sql(spark, odd_dir, query, sql, key)


def test_clean_table_is_written_with_its_row_counts(spark, small_dir, tmp_path):
    census.write_clean_table(spark, small_dir, str(tmp_path / "run"))
    report = spark.read.parquet(str(tmp_path / "run" / "report")).first()
    assert report.n_before == spark.read.parquet(f"{small_dir}/census_records.parquet").count()
    assert report.n_after == spark.read.parquet(str(tmp_path / "run" / "clean")).count() < report.n_before
