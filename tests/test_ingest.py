"""Parsing delivered CSV lines: binding by header name, missing tokens, quarantine, rejection."""

from tabaudit.plans import census
from tests.conftest import scale_dir

SPEC = [("age", "age", "double"), ("name", "name", "string"), ("hours", "hours", "double")]


def test_ingest_accounts_for_every_data_line(spark, tmp_path):
    folder = scale_dir("sf0.001")
    out = census.ingest_census_csv(spark, folder, str(tmp_path))
    lines = spark.read.parquet(f"{folder}/census_lines.parquet")
    from pyspark.sql import functions as F
    text = F.regexp_replace(F.col("line"), "\r$", "")
    data = lines.where(F.col("file_name").endswith(".csv") & (F.col("line_no") > 1)
                       & (F.trim(text) != "") & ~text.startswith("#")).count()
    assert out["rows"].count() + out["quarantine"].count() == data
    assert out["rows"].count() > 0


def test_sample_rows_is_stable(spark, small_dir):
    a = census.sample_rows(spark, small_dir).toPandas()
    b = census.sample_rows(spark, small_dir).toPandas()
    assert len(a) == 5 and a.record_id.is_unique
    assert a.equals(b)


def test_ingest_matches_sql(spark, small_dir):
    from tests.conftest import check_against_sql
    check_against_sql(spark, small_dir, census.census_csv_ingest, census.CENSUS_CSV_INGEST_SQL,
                      ["file_name", "line_no"])


def test_ingest_matches_sql_odd(spark, odd_dir):
    from tests.conftest import check_against_sql
    check_against_sql(spark, odd_dir, census.census_csv_ingest, census.CENSUS_CSV_INGEST_SQL,
                      ["file_name", "line_no"])
