"""Census preparation jobs: profile, clean, impute, encode.

Each job takes the SparkSession and the folder holding the tables and
returns a DataFrame.  Jobs compose the operators in ``tabaudit.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import income_class
from tabaudit.operators import cleaning
from tabaudit.sources.tables import (
    CENSUS_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS, census_records, renamed_raw_records, renamed_records,
)

# Columns of the cleaned table, in output order.
CLEAN_COLUMNS = ["record_id"] + [c for c in CENSUS_COLUMNS if c != "income"] + ["income_class"]


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, nulls and '?' tokens of every census_records column, repeats included."""
    return cleaning.profile_table(census_records(spark, base_dir))


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per group of identical answers (fnlwgt, ids, times and area ignored)."""
    rows = renamed_raw_records(spark, base_dir)
    return cleaning.dedupe_rows(rows, CENSUS_COLUMNS)


def binarize_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's income text with its 0/1 class."""
    rows = renamed_records(spark, base_dir).select("record_id", "income")
    return cleaning.binarize_label(rows)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing text answers ('?' or null) filled with the column's most frequent value."""
    rows = renamed_records(spark, base_dir).select("record_id", *TEXT_COLUMNS)
    fills = cleaning.fit_mode(rows, TEXT_COLUMNS)
    return cleaning.fill_values(rows, fills, treat_unknown=True)


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing numeric answers filled with the column's exact median."""
    rows = renamed_records(spark, base_dir).select("record_id", *NUMERIC_COLUMNS)
    fills = cleaning.fit_median(rows, NUMERIC_COLUMNS)
    return cleaning.fill_values(rows, fills)


def approx_impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing numeric answers filled with a sketch-based median (rank error well under 1%)."""
    rows = renamed_records(spark, base_dir).select("record_id", *NUMERIC_COLUMNS)
    fills = cleaning.fit_approx_median(rows, NUMERIC_COLUMNS)
    return cleaning.fill_values(rows, fills)


# The twelve columns the binned study needs, all present for a record to be kept.
COMPLETE_COLUMNS = [
    "age", "workclass", "education", "occupation", "relationship", "race", "sex",
    "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
]


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records complete in the twelve columns the binned study uses."""
    rows = renamed_records(spark, base_dir).select("record_id", *COMPLETE_COLUMNS)
    return cleaning.drop_missing(rows, COMPLETE_COLUMNS)


def clean_records(rows: DataFrame, persist: bool = True) -> tuple[DataFrame, dict]:
    """The standard cleaning of renamed census rows, in this order.

    '?' becomes null, fnlwgt is dropped, identical answers collapse to the
    smallest record_id, income becomes income_class, then text columns get
    their mode and numeric columns their exact median over the groups.
    With ``persist`` the deduplicated groups are written to the shared folder
    once, so the fits and the output read them instead of repeating the
    dedupe shuffle.  Returns the cleaned table and the fitted fill values.
    """
    answers = cleaning.unknown_as_null(rows.select("record_id", *CENSUS_COLUMNS))
    groups = cleaning.dedupe_rows(answers, CENSUS_COLUMNS)
    groups = groups.withColumn("income_class", income_class(F.col("income"))).drop("income")
    if persist:
        from tabaudit.session import materialize
        groups = materialize(groups, rows.sparkSession, "clean_groups")
    modes = cleaning.fit_mode(groups, TEXT_COLUMNS)
    medians = cleaning.fit_median(groups, NUMERIC_COLUMNS)
    clean = cleaning.fill_values(groups, {**modes, **medians}).select(*CLEAN_COLUMNS)
    return clean, {"modes": modes, "medians": medians}


def write_clean_table(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the cleaned table (``clean``) and the row counts around its dedupe (``report``) below ``out_dir``."""
    raw = renamed_raw_records(spark, base_dir)
    clean, _ = clean_records(raw)
    path = f"{out_dir}/clean"
    clean.write.parquet(path)
    clean = spark.read.parquet(path)
    counts = raw.agg(F.count(F.lit(1)).alias("n_before")).crossJoin(clean.agg(F.count(F.lit(1)).alias("n_after")))
    counts.write.parquet(f"{out_dir}/report")
    return {"clean": clean, "report": spark.read.parquet(f"{out_dir}/report")}


def clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned census table: one row per group of identical answers, nothing null.

    The run writes the table and a report of its rows before and after the dedupe to the shared folder.
    """
    from tabaudit.session import run_dir
    return write_clean_table(spark, base_dir, run_dir(spark, "clean_table"))["clean"]


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of what the jobs above return; the tests run them
# over the same tables and compare.

# census_records with each record_id once and the renamed columns.
RECORDS_SQL = """
SELECT DISTINCT record_id, age, workclass, education, educational_num AS education_num, marital_status,
       occupation, relationship, race, gender AS sex, capital_gain, capital_loss, hours_per_week,
       native_country, income
FROM census_records
"""

PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {pos} AS position, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS n_null, "
    + (f"count(*) FILTER (WHERE {name} = '?')::BIGINT" if kind == "text" else "0::BIGINT")
    + " AS n_unknown FROM census_records"
    for pos, (name, kind) in enumerate([
        ("record_id", "num"), ("area_code", "text"), ("interviewed_at", "num"), ("received_at", "num"),
        ("age", "num"), ("workclass", "text"), ("fnlwgt", "num"), ("education", "text"),
        ("educational_num", "num"), ("marital_status", "text"), ("occupation", "text"),
        ("relationship", "text"), ("race", "text"), ("gender", "text"), ("capital_gain", "num"),
        ("capital_loss", "num"), ("hours_per_week", "num"), ("native_country", "text"), ("income", "text"),
    ])
)

DEDUPE_ROWS_SQL = """
SELECT min(record_id) AS record_id, age, workclass, education, educational_num AS education_num,
       marital_status, occupation, relationship, race, gender AS sex, capital_gain, capital_loss,
       hours_per_week, native_country, income
FROM census_records
GROUP BY ALL
"""

BINARIZE_LABEL_SQL = f"""
SELECT record_id, income, CASE WHEN income LIKE '%>50K%' THEN 1 ELSE 0 END::INTEGER AS income_class
FROM ({RECORDS_SQL})
"""

IMPUTE_MODE_SQL = (
    f"WITH r AS ({RECORDS_SQL}), "
    + ", ".join(
        f"m_{c} AS (SELECT {c} AS v FROM r WHERE {c} IS NOT NULL AND {c} <> '?' "
        f"GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)"
        for c in TEXT_COLUMNS)
    + " SELECT record_id, "
    + ", ".join(f"CASE WHEN {c} IS NULL OR {c} = '?' THEN (SELECT v FROM m_{c}) ELSE {c} END AS {c}"
                for c in TEXT_COLUMNS)
    + " FROM r"
)

IMPUTE_MEDIAN_SQL = (
    f"WITH r AS ({RECORDS_SQL}) SELECT record_id, "
    + ", ".join(f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM r)) AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM r"
)

DROP_MISSING_SQL = (
    f"SELECT record_id, {', '.join(COMPLETE_COLUMNS)} FROM ({RECORDS_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" + (f" AND {c} <> '?'" if c in TEXT_COLUMNS or c == "income" else "")
                   for c in COMPLETE_COLUMNS)
)

# The cleaned table: '?' to null, dedupe, label, mode and median fills.
CLEAN_TABLE_SQL = (
    "WITH raw AS (SELECT record_id, age, "
    + ", ".join(f"nullif({c}, '?') AS {c}" for c in ["workclass", "education"])
    + ", educational_num AS education_num, "
    + ", ".join(f"nullif({c}, '?') AS {c}" for c in ["marital_status", "occupation", "relationship", "race"])
    + ", nullif(gender, '?') AS sex, capital_gain, capital_loss, hours_per_week, "
    "nullif(native_country, '?') AS native_country, nullif(income, '?') AS income FROM census_records), "
    "g AS (SELECT min(record_id) AS record_id, age, workclass, education, education_num, marital_status, "
    "occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country, income "
    "FROM raw GROUP BY ALL), "
    + ", ".join(
        f"m_{c} AS (SELECT {c} AS v FROM g WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)"
        for c in TEXT_COLUMNS)
    + " SELECT record_id, "
    + ", ".join(
        f"coalesce({c}, (SELECT v FROM m_{c})) AS {c}" if c in TEXT_COLUMNS
        else f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM g)) AS {c}"
        for c in CENSUS_COLUMNS if c != "income")
    + ", CASE WHEN income LIKE '%>50K%' THEN 1 ELSE 0 END::INTEGER AS income_class FROM g"
)


# --- Delivered files and previews ----------------------------------------------------

# Output column order of the typed census rows parsed from delivered files.
INGEST_COLUMNS = [
    "fnlwgt", "age", "workclass", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
]


def ingest_spec(spark: SparkSession, base_dir: str) -> list[tuple[str, str, str]]:
    """(delivered name, renamed, declared type) of the 15 census fields, in output order."""
    from tabaudit.sources.tables import collect_small, feature_roles
    roles = {r.renamed: (r.column_name, r.declared_type)
             for r in collect_small(feature_roles(spark, base_dir), 1000)}
    return [(roles[c][0], c, roles[c][1]) for c in INGEST_COLUMNS]


def ingest_census_csv(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Parse the header CSV files of census_lines and write typed rows, quarantine and rejected files.

    Every data line of an accepted file lands in exactly one of the typed
    table and the quarantine; lines of rejected files are quarantined too.
    """
    import os

    from tabaudit.sources.census_lines import parse_header_csv
    from tabaudit.sources.tables import table
    parts = parse_header_csv(table(spark, base_dir, "census_lines"), ingest_spec(spark, base_dir))
    out = {}
    for name, df in parts.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def census_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed census rows from the delivered header CSV files, bound by header name.

    The run writes the typed table, the quarantined lines and the rejected
    files below the shared folder and returns the typed table.
    """
    from tabaudit.session import run_dir
    return ingest_census_csv(spark, base_dir, run_dir(spark, "census_csv_ingest"))["rows"]


def sample_rows(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """n records drawn uniformly without replacement, the same for the same seed and input.

    Records are ordered by a seeded hash of record_id and the first n kept:
    each task keeps its own n best before one small merge.
    """
    from tabaudit.functions.draws import seeded_hash
    rows = renamed_records(spark, base_dir).select("record_id", *CENSUS_COLUMNS)
    return rows.orderBy(seeded_hash(seed, F.col("record_id")), "record_id").limit(n)

# Delivered field names of the census files, with the renamed column and declared type.
DELIVERED_FIELDS = [
    ("fnlwgt", "fnlwgt", "double"), ("age", "age", "double"), ("workclass", "workclass", "string"),
    ("education", "education", "string"), ("educational-num", "education_num", "double"),
    ("marital-status", "marital_status", "string"), ("occupation", "occupation", "string"),
    ("relationship", "relationship", "string"), ("race", "race", "string"), ("gender", "sex", "string"),
    ("capital-gain", "capital_gain", "double"), ("capital-loss", "capital_loss", "double"),
    ("hours-per-week", "hours_per_week", "double"), ("native-country", "native_country", "string"),
    ("income", "income", "string"),
]


def _ingest_sql() -> str:
    from tabaudit.sources.census_lines import MISSING_TOKENS, NUMBER_PATTERN
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    names = ", ".join(f"'{d}'" for d, _, _ in DELIVERED_FIELDS)

    def field(name: str) -> str:
        return f"f[list_position(header, '{name}')]"

    checks = " AND ".join(
        f"(trim({field(d)}) IN ({tokens}) OR regexp_full_match(trim({field(d)}), '{NUMBER_PATTERN}'))"
        for d, _, kind in DELIVERED_FIELDS if kind == "double")
    typed = ", ".join(
        (f"CASE WHEN trim({field(d)}) IN ({tokens}) THEN NULL ELSE TRY_CAST(trim({field(d)}) AS DOUBLE) END AS {out}"
         if kind == "double" else f"CASE WHEN {field(d)} IN ({tokens}) THEN NULL ELSE {field(d)} END AS {out}")
        for d, out, kind in DELIVERED_FIELDS)
    return f"""
WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM census_lines WHERE suffix(file_name, '.csv')
),
h AS (
  SELECT file_name, string_split(text, ',') AS header FROM l WHERE line_no = 1
),
hv AS (
  SELECT file_name, header,
         len(header) = 15 AND len(list_distinct(header)) = 15 AND len(list_intersect(header, [{names}])) = 15 AS ok
  FROM h
),
d AS (
  SELECT l.file_name, l.line_no, string_split(l.text, ',') AS f, hv.header, hv.ok
  FROM l JOIN hv USING (file_name)
  WHERE l.line_no > 1 AND trim(l.text) <> '' AND NOT starts_with(l.text, '#')
)
SELECT file_name, line_no, {typed}
FROM d WHERE ok AND len(f) = 15 AND {checks}
"""


# Typed rows of the delivered header CSV files (census_csv_ingest).
CENSUS_CSV_INGEST_SQL = _ingest_sql()
