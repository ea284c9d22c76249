"""Readers for delivered census files on disk.

Header CSV files are read with Spark's CSV source.  The header names the
columns, so each file's own header is checked against the declared names and
its fields are bound by name, in the file's order.  Headerless files are
read by field position.  Both treat '?' (and the other missing tokens) as
null, and a path that matches no file is an error.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabaudit.functions.ranks import union_all
from tabaudit.sources.census_lines import MISSING_TOKENS


def _files_by_header(spark: SparkSession, path: str, names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the order in which their headers list ``names``; other headers are an error.

    A header is known by its names, so one pass over the lines finds that of every file.
    """
    lines = spark.read.text(path)
    fields = F.transform(F.split(F.regexp_replace("value", "^\ufeff|\r$", ""), ","), F.trim)
    expected = F.array(*[F.lit(n) for n in sorted(names)])
    found = lines.select(F.col("_metadata.file_path").alias("file"), fields.alias("header")) \
        .where(F.array_sort("header") == expected).distinct().collect()
    orders: dict[tuple[str, ...], list[str]] = {}
    for row in found:
        orders.setdefault(tuple(row.header), []).append(unquote(row.file))
    files = len(lines.inputFiles())
    if not files:
        raise FileNotFoundError(f"no census file at {path}")
    if len(found) != files:
        raise ValueError(f"{files} files at {path} have {len(found)} headers that name the census fields {sorted(names)}")
    return orders


def read_census_csv(spark: SparkSession, path: str, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Header CSV files typed as declared, columns bound by each file's own header and renamed.

    ``fields`` lists (delivered name, renamed, 'double' or 'string').  A
    header that is not exactly those names, in any order, is an error.  '?' and
    the other missing tokens are null in every column; a row with another number
    of fields, or with other text in a number, stops the read, so nothing is silently
    shifted or dropped.
    """
    parts = []
    for header, files in _files_by_header(spark, path, [d for d, _, _ in fields]).items():
        schema = StructType([StructField(name, StringType()) for name in header])
        parts.append(spark.read.option("header", True).option("enforceSchema", True).option("mode", "FAILFAST")
                     .schema(schema).csv(files))
    return union_all(parts).select(*[_typed(F.col(f"`{name}`"), kind).alias(out) for name, out, kind in fields])


def _typed(text: Column, kind: str) -> Column:
    if kind == "double":
        text = F.trim(text)
    known = F.when(~text.isin(MISSING_TOKENS), text)
    number = known.try_cast("double")
    wrong = F.raise_error(F.concat(F.lit("not a number: "), known)).cast("double")
    return F.when(known.isNotNull() & number.isNull(), wrong).otherwise(number) if kind == "double" else known


def read_positional(spark: SparkSession, path: str, positions: list[int], names: list[str],
                    separator: str = ", ", header: bool = False) -> DataFrame:
    """Fields of a delimited text file picked by position, as text; '?' and other tokens become null."""
    lines = spark.read.text(path).select(F.regexp_replace("value", "\r$", "").alias("text"))
    if header:
        first = lines.limit(1).collect()
        if first:
            lines = lines.where(F.col("text") != F.lit(first[0].text))
    lines = lines.where((F.trim("text") != "") & ~F.col("text").startswith("#"))
    fields = F.split(F.col("text"), separator, -1)
    picked = lines.select(*[fields.getItem(p).alias(n) for p, n in zip(positions, names)])
    return picked.withColumns({n: F.when(F.col(n).isin(MISSING_TOKENS), F.lit(None)).otherwise(F.col(n))
                               for n in names})
