"""Joins of tables that both grow with the number of records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_rows(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``left`` joined to ``right``, both shuffled by the key.

    Spark judges a table by the size of its files.  Narrow columns compress so well that it would take millions of
    rows for a small table and broadcast them, through the Spark driver, to every executor.
    """
    return left.join(right.hint("merge"), on, how)
