"""Dividing large tables by key, so that a task's memory does not grow with the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_PART = 250_000


def parts_of(rows: int) -> int:
    """How many parts ``rows`` rows are divided into."""
    return rows // ROWS_PER_PART + 1


def in_parts(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal ``keys`` in the same part.

    Grouping or joining by these keys then needs no other shuffle. Without it, the first step of an
    aggregation holds the groups of a whole file split, which are many where most keys differ.
    """
    return df.repartition(parts_of(rows), *keys)
