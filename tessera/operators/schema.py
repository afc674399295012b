"""Write-time column semantics as DataFrame steps: dense ids, defaults,
computed columns, declared types and lengths.

Parquet tables on stock Spark have no identity columns, generated columns or
enforced constraints, so these run on the frame just before it is written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sequence import with_running_sum


class ConstraintError(ValueError):
    """A row breaks a declared constraint; nothing was written."""


# Ids, or lines of a file, that are numbered together.
ROWS_PER_BLOCK = 1_000_000


def assign_ids(rows: DataFrame, start: int, id_col: str, old_id: str) -> DataFrame:
    """Dense ids ``start + 1, start + 2, ...`` in the order of the integer column ``old_id``."""
    return _numbered(rows, start, id_col, F.floor(F.col(old_id) / ROWS_PER_BLOCK), [old_id])


def assign_ids_in_file_order(rows: DataFrame, start: int, id_col: str,
                             file_col: str = "file_path", line_col: str = "line_no") -> DataFrame:
    """Dense ids ``start + 1, start + 2, ...`` in (file, line) order, with no gaps."""
    block = F.struct(file_col, F.floor(F.col(line_col) / ROWS_PER_BLOCK))
    return _numbered(rows, start, id_col, block, [file_col, line_col])


def _numbered(rows: DataFrame, start: int, id_col: str, block: Column, order: list[str]) -> DataFrame:
    """Rows are numbered within their block; only block sizes are summed in one task."""
    numbered = with_running_sum(rows, [], block, order, F.lit(1))
    return numbered.withColumn(id_col, (F.col("_running") + F.lit(start)).cast("bigint")).drop("_running")


def check_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> None:
    """Raise :class:`ConstraintError` when any value is longer than declared.

    Lengths count Unicode code points as stored.
    """
    counts = df.agg(*[
        F.count_if(F.char_length(F.col(c)) > n).alias(c) for c, n in max_lengths.items()
    ]).first()
    too_long = {c: counts[c] for c in max_lengths if counts[c]}
    if too_long:
        raise ConstraintError(f"values longer than declared: {too_long}")


def apply_defaults(df: DataFrame, declared: list[tuple[str, str]],
                   defaults: Mapping[str, Column]) -> DataFrame:
    """Conform an insert's columns to a declared table.

    Columns the insert omits get their declared default (or NULL when none is
    declared); columns it supplies keep their values, explicit NULLs
    included. ``declared`` lists (name, type) in table order.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for name, type_name in declared:
        if name.lower() in present:
            value = F.col(present[name.lower()])
        else:
            value = defaults.get(name, F.lit(None))
        out.append(value.cast(type_name).alias(name))
    return df.select(*out)


def conform(df: DataFrame, declared: list[tuple[str, str]], not_null: set[str] = frozenset(),
            max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Cast to the declared types; fail the job on NULLs in NOT NULL columns or
    over-long strings (checked row by row inside the write's own pass)."""
    out = []
    lengths = max_lengths or {}
    for name, type_name in declared:
        value = F.col(name).cast(type_name)
        if name in not_null:
            value = F.when(value.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {name}"))) \
                .otherwise(value)
        if name in lengths:
            value = F.when(F.char_length(value) > lengths[name],
                           F.raise_error(F.lit(f"value too long for {name}"))).otherwise(value)
        out.append(value.alias(name))
    return df.select(*out)
