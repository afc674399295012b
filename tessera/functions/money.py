"""Exact decimal arithmetic for amounts.

Prices are ``decimal(10,2)`` and quantities ``bigint``; their product is an
exact ``decimal(31,2)``. Totals are kept exact and cast to a declared width at
the end, so ANSI mode raises instead of silently overflowing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_TOTAL_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Exact ``quantity * unit_price``."""
    return quantity * unit_price


def line_total(quantity: Column, unit_price: Column) -> Column:
    """The declared computed column: ``quantity * unit_price`` as decimal(10,2).

    The cast rounds half away from zero and fails the job (ANSI mode) when the
    value does not fit.
    """
    return line_amount(quantity, unit_price).cast(LINE_TOTAL_TYPE)


def exact_sum(amount: Column, type_name: str = TOTAL_TYPE) -> Column:
    """Sum of an exact amount, cast to ``type_name``."""
    return F.sum(amount).cast(type_name)
