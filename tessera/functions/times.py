"""Timestamp literals and differences that do not depend on the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: datetime.datetime) -> Column:
    """A zone-less timestamp literal with exactly the wall-clock fields of
    ``value``.

    ``F.lit`` of a Python datetime makes a zoned timestamp (read in the
    Python process's zone and shown in the session's), which shifts when
    compared with zone-less columns under a different session zone; text
    cast to ``timestamp_ntz`` does not.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end``, both zone-less timestamps.

    ``timestamp_diff`` reads them in the session's zone, where a day may have
    23 or 25 hours.
    """
    return (end - start).cast("interval second").cast("decimal(18,6)")
