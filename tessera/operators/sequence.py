"""Neighbouring rows and running totals within a key, in two levels.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a large share of the data is processed by a single core. Here each key
is cut into blocks: ranges of the order that hold a bounded number of rows,
such as an hour of charges or a thousand versions. One window runs inside the
blocks; a second one, over a single row per block, tells each block what the
blocks before (or after) it hand over.

``block`` is a column that never falls as the order rises. Rows with a NULL key
form no sequence: each of them only sees its own block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str],
                    carry: Sequence[str]) -> DataFrame:
    """``df`` plus ``_previous`` and ``_next``: the ``carry`` columns of the rows
    just before and after in ``order``, as a struct, NULL at the key's ends.
    """
    place = [*keys, "_block"]
    rows = df.withColumn("_block", block)
    image, rank = F.struct(*carry), F.struct(*order)
    ends = rows.groupBy(*place).agg(
        F.min_by(image, rank).alias("_first"), F.max_by(image, rank).alias("_last"))
    blocks = Window.partitionBy(*keys).orderBy("_block")
    ends = ends.select(*place, F.lag("_last").over(blocks).alias("_before"),
                       F.lead("_first").over(blocks).alias("_after"))
    inside = Window.partitionBy(*place).orderBy(*order)
    return (rows.withColumn("_previous", F.lag(image).over(inside))
            .withColumn("_next", F.lead(image).over(inside))
            .join(ends, place, "left")
            .withColumn("_previous", F.coalesce("_previous", "_before"))
            .withColumn("_next", F.coalesce("_next", "_after"))
            .drop("_block", "_before", "_after"))


def with_running_sum(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str],
                     value: Column) -> DataFrame:
    """``df`` plus ``_running``: the sum of ``value`` over the rows of the same
    ``keys`` up to and including this one, in ``order``. NULL values add nothing.
    """
    place = [*keys, "_block"]
    rows = df.withColumn("_block", block).withColumn("_value", F.coalesce(value, F.lit(0)))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*place).agg(F.sum("_value").alias("_total")).select(
        *place, F.sum("_total").over(earlier).alias("_before"))
    inside = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_running", F.sum("_value").over(inside))
            .join(totals, place, "left")
            .withColumn("_running", F.col("_running") + F.coalesce("_before", F.lit(0)))
            .drop("_block", "_value", "_before"))
