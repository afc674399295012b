"""Exact medians per group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_medians(values: DataFrame, group: str, value: str, spread: float = 0.001) -> DataFrame:
    """(group, median): the element ceil(n/2), ascending, of the non-NULL ``value`` of each ``group``.

    Two approximate quantiles on either side of the middle cut each group into parts. Counting the parts
    shows which of them holds the median, and only its values are put in order: about ``spread`` twice of a
    large group. The result is exact wherever the cuts lie. Reads ``values`` three times.
    """
    rows = values.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)
    cuts = rows.groupBy(group).agg(F.percentile_approx(value, [0.5 - spread, 0.5 + spread], 10000).alias("_cuts"))
    low, high, v = F.col("_cuts")[0], F.col("_cuts")[1], F.col(value)
    part = sum(((c).cast("int") for c in (v > low, v >= high, v > high)), (v >= low).cast("int"))
    parts = rows.join(cuts, group).select(group, value, part.alias("_part"))
    so_far = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.ceil(F.sum("_n").over(Window.partitionBy(group)) / 2)
    holding = parts.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_part", (middle - F.sum("_n").over(so_far) + F.col("_n")).alias("_rank"), "_n").where(
        F.col("_rank").between(1, F.col("_n"))).drop("_n")
    in_order = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return parts.join(holding, [group, "_part"]).groupBy(group, value, "_rank").agg(F.count(F.lit(1)).alias("_n")).select(
        group, value, "_rank", F.sum("_n").over(in_order).alias("_upto")).where("_upto >= _rank").groupBy(group).agg(
        F.min(value).alias("median"))
