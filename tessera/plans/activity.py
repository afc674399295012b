"""Distinct customers over any range of months, from one saved sketch per month.

A sketch can be merged with others, so a range of months is answered without reading
the orders again. With 2^16 cells an estimate is within 2 % with near certainty, and
small counts are exact but for a few units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

CELLS = 16              # as a power of two
RANGES = (3, 12)        # months


def month_sketches(orders: DataFrame) -> DataFrame:
    """(month, sketch) of the customers who ordered in each month.

    Repeated customers are dropped first, so the sketches are built from one row per customer and
    month, in many tasks.
    """
    return orders.select(F.trunc("order_date", "month").alias("month"), "customer_id").distinct().groupBy("month").agg(
        F.hll_sketch_agg("customer_id", F.lit(CELLS)).alias("sketch"))


def trailing_customers(sketches: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Per month of ``sketches``: the customers of the last so many months, itself included."""
    later = sketches.select("sketch", F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("age"),
                            F.col("month").alias("own")).withColumn("month", F.add_months("own", F.col("age")))
    merged = later.groupBy("month").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("sketch")))).alias(f"customers_{n}_months")
        for n in ranges], F.min("age").alias("age"))
    return merged.where("age = 0").drop("age")      # months without orders have no row


def trailing_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who ordered in the last 3 and 12 months, for every month with orders."""
    return trailing_customers(overwrite(month_sketches(read_table(spark, folder, "shop_orders")),
                                        f"{run_dir(spark, 'trailing_active_customers')}/month_sketches"))
