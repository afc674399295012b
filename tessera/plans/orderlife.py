"""What happened to orders over time: validity intervals of their images, times
to ship and deliver, and refunded orders entered again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import line_total
from tessera.functions.times import seconds_between
from tessera.operators import history as H
from tessera.operators.medians import lower_medians
from tessera.operators.schema import assign_ids
from tessera.plans.changefeed import ORDER_COLUMNS, cancel_old_open_orders
from tessera.plans.retail import insert_orders
from tessera.session import run_dir
from tessera.sources.tables import append, overwrite, read_table

CHANGE_COLUMNS = [*ORDER_COLUMNS, *H.META]


# --- order_change_history -----------------------------------------------------


def order_change_history(spark: SparkSession, folder: str,
                         changed_at: datetime.datetime = datetime.datetime(2026, 1, 1)) -> DataFrame:
    """Validity intervals of every order image, after cancelling old open orders.

    The cancellation's change rows are appended to a change log of their own,
    as the version after the last recorded one.
    """
    base = run_dir(spark, "order_change_history")
    recorded = read_table(spark, folder, "order_changes").select(*CHANGE_COLUMNS)
    version = (recorded.agg(F.max("_version")).first()[0] or 0) + 1
    log = f"{base}/order_changes"
    cancel_old_open_orders(read_table(spark, folder, "shop_orders"), datetime.date(2024, 7, 1), version,
                           f"{base}/shop_orders", log, changed_at)
    # With its schema given, a log without rows can be read, too: no order may have been cancelled.
    changes = recorded.unionByName(spark.read.schema(recorded.schema).parquet(log).select(*CHANGE_COLUMNS))
    return H.image_intervals(changes, "order_id", ORDER_COLUMNS[1:])


# --- order_fulfilment_times ---------------------------------------------------

REACHED = ["SHIPPED", "DELIVERED", "CANCELLED"]


def fulfilment_times(changes: DataFrame) -> DataFrame:
    """Per month of placing: orders placed, shipped, delivered and cancelled, and
    the lower median of the hours to ship and to deliver.

    An order is placed when it first becomes PLACED, and reaches another status
    the first time it becomes that at or after being placed.
    """
    seen = changes.where(F.col("_action") == H.INSERT).select(
        "order_id", F.upper(F.trim("status")).alias("status"), "_changed_at")
    placed = seen.where(F.col("status") == "PLACED").groupBy("order_id").agg(
        F.min("_changed_at").alias("placed_at"))
    later = seen.where(F.col("status").isin(REACHED)).join(placed, "order_id").where(
        F.col("_changed_at") >= F.col("placed_at"))
    reached = later.groupBy("order_id").agg(*[
        F.min(F.when(F.col("status") == s, F.col("_changed_at"))).alias(s) for s in REACHED])
    month = F.trunc(F.to_date("placed_at"), "month").alias("month")

    def hours(status):
        return seconds_between(F.col("placed_at"), F.col(status)).cast("double") / 3600

    orders = placed.join(reached, "order_id", "left").select(
        month, *REACHED, hours("SHIPPED").alias("to_ship"), hours("DELIVERED").alias("to_deliver"))
    orders = overwrite(orders, f"{run_dir(changes.sparkSession, 'order_fulfilment_times')}/orders")   # read several times
    found = orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("placed"), *[F.count(s).alias(s.lower()) for s in REACHED])
    for step in ("to_ship", "to_deliver"):
        medians = lower_medians(orders, "month", step)
        found = found.join(medians.withColumnRenamed("median", f"median_hours_{step}"), "month", "left")
    return found


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment_times(read_table(spark, folder, "order_changes"))


# --- replacement_orders -------------------------------------------------------

def replace_refunded_orders(orders: DataFrame, items: DataFrame, saved: str,
                            order_date: datetime.date) -> DataFrame:
    """Enter refunded orders again, with their lines; one row per new line.

    New orders take the default status, and new lines a computed total. Both are
    appended to the tables under ``saved``. An order without lines gives one row
    whose line columns are NULL.
    """
    last_order = orders.agg(F.max("order_id")).first()[0] or 0
    last_item = items.agg(F.max("order_item_id")).first()[0] or 0
    refunded = orders.where(F.col("status") == "REFUNDED").select(
        F.col("order_id").alias("replaces_order_id"), "customer_id", F.lit(order_date).alias("order_date"))
    new = overwrite(assign_ids(refunded, last_order, "order_id", "replaces_order_id"), f"{saved}/replacements")
    copied = items.withColumnRenamed("order_id", "replaces_order_id").join(
        new.select("replaces_order_id", "order_id"), "replaces_order_id")
    lines = assign_ids(copied.withColumnRenamed("order_item_id", "old_id"), last_item, "order_item_id", "old_id") \
        .select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"))
    # The lines come first: a total that does not fit fails the job before any order is saved.
    append(lines, f"{saved}/order_items")
    append(insert_orders(new.drop("replaces_order_id")), f"{saved}/shop_orders")
    spark = orders.sparkSession
    entered = spark.read.parquet(f"{saved}/shop_orders").join(
        new.select("order_id", "replaces_order_id"), "order_id")
    return entered.join(spark.read.parquet(f"{saved}/order_items"), "order_id", "left").select(
        "order_id", "replaces_order_id", "customer_id", "order_date", "status", "order_item_id",
        "product_id", "quantity", "unit_price", "line_total")


def replacement_orders(spark: SparkSession, folder: str) -> DataFrame:
    return replace_refunded_orders(
        read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_items"),
        run_dir(spark, "replacement_orders"), datetime.date(2026, 1, 1))
