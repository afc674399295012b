"""Orders over time, on made-up rows with results worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tessera.operators.history import image_intervals
from tessera.plans import orderlife as O

CHANGES = "order_id bigint, status string, _version bigint, _changed_at timestamp_ntz, _action string, _is_update boolean"


def at(day, hour=0):
    return datetime.datetime(2024, 1, day, hour)


def test_intervals_start_end_and_unknown_start(spark):
    rows = [(1, "PLACED", 1, at(1), "INSERT", False), (1, "PLACED", 1, at(1), "INSERT", False),
            (1, "PLACED", 2000, at(2), "DELETE", True), (1, "SHIPPED", 2000, at(2), "INSERT", True),
            (2, "PLACED", 5, at(3), "DELETE", False), (2, "PLACED", 6, at(4), "DELETE", False)]
    got = image_intervals(spark.createDataFrame(rows, CHANGES), "order_id", ["status"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "PLACED", 1, 2000, at(1), at(2), False), (1, "SHIPPED", 2000, None, at(2), None, True),
        (2, "PLACED", None, 5, None, at(3), False), (2, "PLACED", None, 6, None, at(4), False)], key=str)


def test_fulfilment_counts_and_lower_medians(spark):
    rows = [(1, " placed ", 1, at(1), "INSERT", False), (1, "SHIPPED", 2, at(1, 5), "INSERT", True),
            (1, "SHIPPED", 3, at(1, 9), "INSERT", True), (1, "DELIVERED", 4, at(2), "INSERT", True),
            (2, "PLACED", 1, at(3), "INSERT", False), (2, "SHIPPED", 0, at(2), "INSERT", True),
            (2, "SHIPPED", 2, at(3, 7), "INSERT", True), (2, "CANCELLED", 3, at(4), "INSERT", True),
            (3, "SHIPPED", 1, at(1), "INSERT", False), (4, "PLACED", 1, at(1), "DELETE", False),
            (5, None, 1, at(1), "INSERT", False)]
    got = O.fulfilment_times(spark.createDataFrame(rows, CHANGES)).select(
        "month", "placed", "shipped", "delivered", "cancelled", "median_hours_to_ship", "median_hours_to_deliver")
    assert [tuple(r) for r in got.collect()] == [(datetime.date(2024, 1, 1), 2, 2, 1, 1, 5.0, 24.0)]


def test_refunded_orders_are_entered_again(spark, scratch):
    orders = spark.createDataFrame(
        [(3, 7, at(1).date(), "REFUNDED"), (9, None, at(1).date(), "REFUNDED"), (12, 7, None, "PLACED")],
        "order_id bigint, customer_id bigint, order_date date, status string")
    items = spark.createDataFrame(
        [(1, 3, 5, 2, Decimal("1.50")), (4, 3, 5, 2, Decimal("1.50")), (6, 12, 5, 1, Decimal("1.00")),
         (8, 13, 5, 1, Decimal("1.00"))],  # the last line belongs to an order that did not exist
        "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price decimal(10,2)")
    day = datetime.date(2026, 1, 1)
    got = O.replace_refunded_orders(orders, items, scratch, day)
    line = (5, 2, Decimal("1.50"), Decimal("3.00"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (13, 3, 7, day, "PLACED", 9, *line), (13, 3, 7, day, "PLACED", 10, *line)][::-1] + [
        (14, 9, None, day, "PLACED", None, None, None, None, None)]
    assert spark.read.parquet(f"{scratch}/shop_orders").count() == 2


def test_a_total_that_does_not_fit_saves_no_order(spark, scratch):
    orders = spark.createDataFrame([(1, 1, None, "REFUNDED")],
                                   "order_id bigint, customer_id bigint, order_date date, status string")
    items = orders.select(F.lit(1).alias("order_item_id"), "order_id", F.lit(1).alias("product_id"),
                          F.lit(10**6).cast("bigint").alias("quantity"),
                          F.lit("99999.00").cast("decimal(10,2)").alias("unit_price"))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        O.replace_refunded_orders(orders, items, scratch, datetime.date(2026, 1, 1))
    import os
    assert not os.path.exists(f"{scratch}/shop_orders")
