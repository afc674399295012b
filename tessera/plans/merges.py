"""Merging customer records of the same person, and moving their orders along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.customers import identity_groups
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

COLUMNS = ["first_name", "last_name", "email", "signup_date"]


def merge_customers(customers: DataFrame, orders: DataFrame, saved: str) -> DataFrame:
    """One customer per person, with its smallest id and, for each column, the first value by id.

    Saves the merged customers, which id became which, and all orders with the surviving
    ids under ``saved``. Orders of unknown customers keep theirs.
    """
    moved = overwrite(identity_groups(customers.select("customer_id", *COLUMNS)).select(
        F.col("customer_id").alias("old_id"), F.col("person_id").alias("new_id")), f"{saved}/customer_ids")
    # Orders are counted per customer first, so a busy customer is one row.
    placed = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    members = customers.join(moved, F.col("customer_id") == F.col("old_id")).join(placed, "customer_id", "left")
    merged = members.groupBy("new_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c) for c in COLUMNS],
        F.count("*").alias("merged_customers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")
    ).withColumnRenamed("new_id", "customer_id")
    overwrite(orders.join(moved.where("old_id != new_id"), F.col("customer_id") == F.col("old_id"), "left").select(
        *[F.coalesce("new_id", "customer_id").alias(c) if c == "customer_id" else orders[c] for c in orders.columns]),
        f"{saved}/shop_orders")
    return overwrite(merged, f"{saved}/customers")


def customer_merge_run(spark: SparkSession, folder: str) -> DataFrame:
    """The merged customers, with how many records and orders each now has."""
    return merge_customers(read_table(spark, folder, "customers"), read_table(spark, folder, "shop_orders"),
                           run_dir(spark, "customer_merge_run"))
