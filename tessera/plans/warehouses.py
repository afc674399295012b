"""When warehouses ran, and which users' statements their credits paid for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import seconds_between
from tessera.plans.usage import distinct_statements, usage_rows
from tessera.sources.tables import read_table


def _after(start: str, millis: Column) -> Column:
    """``start`` plus a number of milliseconds."""
    return F.timestamp_add("MILLISECOND", millis, F.col(start))


# --- warehouse_running_periods -------------------------------------------------


def _merge_periods(periods: DataFrame, *within: str) -> DataFrame:
    """Join periods of a warehouse that overlap or touch."""
    session = F.session_window("resumed_at", F.make_interval(
        secs=seconds_between(F.col("resumed_at"), F.col("suspended_at"))))
    return periods.groupBy("warehouse_name", *within, session.alias("period")).agg(
        F.sum("statements").cast("bigint").alias("statements")).select(
        "warehouse_name", F.col("period.start").alias("resumed_at"),
        F.col("period.end").alias("suspended_at"), "statements")


def running_periods(log: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """Periods in which each warehouse ran: from the statement that resumed it
    until ``idle_seconds`` after the last one ended.

    Statements are merged by the hour first, which leaves at most
    3600 / ``idle_seconds`` periods an hour of even the busiest warehouse.
    """
    busy = F.greatest(F.coalesce("total_elapsed_time", F.lit(0)), F.lit(0)) + idle_seconds * 1000
    periods = log.where(F.col("warehouse_name").isNotNull()).select(
        "warehouse_name", F.window("start_time", "1 hour")["start"].alias("hour"),
        F.col("start_time").alias("resumed_at"), _after("start_time", busy).alias("suspended_at"),
        F.lit(1).alias("statements"))
    return _merge_periods(_merge_periods(periods, "hour"))


def warehouse_running_periods(spark: SparkSession, folder: str) -> DataFrame:
    return running_periods(distinct_statements(read_table(spark, folder, "query_history")))


# --- credit_cost_by_user --------------------------------------------------------


def credit_costs(usage: DataFrame, log: DataFrame) -> DataFrame:
    """Credits per warehouse, month and user; a NULL user stands for idle hours.

    The credits of a warehouse's clock hour are split over the users by the time
    that their statements ran in it. ``usage`` must be free of NULL credits, and
    both frames of copies.
    """
    credits = usage.select("warehouse_name", "credits", F.window("used_at", "1 hour")["start"].alias("hour")) \
        .groupBy("warehouse_name", "hour").agg(F.sum("credits").alias("credits"))
    runs = log.where(F.col("warehouse_name").isNotNull() & (F.col("total_elapsed_time") > 0)).select(
        "warehouse_name", "user_name", "start_time", F.window("start_time", "1 hour")["start"].alias("first"),
        _after("start_time", F.col("total_elapsed_time")).alias("end_time"))
    hourly = runs.withColumn("hour", F.explode(F.sequence("first", "end_time", F.expr("INTERVAL 1 HOUR")))).select(
        "warehouse_name", "user_name", "hour", F.greatest("start_time", "hour").alias("since"),
        F.least("end_time", F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("until"))
    users = hourly.groupBy("warehouse_name", "hour", "user_name").agg(
        F.sum(seconds_between(F.col("since"), F.col("until"))).cast("double").alias("ran")).where("ran > 0")
    totals = users.groupBy("warehouse_name", "hour").agg(F.sum("ran").alias("all_ran"))
    place = ["warehouse_name", "hour"]
    share = F.coalesce(F.col("ran") / F.col("all_ran"), F.lit(1.0))
    return credits.join(totals, place, "left").join(users, place, "left").groupBy(
        "warehouse_name", F.trunc(F.to_date("hour"), "month").alias("month"), "user_name").agg(
        F.sum(F.col("credits").cast("double") * share).alias("credits"))


def credit_cost_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return credit_costs(usage_rows(read_table(spark, folder, "credit_usage")),
                        distinct_statements(read_table(spark, folder, "query_history")))
