"""Streaming jobs over the given tables: change-log drain and resume, hourly
failed statements, contact file ingest, and quota alerts.

Each job reads its table as a file stream and keeps its progress in a
checkpoint under a fresh run folder; the returned frame is the job's final
result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import loads as L
from tessera.plans import usage as U
from tessera.session import kept_dir, run_dir
from tessera.sources.tables import read_or_empty, read_table
from tessera.streaming import change_log as CL
from tessera.streaming.sources import table_stream

FEED_START_VERSION = 50


# --- change log -----------------------------------------------------------------


def customer_change_log_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Drain every pending change after the feed's start into the change log that earlier runs began."""
    base = f"{kept_dir(spark, folder)}/customer_change_log"
    stream = table_stream(spark, folder, "customer_changes")
    return CL.drain_once(stream, f"{base}/customers_change_log", f"{base}/checkpoint",
                         FEED_START_VERSION)


def customer_change_log_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run the drain on a one-minute schedule, suspend it, resume it from the
    checkpoint and suspend again; the resumed run adds only what is new."""
    base = run_dir(spark, "customer_change_log_resume")
    log, checkpoint = f"{base}/customers_change_log", f"{base}/checkpoint"
    for _ in range(2):
        query = CL.start_drain(table_stream(spark, folder, "customer_changes"), log, checkpoint,
                               FEED_START_VERSION, {"processingTime": "1 minute"})
        CL.suspend(query)
    return CL.read_log(spark, log)


# --- hourly failed statements ------------------------------------------------------

STATEMENT_SCHEMA = ("query_id bigint, warehouse_name string, start_time timestamp_ntz, failed boolean, "
                    "month date, batch bigint")
HOURLY_SCHEMA = ("warehouse_name string, window_start timestamp_ntz, failed bigint, "
                 "queries bigint, month date")


def hourly_statement_counts(statements: DataFrame) -> DataFrame:
    """Distinct statements and failures per warehouse-hour, with the ``month`` of the hour."""
    return statements.dropDuplicates(["query_id"]).groupBy(
        "month", "warehouse_name", F.window("start_time", "1 hour")).agg(
        F.count_if("failed").alias("failed"), F.count(F.lit(1)).alias("queries")).select(
        "warehouse_name", F.col("window.start").cast("timestamp_ntz").alias("window_start"), "failed", "queries", "month")


def _hourly_batch(base: str):
    def write(batch: DataFrame, number: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        rows = batch.select("query_id", "warehouse_name", "start_time",
                            F.coalesce(F.col("execution_status") == "FAIL", F.lit(False)).alias("failed"),
                            F.trunc(F.to_date("start_time"), "month").alias("month"), F.lit(number).cast("bigint").alias("batch"))
        written = Observation()
        _replace_months(rows.observe(written, F.collect_set("month").alias("months")), f"{base}/statements", "month", "batch")
        months = [f"{base}/statements/month={m}" for m in written.get["months"]]
        kept = spark.read.schema(STATEMENT_SCHEMA).option("basePath", f"{base}/statements").parquet(*months)
        _replace_months(hourly_statement_counts(kept), f"{base}/counts", "month")
    return write


def _replace_months(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows`` in place of what their own partitions hold."""
    rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *parts).parquet(path)


def start_hourly_failures(statements: DataFrame, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the counts under ``base`` equal to the statements so far.

    A copy of a statement may arrive at any time, so each batch adds its statements to a table
    partitioned by month, and only the months that it touched are counted again. No state is
    kept in memory, and a batch that is run again replaces what it wrote.
    """
    return (statements.writeStream.foreachBatch(_hourly_batch(base)).option("checkpointLocation", f"{base}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_hourly_failures(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse-hours with at least one failed statement."""
    return read_or_empty(spark, f"{base}/counts", HOURLY_SCHEMA).where(F.col("failed") > 0).drop("month")


def hourly_failed_queries_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "hourly_failed_queries")
    start_hourly_failures(table_stream(spark, folder, "query_history"), base, {"availableNow": True}).awaitTermination()
    return read_hourly_failures(spark, base)


# --- contact file ingest ---------------------------------------------------------


def start_contact_ingest(uploads: DataFrame, target: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Load each arriving upload once, with the incremental load's ledger.

    A batch replayed after a restart finds its uploads in the ledger and
    writes nothing again.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        L.incremental_load(batch.sparkSession, batch, target)
    return (uploads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def streaming_contact_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "streaming_contact_ingest")
    target, checkpoint = f"{base}/contacts", f"{base}/checkpoint"
    for _ in range(2):  # a stop and a restart from the checkpoint
        query = start_contact_ingest(table_stream(spark, folder, "stage_files"), target,
                                     checkpoint, {"availableNow": True})
        query.awaitTermination()
    return L.loaded_contacts(spark, target)


# --- quota alerts ------------------------------------------------------------------

USAGE_SCHEMA = ("usage_id bigint, warehouse_name string, used_at timestamp_ntz, "
                "credits decimal(18,6), recorded_at timestamp_ntz, month date")
ALERT_SCHEMA = ("monitor_name string, warehouse_name string, action string, "
                "threshold decimal(38,6), reached_at timestamp_ntz, "
                "total_at_reach decimal(38,6), month date")


def _alert_batch(monitors: DataFrame, store: str, alerts: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["usage_id"]).withColumn(
            "month", F.trunc(F.to_date("used_at"), "month")).persist()
        try:
            _apply_usage(spark, rows, monitors, store, alerts)
        finally:
            rows.unpersist()
    return write


def _apply_usage(spark: SparkSession, rows: DataFrame, monitors: DataFrame, store: str,
                 alerts: str) -> None:
    """Add a batch's new charges to the store and refresh the touched months."""
    # The months a batch touches are few (late rows reach back days, not
    # years); as a small local frame they carry no link to the store scan.
    # They come from all rows of the batch: a batch replayed after a failure
    # may find its charges stored but its alerts not yet written.
    months = [r.month for r in rows.select("month").distinct().collect()]
    if not months:
        return
    kept = read_or_empty(spark, store, USAGE_SCHEMA).where(F.col("month").isin(months)).select(
        "usage_id", "warehouse_name", "month")
    # Pinned before the store is appended to, so the anti-join is not
    # re-evaluated against the rows this batch adds.
    new = rows.join(kept, ["usage_id", "warehouse_name", "month"], "left_anti").persist()
    try:
        new.select("usage_id", "warehouse_name", "used_at", "credits", "recorded_at", "month") \
            .hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(store)
        usage = spark.read.parquet(store).where(F.col("month").isin(months))
        crossings = U.threshold_crossings(U.usage_rows(usage), U.monitor_thresholds(monitors))
        # Every touched month gets at least one row (a NULL action), so
        # overwriting its partition also clears alerts that a late negative
        # adjustment has undone.
        placeholder = spark.createDataFrame([(m,) for m in months], "month date").select(
            F.lit(None).cast("string").alias("monitor_name"),
            F.lit(None).cast("string").alias("warehouse_name"),
            F.lit(None).cast("string").alias("action"),
            F.lit(None).cast(U.CREDITS_TYPE).alias("threshold"),
            F.lit(None).cast("timestamp_ntz").alias("reached_at"),
            F.lit(None).cast(U.CREDITS_TYPE).alias("total_at_reach"), "month")
        crossings.select(*placeholder.columns).unionByName(placeholder) \
            .hint("rebalance", "month").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(alerts)
    finally:
        new.unpersist()


def start_quota_alerts(usage: DataFrame, monitors: DataFrame, base: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep quota alerts current as credit rows arrive.

    Each batch adds its new charges to a usage store partitioned by month
    and recomputes the crossings of the months it touched, so a late row can
    move a crossing earlier and the alert is corrected in place. Replayed
    batches add no charge twice.
    """
    return (usage.writeStream.foreachBatch(_alert_batch(monitors, f"{base}/usage", f"{base}/alerts"))
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    return read_or_empty(spark, f"{base}/alerts", ALERT_SCHEMA).where(
        F.col("action").isNotNull()).select(
        "monitor_name", "warehouse_name", "month", "action", "threshold", "reached_at",
        "total_at_reach")


def streaming_quota_alerts(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "streaming_quota_alerts")
    query = start_quota_alerts(table_stream(spark, folder, "credit_usage"),
                               read_table(spark, folder, "resource_monitors"), base,
                               {"availableNow": True})
    query.awaitTermination()
    return read_alerts(spark, base)


# --- reference SQL (DuckDB) --------------------------------------------------------

HOURLY_FAILED_QUERIES_STREAM_SQL = """
SELECT warehouse_name, date_trunc('hour', start_time) AS window_start,
       count(*) FILTER (WHERE execution_status = 'FAIL') AS failed, count(*) AS queries
FROM (SELECT DISTINCT * FROM query_history) GROUP BY 1, 2
HAVING count(*) FILTER (WHERE execution_status = 'FAIL') > 0
"""
