"""Validating tables as their rows arrive, with one audit row for every trigger.

Each trigger saves its rows, tagged with the first rule they break, as a batch of their own. Spark
counts them on the way and reports the counts when the trigger is done; a listener saves that report
as the batch's audit row. A batch that is run again after a failure replaces its rows
and its audit row. If the driver is lost after a batch but before its report, the next run counts the
saved rows instead, so the audit always adds up to what was saved.
"""

from __future__ import annotations

import datetime
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tessera.operators import rules as R
from tessera.plans.quality import VALIDATION_TABLES, validate_table
from tessera.session import kept_dir
from tessera.sources.tables import read_or_empty, read_table
from tessera.streaming.sources import table_stream

COUNTS = "validated_rows"       # name of the counts in Spark's reports
AUDIT_SCHEMA = ("run_timestamp timestamp_ntz, source_table string, records_read bigint, records_passed bigint, "
                "records_rejected bigint, trigger_ms bigint, status string, batch bigint")


class TriggerAudit(StreamingQueryListener):
    """Saves one audit row for every trigger of the stream called ``name``."""

    def __init__(self, spark: SparkSession, name: str, table: str, saved: str):
        self.spark, self.name, self.table, self.saved = spark, name, table, saved
        self.run = None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        counts = progress.observedMetrics.get(COUNTS)
        if progress.runId != self.run or counts is None or not progress.numInputRows:
            return
        at = datetime.datetime.fromisoformat(progress.timestamp).replace(tzinfo=None)
        save_audit_row(self.spark, self.saved, (
            at, self.table, counts["read"], counts["passed"], counts["read"] - counts["passed"],
            progress.durationMs.get("triggerExecution"), "COMPLETED", progress.batchId))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()


def save_audit_row(spark: SparkSession, saved: str, row: tuple) -> None:
    spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).drop("batch").write.mode("overwrite").parquet(
        f"{saved}/audit/batch={row[-1]}")


def start_validation(rows: DataFrame, rules: DataFrame, table: str, saved: str, name: str,
                     trigger: dict) -> StreamingQuery:
    """Save the arriving ``rows`` of ``table`` under ``saved``, tagged with ``validation_status``."""
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{saved}/rows/batch={number}")

    tagged = validate_table(rows, rules, table).observe(
        COUNTS, F.count(F.lit(1)).alias("read"), F.count_if(F.col("validation_status") == R.PASS).alias("passed"))
    return tagged.writeStream.queryName(name).foreachBatch(write).option(
        "checkpointLocation", f"{saved}/checkpoint").trigger(**trigger).start()


def audit_unreported(spark: SparkSession, table: str, saved: str) -> None:
    """Write the audit rows of saved batches whose report was lost."""
    batches = read_or_empty(spark, f"{saved}/rows", "validation_status string, batch bigint")
    known = read_or_empty(spark, f"{saved}/audit", AUDIT_SCHEMA).select("batch")
    passed = F.count_if(F.col("validation_status") == R.PASS)
    for row in batches.join(F.broadcast(known), "batch", "left_anti").groupBy("batch").agg(
            F.count(F.lit(1)).alias("read"), passed.alias("passed")).toLocalIterator():
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        save_audit_row(spark, saved, (now, table, row.read, row.passed, row.read - row.passed, None, "RECOUNTED", row.batch))


def validate_arrivals(rows: DataFrame, rules: DataFrame, table: str, saved: str) -> DataFrame:
    """Validate everything that has arrived since the last run; return the audit of all runs."""
    spark = rows.sparkSession
    listener = TriggerAudit(spark, f"validation of {saved}", table, saved)
    spark.streams.addListener(listener)
    try:
        start_validation(rows, rules, table, saved, listener.name, {"availableNow": True}).awaitTermination()
        listener.ended.wait(60)         # reports come a little later than the end
    finally:
        spark.streams.removeListener(listener)
    audit_unreported(spark, table, saved)
    return read_or_empty(spark, f"{saved}/audit", AUDIT_SCHEMA)


def streaming_validation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per trigger that validated customers, products or shop orders."""
    rules = read_table(spark, folder, "validation_rules")
    customers, products, orders = [
        validate_arrivals(table_stream(spark, folder, table).select(*columns), rules, table,
                          f"{kept_dir(spark, folder)}/{table}_arrivals")
        for table, columns in VALIDATION_TABLES.items()]
    return customers.unionByName(products).unionByName(orders)
