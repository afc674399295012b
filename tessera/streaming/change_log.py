"""Draining a change feed into a change log with Structured Streaming.

The stream's position lives in its checkpoint. Each micro-batch removes
copies, drops rows the log already holds (an anti-join against only the log
partitions, blocks of versions, that the batch's versions fall in), stamps
``processed_at`` and appends.
That makes a replayed batch - after a crash between the write and the
checkpoint commit - add nothing, so the log holds every change exactly once
whatever the trigger timing, batch sizes, stops and restarts. The state is
the log itself; no state store grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import read_or_empty

LOG_COLUMNS = ["customer_id", "first_name", "last_name", "email", "change_type", "_version",
               "processed_at"]
LOG_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, "
              "change_type string, _version bigint, processed_at timestamp_ntz, "
              "_version_block bigint")
# The log is partitioned by blocks of this many versions: a per-minute feed
# adds one folder about every 16 hours, instead of one per version.
VERSIONS_PER_BLOCK = 1000
LOG_KEYS = ["customer_id", "_version", "change_type"]


def _append_new_changes(log_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["customer_id", "_version", "_action"]).select(
            "customer_id", "first_name", "last_name", "email",
            F.col("_action").alias("change_type"), "_version").persist()
        try:
            bounds = rows.agg(F.min("_version"), F.max("_version")).first()
            if bounds[0] is None:
                return
            lo, hi = bounds
            logged = read_or_empty(spark, log_path, LOG_SCHEMA).where(
                F.col("_version_block").between(lo // VERSIONS_PER_BLOCK, hi // VERSIONS_PER_BLOCK)
                & F.col("_version").between(lo, hi)).select(*LOG_KEYS)
            fresh = rows.join(logged, LOG_KEYS, "left_anti").select(
                *LOG_COLUMNS[:-1], F.localtimestamp().alias("processed_at"),
                F.floor(F.col("_version") / VERSIONS_PER_BLOCK).cast("bigint").alias("_version_block"))
            # Sorted by version inside each file, so Parquet statistics let
            # later batches skip row groups outside their version range.
            fresh.sortWithinPartitions("_version", "customer_id").write.mode("append") \
                .partitionBy("_version_block").parquet(log_path)
        finally:
            rows.unpersist()
    return write


def start_drain(changes: DataFrame, log_path: str, checkpoint: str, after_version: int,
                trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start draining ``changes`` (a streaming frame of change rows) into the log.

    Rows at or before ``after_version`` predate the feed and are not logged.
    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "1 minute"}`` for a per-minute schedule or
    ``{"availableNow": True}`` for one catch-up run. Micro-batches only run
    when new data is pending.
    """
    writer = (changes.where(F.col("_version") > after_version)
              .writeStream.foreachBatch(_append_new_changes(log_path))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "1 minute"})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_or_empty(spark, log_path, LOG_SCHEMA).select(*LOG_COLUMNS)


def drain_once(changes: DataFrame, log_path: str, checkpoint: str, after_version: int) -> DataFrame:
    """Catch up on everything pending, then stop; return the log."""
    query = start_drain(changes, log_path, checkpoint, after_version, {"availableNow": True})
    query.awaitTermination()
    return read_log(changes.sparkSession, log_path)


def wait_idle(query: StreamingQuery, timeout: float = 600.0, poll: float = 0.2) -> None:
    """Block until the query has run at least one trigger and none is active.

    With a processing-time trigger the first trigger fires at start and takes
    everything pending; once it is done the query waits for its next slot.
    """
    import time

    deadline = time.monotonic() + timeout
    while time.monotonic() < deadline:
        if query.exception() is not None:
            raise query.exception()
        status = query.status
        if status["message"] == "Waiting for next trigger" and not status["isTriggerActive"]:
            return
        time.sleep(poll)
    raise TimeoutError(f"streaming query {query.id} still busy after {timeout} s")


def suspend(query: StreamingQuery) -> None:
    """Let the running trigger finish, then stop; the checkpoint keeps the position.

    Stopping mid-batch would also be safe: the uncommitted batch is replayed
    on resume and the log's anti-join keeps it from being written twice.
    """
    wait_idle(query)
    query.stop()
