import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import loads as L
from tessera.plans import usage as U
from tessera.streaming import change_log as CL
from tessera.streaming import jobs as J
from tessera.streaming.sources import table_stream
from tests.compare import rows_of, same_rows


def _arrive(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_hourly_failed_queries_matches_reference_sql(spark, sf):
    same_rows(J.hourly_failed_queries_stream(spark, sf), sf, J.HOURLY_FAILED_QUERIES_STREAM_SQL)


def test_drain_logs_each_change_once_across_arrivals_and_restarts(spark, sf, scratch):
    changes = spark.read.parquet(f"{sf}/customer_changes.parquet")
    incoming = f"{scratch}/incoming"
    log, checkpoint = f"{scratch}/log", f"{scratch}/ck"
    pieces = [changes.where(F.col("_version") <= 120), changes.where(F.col("_version").between(100, 260)),
              changes.where(F.col("_version") > 200)]
    for i, piece in enumerate(pieces):
        _arrive(piece, incoming, i)
        stream = spark.readStream.schema(changes.schema).option("recursiveFileLookup", "true").parquet(incoming)
        query = CL.start_drain(stream, log, checkpoint, 50, {"processingTime": "1 minute"})
        CL.suspend(query)
    # A resume with nothing new adds nothing.
    stream = spark.readStream.schema(changes.schema).option("recursiveFileLookup", "true").parquet(incoming)
    CL.suspend(CL.start_drain(stream, log, checkpoint, 50, {"processingTime": "1 minute"}))
    got = CL.read_log(spark, log).drop("processed_at")
    want = changes.where(F.col("_version") > 50).dropDuplicates(["customer_id", "_version", "_action"]).select(
        "customer_id", "first_name", "last_name", "email", F.col("_action").alias("change_type"), "_version")
    assert rows_of(got) == rows_of(want)


def test_registered_drain_and_resume_agree(spark, sf):
    a = J.customer_change_log_drain(spark, sf).drop("processed_at")
    b = J.customer_change_log_resume(spark, sf).drop("processed_at")
    assert rows_of(a) == rows_of(b)
    assert a.where(F.col("_version") <= 50).count() == 0


def test_contact_ingest_equals_incremental_load(spark, sf, scratch):
    uploads = spark.read.parquet(f"{sf}/stage_files.parquet")
    incoming = f"{scratch}/uploads"
    ordered = sorted(r.modified_at for r in uploads.select("modified_at").collect())
    cut = ordered[len(ordered) // 2]
    target, checkpoint = f"{scratch}/contacts", f"{scratch}/ck"
    for i, piece in enumerate([uploads.where(F.col("modified_at") <= cut),
                               uploads.where(F.col("modified_at") > cut)]):
        _arrive(piece, incoming, i)
        stream = spark.readStream.schema(uploads.schema).option("recursiveFileLookup", "true").parquet(incoming)
        J.start_contact_ingest(stream, target, checkpoint, {"availableNow": True}).awaitTermination()
    batch = f"{scratch}/batch"
    L.incremental_load(spark, uploads, batch)
    assert rows_of(L.loaded_contacts(spark, target)) == rows_of(L.loaded_contacts(spark, batch))
    assert rows_of(J.streaming_contact_ingest(spark, sf)) == rows_of(L.loaded_contacts(spark, batch))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quota_alerts_with_late_rows_equal_batch_thresholds(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    usage = spark.read.parquet(f"{folder}/credit_usage.parquet")
    monitors = spark.read.parquet(f"{folder}/resource_monitors.parquet")
    incoming = f"{scratch}/usage"
    ordered = sorted(r.recorded_at for r in usage.select("recorded_at").collect())
    cuts = [ordered[len(ordered) // 3], ordered[2 * len(ordered) // 3]]
    pieces = [usage.where(F.col("recorded_at") <= cuts[0]),
              usage.where((F.col("recorded_at") > cuts[0]) & (F.col("recorded_at") <= cuts[1])),
              usage.where(F.col("recorded_at") > cuts[1])]
    base = f"{scratch}/alerts"
    for i, piece in enumerate(pieces):
        _arrive(piece, incoming, i)
        stream = spark.readStream.schema(usage.schema).option("recursiveFileLookup", "true").parquet(incoming)
        J.start_quota_alerts(stream, monitors, base, {"availableNow": True}).awaitTermination()
    want = U.threshold_crossings(U.usage_rows(usage), U.monitor_thresholds(monitors))
    assert rows_of(J.read_alerts(spark, base)) == rows_of(want)


def test_table_stream_reads_single_file_table(spark, sf):
    stream = table_stream(spark, sf, "resource_monitors")
    assert stream.isStreaming


def test_hourly_counts_survive_restarts_and_out_of_order_arrivals(spark, sf, scratch):
    from tests.compare import duckdb_rows
    log = spark.read.parquet(f"{sf}/query_history.parquet")
    incoming, saved = f"{scratch}/incoming", f"{scratch}/saved"
    # Newest statements first, then the oldest, then the middle; copies may
    # land in different pieces.
    pieces = [log.where(F.col("start_time") >= "2025-06-01"),
              log.where(F.col("start_time") < "2024-06-01"),
              log.where((F.col("start_time") >= "2024-06-01") & (F.col("start_time") < "2025-06-01")),
              log.where(F.col("query_id") % 50 == 0)]
    for i, piece in enumerate(pieces):
        _arrive(piece, incoming, i)
        stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(incoming)
        J.start_hourly_failures(stream, saved, {"availableNow": True}).awaitTermination()
    got = rows_of(J.read_hourly_failures(spark, saved))
    assert got == duckdb_rows(sf, J.HOURLY_FAILED_QUERIES_STREAM_SQL)


def test_quota_alerts_survive_a_stop_between_their_two_writes(spark, scratch, monkeypatch):
    # Made-up charges that reach half and all of a small quota.
    monitors = spark.createDataFrame(
        [("m", "W", Decimal("10.00"), "MONTHLY", 50, 100)],
        "monitor_name string, warehouse_name string, credit_quota decimal(12,2), frequency string, "
        "notify_pct int, suspend_pct int")
    day = datetime.datetime(2024, 1, 5)
    batch = spark.createDataFrame(
        [(1, "W", day, Decimal("6"), day), (2, "W", day.replace(hour=2), Decimal("5"), day)],
        "usage_id long, warehouse_name string, used_at timestamp_ntz, credits decimal(18,6), recorded_at timestamp_ntz")
    write = J._alert_batch(monitors, f"{scratch}/usage", f"{scratch}/alerts")
    with monkeypatch.context() as stopped:
        stopped.setattr(J.U, "threshold_crossings", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write(batch, 0)
    write(batch, 0)
    assert spark.read.parquet(f"{scratch}/usage").count() == 2
    assert len(J.read_alerts(spark, scratch).collect()) == 2


def test_hourly_counts_of_an_empty_log(spark, sf, scratch):
    log = spark.read.parquet(f"{sf}/query_history.parquet")
    log.where("false").write.parquet(f"{scratch}/incoming")
    stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/incoming")
    J.start_hourly_failures(stream, f"{scratch}/saved", {"availableNow": True}).awaitTermination()
    assert J.read_hourly_failures(spark, f"{scratch}/saved").collect() == []
