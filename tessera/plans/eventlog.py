"""A statement log built from Spark's own event logs.

Spark writes one JSON event per line when ``spark.eventLog.enabled`` is set.
A SQL execution's start event carries its description (set it with
``SparkContext.setJobDescription`` to record the statement text) and start
time; its end event carries the end time and, for failures, an error message.
Job starts map stages to the execution (``spark.sql.execution.id``), and task
ends carry the bytes read, so bytes scanned is a sum of task input bytes per
execution. The application name stands in for the compute name.

Everything is a DataFrame plan over the log files: events are read with a
fixed schema (no inference), split by type and joined on execution and
stage ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"

EVENT_SCHEMA = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("App Name", T.StringType()),
    T.StructField("App ID", T.StringType()),
    T.StructField("executionId", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("errorMessage", T.StringType()),
    T.StructField("Job ID", T.LongType()),
    T.StructField("Stage IDs", T.ArrayType(T.LongType())),
    T.StructField("Properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Stage ID", T.LongType()),
    T.StructField("Task Info", T.StructType([
        T.StructField("Failed", T.BooleanType()), T.StructField("Killed", T.BooleanType())])),
    T.StructField("Task Metrics", T.StructType([
        T.StructField("Executor Run Time", T.LongType()),
        T.StructField("Disk Bytes Spilled", T.LongType()),
        T.StructField("Input Metrics", T.StructType([
            T.StructField("Bytes Read", T.LongType())]))])),
    T.StructField("_broken", T.StringType()),       # a line that is cut off
])


_EPOCH = "1970-01-01 00:00:00"


def utc_from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds as a zone-less timestamp of the UTC wall clock,
    independent of the session time zone."""
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (ms / 1000).cast("decimal(18,6)"))


def epoch_millis_of_utc(ts: Column) -> Column:
    """The inverse of :func:`utc_from_epoch_millis` (whole milliseconds)."""
    return (F.unix_date(F.to_date(ts)).cast("bigint") * 86_400_000
            + F.hour(ts) * 3_600_000 + F.minute(ts) * 60_000
            + F.floor(F.date_part(F.lit("SECOND"), ts) * 1000)).cast("bigint")


LINES_PER_BATCH = 10_000


def _event_lines(batches):
    """Lines of event log files, read as a stream; ``.zstd`` files (Spark's default
    event log compression) are decompressed on the way."""
    import io
    from itertools import islice

    import pandas as pd

    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            data = io.BytesIO(content)
            if path.endswith((".zstd", ".zst")):
                import zstandard

                data = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
            lines = io.TextIOWrapper(data, "utf-8", newline="\n")
            while part := list(islice(lines, LINES_PER_BATCH)):
                yield pd.DataFrame({"path": path, "line": part})


def application_log(path: Column) -> Column:
    """What names an application's log: the folder of its rolled files, or its only file."""
    folder = F.regexp_extract(path, "^(.*/eventlog_v2_[^/]+)/[^/]+$", 1)
    return F.when(folder != "", folder).otherwise(path)


def parse_events(lines: DataFrame) -> DataFrame:
    """The events of log ``lines`` (app_log, line). Lines that are no complete JSON are left out:
    an application that dies may leave its last line cut off.
    """
    return lines.select("app_log", F.from_json("line", EVENT_SCHEMA, {"columnNameOfCorruptRecord": "_broken"}).alias("e")) \
        .where("e.Event IS NOT NULL AND e._broken IS NULL").select("app_log", "e.*").drop("_broken")


def read_events(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    """Events of every log file under ``path``, tagged with their application's log.

    Spark rolls event logs into files of bounded size, so a statement may start in
    one file and end in the next. Files are split into lines inside tasks; each
    line is parsed in the JVM with a fixed schema. The statement log reads the events in three passes; with
    ``staging`` the lines are parsed once into a Parquet copy there, and the
    passes scan that instead.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) \
        .select("path", "content")
    lines = files.mapInPandas(_event_lines, "path string, line string")
    events = parse_events(lines.select(application_log(F.col("path")).alias("app_log"), "line"))
    if staging:
        events.write.mode("overwrite").parquet(staging)
        events = spark.read.parquet(staging)
    return events


def statements_from_events(events: DataFrame) -> DataFrame:
    """One row per SQL execution: text, status, elapsed ms, bytes, compute name, start.

    Three passes over the events: SQL start and end events folded per
    execution; job starts (stage ids) and task ends (bytes read) folded per
    stage and then per execution; application starts for the compute name.
    """
    is_start = F.col("Event") == SQL_START
    is_end = F.col("Event") == SQL_END
    sql = events.where(is_start | is_end).groupBy(
        "app_log", F.col("executionId").alias("execution_id")).agg(
        F.max(F.when(is_start, F.col("time"))).alias("start_ms"),
        F.max(F.when(is_start, F.col("description"))).alias("query_text"),
        F.max(F.when(is_end, F.col("time"))).alias("end_ms"),
        F.max(F.when(is_end, F.col("errorMessage"))).alias("errorMessage"))
    is_job = F.col("Event") == "SparkListenerJobStart"
    is_task = F.col("Event") == "SparkListenerTaskEnd"
    per_stage = events.where(is_job | is_task).select(
        "app_log",
        F.explode(F.when(is_job, F.col("Stage IDs")).otherwise(F.array(F.col("Stage ID"))))
        .alias("stage_id"),
        F.when(is_job, F.col("Properties").getItem("spark.sql.execution.id").cast("bigint"))
        .alias("execution_id"),
        F.when(is_task, F.col("Task Metrics.Input Metrics.Bytes Read")).alias("bytes"),
    ).groupBy("app_log", "stage_id").agg(
        F.max("execution_id").alias("execution_id"), F.sum("bytes").alias("bytes"))
    bytes_per_execution = per_stage.where(F.col("execution_id").isNotNull()).groupBy(
        "app_log", "execution_id").agg(F.sum("bytes").alias("bytes_scanned"))
    apps = events.where(F.col("Event") == "SparkListenerApplicationStart").select(
        "app_log", F.col("App Name").alias("warehouse_name"), F.col("App ID").alias("app_id"))
    status = (F.when(F.col("end_ms").isNull(), F.lit("RUNNING"))
              .when(F.coalesce(F.length("errorMessage"), F.lit(0)) > 0, F.lit("FAIL"))
              .otherwise(F.lit("SUCCESS")))
    return (sql.where(F.col("start_ms").isNotNull())
            .join(bytes_per_execution, ["app_log", "execution_id"], "left")
            .join(apps, "app_log", "left")
            .select("app_id", "execution_id", "query_text", status.alias("execution_status"),
                    (F.col("end_ms") - F.col("start_ms")).alias("total_elapsed_time"),
                    F.coalesce(F.col("bytes_scanned"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
                    "warehouse_name",
                    utc_from_epoch_millis(F.col("start_ms")).alias("start_time")))


def stage_profile(events: DataFrame) -> DataFrame:
    """One row per application and stage that ran tasks: how they ran, and for which statement.

    Failed and killed tasks count in the sums, but not in the median and the longest time.
    """
    task, metrics = "Task Info", "Task Metrics"

    def figure(name: str) -> Column:
        return F.coalesce(F.col(f"{metrics}.{name}"), F.lit(0))

    failed = F.coalesce(F.col(f"{task}.Failed"), F.lit(False)) | F.coalesce(F.col(f"{task}.Killed"), F.lit(False))
    tasks = events.where("Event = 'SparkListenerTaskEnd'").select(
        "app_log", F.col("Stage ID").alias("stage_id"), failed.alias("failed"), figure("Executor Run Time").alias("ms"),
        figure("Input Metrics.Bytes Read").alias("read"), figure("Disk Bytes Spilled").alias("spilled"))
    good = F.when(~F.col("failed"), F.col("ms"))
    stages = tasks.withColumn("good_ms", good).groupBy("app_log", "stage_id").agg(
        F.count("*").alias("tasks"), F.count_if("failed").alias("failed_tasks"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY good_ms)").cast("bigint").alias("median_ms"),
        F.max("good_ms").alias("longest_ms"), F.sum("ms").alias("run_ms"), F.sum("read").alias("bytes_read"),
        F.sum("spilled").alias("bytes_spilled"))
    jobs = events.where("Event = 'SparkListenerJobStart'").select(
        "app_log", F.explode("Stage IDs").alias("stage_id"), F.col("Job ID").alias("job"),
        F.col("Properties")["spark.sql.execution.id"].cast("bigint").alias("execution_id")).groupBy("app_log", "stage_id").agg(
        F.min(F.struct("job", "execution_id")).alias("first")).select("app_log", "stage_id", "first.execution_id")
    statements = events.where(F.col("Event") == SQL_START).groupBy(
        "app_log", F.col("executionId").alias("execution_id")).agg(F.max("description").alias("statement"))
    return stages.join(jobs, ["app_log", "stage_id"], "left").join(statements, ["app_log", "execution_id"], "left").select(
        "app_log", "stage_id", "execution_id", "statement", "tasks", "failed_tasks", "median_ms", "longest_ms", "run_ms",
        "bytes_read", "bytes_spilled")


def query_log(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    """The statement log of the event logs under ``path`` (see the module notes).

    Pass ``staging`` (a folder) to parse very large logs once into Parquet.
    """
    return statements_from_events(read_events(spark, path, staging))
