import glob
import os
import subprocess
import sys
import textwrap

from pyspark.sql import functions as F

from tessera.plans import eventlog as E

_JOB = textwrap.dedent("""
    import os, sys
    from pyspark.sql import SparkSession
    log_dir, data = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[2]").appName("EVENTLOG_WH")
             .config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.rolling.maxFileSize", "10m")
             .config("spark.eventLog.dir", log_dir).getOrCreate())
    # Made-up settings, long and hard to compress: they fill a log file while the statement runs.
    spark.sparkContext.setLocalProperty("filler", os.urandom(6_000_000).hex())
    spark.sparkContext.setJobDescription("select count(*) from customers")
    spark.read.parquet(data).where("customer_id > 0").count()
    spark.stop()
""")


def test_statement_log_from_a_real_event_log(scratch, sf, spark):
    log_dir = os.path.join(scratch, "events")
    os.makedirs(log_dir)
    env = dict(os.environ)
    subprocess.run([sys.executable, "-c", _JOB, log_dir, f"{sf}/customers.parquet"],
                   check=True, env=env, timeout=300, capture_output=True)
    assert len(glob.glob(f"{log_dir}/eventlog_v2_*/events_*")) > 1, "the log spans several files"
    names = {r.Event for r in E.read_events(spark, log_dir).select("Event").distinct().collect()}
    assert E.SQL_START in names and E.SQL_END in names
    rows = E.query_log(spark, log_dir).where(
        F.col("query_text") == "select count(*) from customers").collect()
    assert len(rows) == 1, "the described statement is in the log once"
    row = rows[0]
    assert row.execution_status == "SUCCESS"
    assert row.warehouse_name == "EVENTLOG_WH"
    assert row.total_elapsed_time is not None and row.total_elapsed_time >= 0
    assert row.bytes_scanned > 0
