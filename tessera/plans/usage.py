"""Statement-log and credit-usage reports: recent and slowest statements,
failure rates, statement fingerprints, outliers, data scanned, percentiles,
monthly credits and quota thresholds.

Both logs may deliver a row twice; copies share their id (``query_id``,
``usage_id``), so they are removed by that id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import statement_fingerprint
from tessera.operators.medians import lower_medians
from tessera.operators.sequence import with_running_sum
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

MIB = 1024 * 1024
GIB = 1024 * 1024 * 1024


def _statements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_history")


def distinct_statements(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["query_id"])


def top_k_distinct(df: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` distinct ``key`` rows by ``order``, without a full shuffle.

    Copies share their sort key, so they sit next to each other in the order:
    the first ``n`` rows, de-duplicated, are a prefix of the distinct order.
    ``n`` starts at ``2k`` and doubles until that prefix holds ``k`` keys (or
    the input runs out); each try is a ``TakeOrderedAndProject`` that keeps
    ``n`` rows per task.
    """
    n = 2 * k
    while True:
        head = df.orderBy(*order).limit(n)
        distinct = head.select(key).distinct().count()
        if distinct >= k or head.count() < n:
            return head.dropDuplicates([key]).orderBy(*order).limit(k)
        n *= 2


# --- recent and slowest statements -------------------------------------------

RECENT_QUERIES_SQL = """
SELECT DISTINCT query_id, query_text, execution_status, total_elapsed_time / 1000 AS elapsed_seconds,
       bytes_scanned / 1048576 AS mb_scanned, warehouse_name, start_time
FROM query_history ORDER BY start_time DESC, query_id DESC LIMIT 20
"""


def recent_queries(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    log = _statements(spark, folder)
    top = top_k_distinct(log, "query_id", [F.desc("start_time"), F.desc("query_id")], k)
    return top.select(
        "query_id", "query_text", "execution_status",
        (F.col("total_elapsed_time") / 1000).alias("elapsed_seconds"),
        (F.col("bytes_scanned") / MIB).alias("mb_scanned"),
        "warehouse_name", "start_time").orderBy(F.desc("start_time"), F.desc("query_id"))


SLOWEST_QUERIES_SQL = """
SELECT query_id, query_text, total_elapsed_time / 1000 AS elapsed_seconds,
       bytes_scanned / 1048576 AS mb_scanned
FROM (SELECT DISTINCT * FROM query_history)
WHERE execution_status = 'SUCCESS' AND total_elapsed_time IS NOT NULL
ORDER BY total_elapsed_time DESC, query_id LIMIT 5
"""


def slowest_queries(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    done = _statements(spark, folder).where(
        (F.col("execution_status") == "SUCCESS") & F.col("total_elapsed_time").isNotNull())
    order = [F.desc("total_elapsed_time"), F.asc("query_id")]
    top = top_k_distinct(done, "query_id", order, k)
    return top.orderBy(*order).select(
        "query_id", "query_text",
        (F.col("total_elapsed_time") / 1000).alias("elapsed_seconds"),
        (F.col("bytes_scanned") / MIB).alias("mb_scanned"))


# --- failure rates, data scanned ---------------------------------------------

QUERY_FAILURE_RATES_SQL = """
SELECT warehouse_name, CAST(start_time AS DATE) AS day, count(*) AS queries,
       count(*) FILTER (WHERE execution_status = 'FAIL') AS failed,
       count(*) FILTER (WHERE execution_status = 'RUNNING') AS running,
       CASE WHEN count(*) - count(*) FILTER (WHERE execution_status = 'RUNNING') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE execution_status = 'FAIL')
                 / (count(*) - count(*) FILTER (WHERE execution_status = 'RUNNING')) END AS failure_rate
FROM (SELECT DISTINCT * FROM query_history) GROUP BY 1, 2
"""


def query_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    log = distinct_statements(_statements(spark, folder))
    counts = log.groupBy("warehouse_name", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.col("execution_status") == "FAIL").alias("failed"),
        F.count_if(F.col("execution_status") == "RUNNING").alias("running"))
    finished = F.col("queries") - F.col("running")
    return counts.withColumn(
        "failure_rate", F.when(finished != 0, F.col("failed") / finished))


BYTES_SCANNED_BY_USER_MONTH_SQL = """
SELECT user_name, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS queries,
       coalesce(sum(bytes_scanned), 0)::BIGINT AS bytes_scanned,
       coalesce(sum(bytes_scanned), 0) / 1073741824 AS gib_scanned,
       count(DISTINCT warehouse_name) AS warehouses
FROM (SELECT DISTINCT * FROM query_history) GROUP BY 1, 2
"""


def bytes_scanned_by_user_month(spark: SparkSession, folder: str) -> DataFrame:
    log = distinct_statements(_statements(spark, folder))
    # (user, month, warehouse) first: the distinct warehouse count becomes a
    # plain count in the second step.
    per_wh = log.groupBy(
        "user_name", F.trunc(F.to_date("start_time"), "month").alias("month"), "warehouse_name"
    ).agg(F.count(F.lit(1)).alias("queries"), F.sum("bytes_scanned").alias("bytes"))
    out = per_wh.groupBy("user_name", "month").agg(
        F.sum("queries").cast("bigint").alias("queries"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
        F.count("warehouse_name").alias("warehouses"))
    return out.select("user_name", "month", "queries", "bytes_scanned",
                      (F.col("bytes_scanned") / GIB).alias("gib_scanned"), "warehouses")


# --- fingerprints -------------------------------------------------------------

QUERY_FINGERPRINT_TOP_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM query_history),
f AS (
  SELECT trim(regexp_replace(regexp_replace(regexp_replace(lower(query_text), '''[^'']*''', '?', 'g'),
              '[0-9]+', '?', 'g'), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS fingerprint, *
  FROM d
)
SELECT fingerprint, count(*) AS executions, coalesce(sum(total_elapsed_time), 0)::BIGINT AS total_elapsed_ms,
       avg(total_elapsed_time) AS avg_elapsed_ms,
       count(*) FILTER (WHERE execution_status = 'FAIL') AS failed
FROM f GROUP BY fingerprint ORDER BY total_elapsed_ms DESC, fingerprint LIMIT 20
"""


def fingerprint_costs(log: DataFrame) -> DataFrame:
    """Executions, elapsed totals and failures per statement fingerprint."""
    return distinct_statements(log).groupBy(
        statement_fingerprint(F.col("query_text")).alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.coalesce(F.sum("total_elapsed_time"), F.lit(0)).cast("bigint").alias("total_elapsed_ms"),
        F.avg("total_elapsed_time").alias("avg_elapsed_ms"),
        F.count_if(F.col("execution_status") == "FAIL").alias("failed"))


def query_fingerprint_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return fingerprint_costs(_statements(spark, folder)).orderBy(
        F.desc("total_elapsed_ms"), F.asc("fingerprint")).limit(k)


# --- medians, outliers, percentiles ------------------------------------------


SLOW_QUERY_OUTLIERS_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM query_history
  WHERE execution_status = 'SUCCESS' AND total_elapsed_time IS NOT NULL AND warehouse_name IS NOT NULL
), m AS (
  SELECT warehouse_name, quantile_disc(total_elapsed_time, 0.5) AS med FROM d GROUP BY 1
)
SELECT d.query_id, d.warehouse_name, d.total_elapsed_time, m.med AS warehouse_median,
       CASE WHEN m.med = 0 THEN NULL ELSE d.total_elapsed_time / m.med END AS ratio
FROM d JOIN m USING (warehouse_name) WHERE d.total_elapsed_time > 10 * m.med
"""


def slow_query_outliers(spark: SparkSession, folder: str, factor: int = 10) -> DataFrame:
    """Successful statements that took over ``factor`` times their warehouse's median.

    Both sides are saved first: the size of the medians is then known, and Spark sends them to the statements
    instead of gathering a busy warehouse in one task.
    """
    base = run_dir(spark, "slow_query_outliers")
    done = distinct_statements(_statements(spark, folder)).where(
        (F.col("execution_status") == "SUCCESS") & F.col("total_elapsed_time").isNotNull()
        & F.col("warehouse_name").isNotNull()).select(
        "query_id", "warehouse_name", "total_elapsed_time")
    done = overwrite(done, f"{base}/statements")
    medians = overwrite(lower_medians(done, "warehouse_name", "total_elapsed_time"), f"{base}/medians")
    return done.join(medians, "warehouse_name").where(
        F.col("total_elapsed_time") > F.col("median") * factor).select(
        "query_id", "warehouse_name", "total_elapsed_time",
        F.col("median").alias("warehouse_median"),
        F.when(F.col("median") != 0, F.col("total_elapsed_time") / F.col("median")).alias("ratio"))


def approx_elapsed_percentiles(spark: SparkSession, folder: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th elapsed percentiles of successful statements.

    ``percentile_approx`` keeps a mergeable quantile sketch per warehouse
    (rank error about n/accuracy) and always returns values that occur.
    """
    done = distinct_statements(_statements(spark, folder)).where(
        (F.col("execution_status") == "SUCCESS") & F.col("total_elapsed_time").isNotNull())
    q = F.percentile_approx("total_elapsed_time", [0.5, 0.9, 0.99], accuracy)
    return done.groupBy("warehouse_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "warehouse_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


# --- credits --------------------------------------------------------------------

CREDITS_TYPE = "decimal(38,6)"

WAREHOUSE_MONTHLY_CREDITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM credit_usage),
a AS (
  SELECT warehouse_name, CAST(date_trunc('month', used_at) AS DATE) AS month,
         CAST(sum(credits) AS DECIMAL(38,6)) AS credits, count(*) AS charges,
         count(*) FILTER (WHERE recorded_at > used_at + INTERVAL 24 HOUR) AS late_rows
  FROM d GROUP BY 1, 2
), r AS (
  SELECT warehouse_name, CAST(date_trunc('month', used_at) AS DATE) AS month, count(*) AS n FROM credit_usage GROUP BY 1, 2
)
SELECT a.warehouse_name, a.month, a.credits, a.charges, a.late_rows, r.n - a.charges AS duplicate_rows
FROM a JOIN r USING (warehouse_name, month)
"""


def warehouse_monthly_credits(spark: SparkSession, folder: str) -> DataFrame:
    usage = read_table(spark, folder, "credit_usage")
    # One row per delivered charge (copies share usage_id), with its copy count.
    charges = usage.groupBy("warehouse_name", F.trunc(F.to_date("used_at"), "month").alias("month"),
                            "usage_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("credits").alias("credits"),
        F.first((F.col("recorded_at") > F.col("used_at") + F.expr("INTERVAL 24 HOURS"))
                .cast("int")).alias("late"))
    return charges.groupBy("warehouse_name", "month").agg(
        F.sum("credits").cast(CREDITS_TYPE).alias("credits"),
        F.count(F.lit(1)).alias("charges"),
        F.sum("late").cast("bigint").alias("late_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"))


def monitor_thresholds(monitors: DataFrame) -> DataFrame:
    """(monitor_name, warehouse_name, action, threshold) for every set percentage."""
    parts = []
    for action, pct in (("NOTIFY", "notify_pct"), ("SUSPEND", "suspend_pct")):
        parts.append(monitors.where(F.col("warehouse_name").isNotNull() & F.col(pct).isNotNull())
                     .select("monitor_name", "warehouse_name", F.lit(action).alias("action"),
                             (F.col("credit_quota") * F.col(pct) / 100).cast(CREDITS_TYPE)
                             .alias("threshold")))
    return parts[0].unionByName(parts[1])


def threshold_crossings(usage: DataFrame, thresholds: DataFrame) -> DataFrame:
    """First row of each warehouse-month whose running credit total reaches a
    threshold, in (used_at, usage_id) order.

    ``usage`` must be free of copies and NULL credits. Running totals are
    summed by the hour first, so a busy warehouse is split across tasks.
    Negative adjustments are handled: the first row at or above the
    threshold counts, even when later rows fall below it again. The
    thresholds (one row per monitor and action) are few, so Spark broadcasts them.
    """
    rows = usage.select("warehouse_name", "used_at", "usage_id", "credits",
                        F.trunc(F.to_date("used_at"), "month").alias("month"))
    running = with_running_sum(rows, ["warehouse_name", "month"], F.date_trunc("hour", "used_at"),
                               ["used_at", "usage_id"], F.col("credits"))
    total = F.col("_running").cast(CREDITS_TYPE)
    hits = running.withColumn("total", total).join(thresholds, "warehouse_name") \
        .where(F.col("total") >= F.col("threshold"))
    first = hits.groupBy("monitor_name", "warehouse_name", "month", "action", "threshold").agg(
        F.min(F.struct("used_at", "usage_id", "total")).alias("first"))
    return first.select(
        "monitor_name", "warehouse_name", "month", "action", "threshold",
        F.col("first.used_at").alias("reached_at"),
        F.col("first.total").alias("total_at_reach"))


QUOTA_THRESHOLDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM credit_usage WHERE credits IS NOT NULL),
r AS (
  SELECT warehouse_name, CAST(date_trunc('month', used_at) AS DATE) AS month, used_at, usage_id,
         sum(credits) OVER (PARTITION BY warehouse_name, date_trunc('month', used_at)
                            ORDER BY used_at, usage_id ROWS UNBOUNDED PRECEDING) AS running
  FROM d
), t AS (
  SELECT monitor_name, warehouse_name, 'NOTIFY' AS action,
         CAST(credit_quota * notify_pct / 100 AS DECIMAL(38,6)) AS threshold
  FROM resource_monitors WHERE warehouse_name IS NOT NULL AND notify_pct IS NOT NULL
  UNION ALL
  SELECT monitor_name, warehouse_name, 'SUSPEND', CAST(credit_quota * suspend_pct / 100 AS DECIMAL(38,6))
  FROM resource_monitors WHERE warehouse_name IS NOT NULL AND suspend_pct IS NOT NULL
)
SELECT monitor_name, warehouse_name, month, action, threshold,
       arg_min(used_at, (used_at, usage_id)) AS reached_at,
       CAST(arg_min(running, (used_at, usage_id)) AS DECIMAL(38,6)) AS total_at_reach
FROM r JOIN t USING (warehouse_name)
WHERE running >= threshold
GROUP BY ALL
"""


def usage_rows(usage: DataFrame) -> DataFrame:
    """Credit rows that count: one per usage_id, NULL credits dropped."""
    return usage.dropDuplicates(["usage_id"]).where(F.col("credits").isNotNull())


def quota_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_crossings(
        usage_rows(read_table(spark, folder, "credit_usage")),
        monitor_thresholds(read_table(spark, folder, "resource_monitors")))


# --- credit_usage_forecast ----------------------------------------------------


def _hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("SECOND", start, end) / 3600.0


def credit_forecast(usage: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Month-end credit forecast and projected threshold times per warehouse.

    For each warehouse, the forecast is made for the month of its latest
    charge, as of the end of that charge's hour: credits so far, the hourly
    rate so far (credits over elapsed hours since the start of the month),
    the projected month total at that rate, and for each monitor action the
    time the threshold was reached (when it already was) or the projected
    time at that rate (NULL when the rate would not reach it this month).
    ``usage`` must be free of copies and NULL credits. Everything is one
    grouping per warehouse-month plus a join to the (small) thresholds.
    """
    rows = usage.select("warehouse_name", "used_at", "credits",
                        F.trunc(F.to_date("used_at"), "month").alias("month"))
    latest = rows.groupBy("warehouse_name").agg(F.max("used_at").alias("last_used_at"))
    current = rows.join(latest, "warehouse_name").where(
        F.col("month") == F.trunc(F.to_date("last_used_at"), "month"))
    month_start = F.col("month").cast("timestamp_ntz")
    month_end = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    as_of = F.col("last_used_at") + F.expr("INTERVAL 1 HOUR")
    summary = current.groupBy("warehouse_name", "month").agg(
        F.max("last_used_at").alias("last_used_at"),
        F.sum("credits").cast(CREDITS_TYPE).alias("credits_to_date"))
    summary = summary.select(
        "warehouse_name", "month", as_of.alias("as_of"), "credits_to_date",
        _hours_between(month_start, as_of).alias("elapsed_hours"),
        _hours_between(as_of, month_end).alias("remaining_hours"))
    rate = F.col("credits_to_date").cast("double") / F.col("elapsed_hours")
    summary = summary.withColumn("hourly_rate", F.when(F.col("elapsed_hours") > 0, rate)) \
        .withColumn("projected_month_total",
                    F.col("credits_to_date").cast("double")
                    + F.coalesce(F.col("hourly_rate"), F.lit(0.0)) * F.col("remaining_hours"))
    reached = threshold_crossings(usage, thresholds).select(
        "warehouse_name", "month", "action", "reached_at")
    per_action = summary.join(thresholds, "warehouse_name").join(
        reached, ["warehouse_name", "month", "action"], "left")
    missing = F.col("threshold").cast("double") - F.col("credits_to_date").cast("double")
    hours_to_go = missing / F.col("hourly_rate")
    projected = F.when(F.col("reached_at").isNotNull(), F.col("reached_at")).when(
        (F.col("hourly_rate") > 0) & (hours_to_go <= F.col("remaining_hours")),
        F.col("as_of") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                            (hours_to_go * 3600).cast("decimal(18,6)")))
    return per_action.select(
        "monitor_name", "warehouse_name", "month", "as_of", "credits_to_date", "hourly_rate",
        "projected_month_total", "action", "threshold",
        F.col("reached_at").isNotNull().alias("already_reached"),
        projected.alias("projected_at"))


def credit_usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return credit_forecast(
        usage_rows(read_table(spark, folder, "credit_usage")),
        monitor_thresholds(read_table(spark, folder, "resource_monitors")))
