import datetime
import math
from decimal import Decimal

import pytest

from tessera.plans import usage as U
from tests.compare import duckdb_rows, same_rows

QUERIES = [
    (U.recent_queries, U.RECENT_QUERIES_SQL),
    (U.slowest_queries, U.SLOWEST_QUERIES_SQL),
    (U.query_failure_rates, U.QUERY_FAILURE_RATES_SQL),
    (U.bytes_scanned_by_user_month, U.BYTES_SCANNED_BY_USER_MONTH_SQL),
    (U.query_fingerprint_top, U.QUERY_FINGERPRINT_TOP_SQL),
    (U.slow_query_outliers, U.SLOW_QUERY_OUTLIERS_SQL),
    (U.warehouse_monthly_credits, U.WAREHOUSE_MONTHLY_CREDITS_SQL),
    (U.quota_thresholds, U.QUOTA_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    same_rows(query(spark, folder), folder, sql)


def test_sorted_reports_keep_their_order(spark, sf):
    rows = U.recent_queries(spark, sf).collect()
    assert [r.start_time for r in rows] == sorted((r.start_time for r in rows), reverse=True)
    slow = U.slowest_queries(spark, sf).collect()
    assert [r.elapsed_seconds for r in slow] == sorted((r.elapsed_seconds for r in slow), reverse=True)


def test_top_k_distinct_with_many_copies(spark):
    from pyspark.sql import functions as F
    rows = [(i // 10, i // 10) for i in range(200)]  # every key ten times
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    top = U.top_k_distinct(df, "k", [F.desc("v")], 5).collect()
    assert [r.k for r in top] == [19, 18, 17, 16, 15]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_percentiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    values = {}
    for r in duckdb_rows(folder, "SELECT DISTINCT query_id, warehouse_name, total_elapsed_time FROM query_history "
                                 "WHERE execution_status = 'SUCCESS' AND total_elapsed_time IS NOT NULL"):
        values.setdefault(r[1], []).append(r[2])
    got = {r.warehouse_name: r for r in U.approx_elapsed_percentiles(spark, folder).collect()}
    assert set(got) == set(values)
    for wh, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[wh].n == n
        for q, answer in ((0.5, got[wh].p50), (0.9, got[wh].p90), (0.99, got[wh].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == answer]
            assert ranks, (wh, q, answer)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (wh, q)


def test_quota_crossing_inside_an_instant_with_negative_adjustment(spark):
    # Made-up charges: at 01:00 the running total reaches 10 on row 3, then a
    # negative adjustment (row 4) pulls it back below.
    t = datetime.datetime
    usage = spark.createDataFrame([
        (1, "WH", t(2024, 1, 1, 0), Decimal("4")), (2, "WH", t(2024, 1, 1, 1), Decimal("3")),
        (3, "WH", t(2024, 1, 1, 1), Decimal("3")), (4, "WH", t(2024, 1, 1, 1), Decimal("-5")),
        (5, "WH", t(2024, 2, 1, 0), Decimal("1")),
    ], "usage_id bigint, warehouse_name string, used_at timestamp_ntz, credits decimal(18,6)")
    monitors = spark.createDataFrame([("m", "WH", Decimal("10.00"), "MONTHLY", 100, None)],
                                     "monitor_name string, warehouse_name string, credit_quota decimal(12,2), "
                                     "frequency string, notify_pct int, suspend_pct int")
    got = U.threshold_crossings(usage, U.monitor_thresholds(monitors)).collect()
    assert [(r.action, r.reached_at, r.total_at_reach) for r in got] == [
        ("NOTIFY", t(2024, 1, 1, 1), Decimal("10"))]


def test_credit_forecast_projects_from_the_rate_so_far(spark):
    # Made-up charges: 10 credits per hour for the first 10 hours of June 2024.
    t = datetime.datetime
    usage = spark.createDataFrame(
        [(i, "WH", t(2024, 6, 1, i), Decimal("10")) for i in range(10)],
        "usage_id bigint, warehouse_name string, used_at timestamp_ntz, credits decimal(18,6)")
    monitors = spark.createDataFrame([("m", "WH", Decimal("1000.00"), "MONTHLY", 5, 100)],
                                     "monitor_name string, warehouse_name string, credit_quota decimal(12,2), "
                                     "frequency string, notify_pct int, suspend_pct int")
    rows = {r.action: r for r in U.credit_forecast(usage, U.monitor_thresholds(monitors)).collect()}
    notify, suspend = rows["NOTIFY"], rows["SUSPEND"]
    assert notify.as_of == t(2024, 6, 1, 10)
    assert notify.credits_to_date == Decimal("100")
    assert notify.hourly_rate == pytest.approx(10.0)
    assert notify.projected_month_total == pytest.approx(100 + 10.0 * (30 * 24 - 10))
    # 5% of 1000 = 50 was reached at 04:00 (running total 50 at the fifth charge).
    assert notify.already_reached and notify.projected_at == t(2024, 6, 1, 4)
    # 1000 credits: 900 more at 10 per hour is 90 hours after 10:00.
    assert not suspend.already_reached
    assert suspend.projected_at == t(2024, 6, 1, 10) + datetime.timedelta(hours=90)
