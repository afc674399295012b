"""Running periods and credit costs, on made-up rows with results worked out by hand."""

import datetime

import duckdb
import pytest

from tessera.plans import warehouses as W
from tests.compare import rows_of

LOG = "query_id bigint, warehouse_name string, user_name string, start_time timestamp_ntz, total_elapsed_time bigint"


def at(hour, minute=0, second=0):
    return datetime.datetime(2024, 1, 31, hour, minute, second)


def test_periods_touch_across_hours_and_end_after_the_latest_end(spark):
    rows = [(1, "A", "u", at(9, 0), 7_200_000),  # runs until 11:00, longer than those after it
            (2, "A", "u", at(9, 30), None), (3, "A", "u", at(11, 1), 0),  # exactly 60 idle seconds
            (4, "A", "u", at(11, 2, 1), 5_000),  # one second later than that
            (5, "B", "u", at(9, 0), 0), (6, None, "u", at(9, 0), 0)]
    assert rows_of(W.running_periods(spark.createDataFrame(rows, LOG))) == [
        ("A", at(9), at(11, 2), 3), ("A", at(11, 2, 1), at(11, 3, 6), 1), ("B", at(9), at(9, 1), 1)]


def test_credits_follow_running_time_within_each_hour(spark):
    usage = spark.createDataFrame(
        [("A", at(9), 6.0), ("A", at(9, 59), 2.0), ("A", at(10), 3.0), ("A", at(12), 1.0), ("B", at(9), -1.0)],
        "warehouse_name string, used_at timestamp_ntz, credits double")
    log = spark.createDataFrame(
        [(1, "A", "ann", at(9, 30), 3_600_000),  # half an hour in each of two hours
         (2, "A", "bob", at(9, 50), 600_000),    # ends on the hour
         (3, "A", "eve", at(12), None), (4, "A", "eve", at(15), 1000)], LOG)
    month = datetime.date(2024, 1, 1)
    assert rows_of(W.credit_costs(usage, log)) == [
        ("A", month, "ann", 9.0), ("A", month, "bob", 2.0), ("A", month, None, 1.0), ("B", month, None, -1.0)]


def test_results_do_not_shift_with_the_session_zone(spark, sf):
    jobs = [W.warehouse_running_periods, W.credit_cost_by_user]
    utc = [rows_of(job(spark, sf)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [rows_of(job(spark, sf)) for job in jobs] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_costs_add_up_to_the_credits_used(spark, sf):
    got = {}
    for r in W.credit_cost_by_user(spark, sf).collect():
        got[r.warehouse_name, r.month] = got.get((r.warehouse_name, r.month), 0) + r.credits
    want = duckdb.sql(f"""SELECT warehouse_name, date_trunc('month', used_at)::DATE, sum(credits)::DOUBLE
                          FROM (SELECT DISTINCT * FROM '{sf}/credit_usage.parquet')
                          WHERE credits IS NOT NULL GROUP BY ALL""").fetchall()
    assert got == pytest.approx({(w, m): c for w, m, c in want})


def test_every_statement_has_one_period(spark, sf):
    periods = W.warehouse_running_periods(spark, sf).orderBy("warehouse_name", "resumed_at").collect()
    statements = duckdb.sql(f"""SELECT count(DISTINCT query_id) FROM '{sf}/query_history.parquet'
                                WHERE warehouse_name IS NOT NULL""").fetchall()[0][0]
    assert sum(p.statements for p in periods) == statements
    assert all(a.warehouse_name != b.warehouse_name or a.suspended_at < b.resumed_at
               for a, b in zip(periods, periods[1:]))
