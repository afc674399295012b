"""Reports compared with plain loops over the same rows."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tessera.plans import customers, retail, usage


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _month(day) -> datetime.date:
    return datetime.date(day.year, day.month, 1)


def _distinct(rows: list[dict]) -> list[dict]:
    return [dict(r) for r in {tuple(r.items()) for r in rows}]


def _got(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _lines(folder: str):
    orders = {o["order_id"]: o for o in _rows(folder, "shop_orders")}
    for item in _rows(folder, "order_items"):
        if item["order_id"] in orders:
            yield item, orders[item["order_id"]], item["quantity"] * item["unit_price"]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root, odd) -> str:
    return odd if request.param == "odd" else f"{data_root}/{request.param}"


def test_monthly_category_revenue(spark, folder):
    categories = defaultdict(list)
    for p in _rows(folder, "products"):
        categories[p["product_id"]].append(p["category"] and p["category"].strip(" ").upper())
    want = defaultdict(lambda: [Decimal(0), 0, set()])
    for item, order, amount in _lines(folder):
        for category in categories[item["product_id"]]:
            group = want[_month(order["order_date"]), category]
            group[0] += amount
            group[1] += item["quantity"]
            group[2].add(order["order_id"])
    assert {r[:2]: r[2:] for r in _got(retail.monthly_category_revenue(spark, folder))} == {
        k: (revenue, units, len(orders)) for k, (revenue, units, orders) in want.items()}


def test_revenue_rollup(spark, folder):
    want = defaultdict(lambda: [Decimal(0), 0])
    for _, order, amount in _lines(folder):
        d = order["order_date"]
        for key in (("day", d.year, d.month, d.day), ("month", d.year, d.month, None), ("year", d.year, None, None),
                    ("all", None, None, None)):
            want[key][0] += amount
            want[key][1] += 1
    assert {r[:4]: list(r[4:]) for r in _got(retail.revenue_rollup(spark, folder))} == want


def test_customer_cohort_retention(spark, folder):
    signup = {c["customer_id"]: c["signup_date"] for c in _rows(folder, "customers") if c["signup_date"]}
    size, active = defaultdict(int), defaultdict(set)
    for day in signup.values():
        size[_month(day)] += 1
    for order in _rows(folder, "shop_orders"):
        if order["customer_id"] in signup:
            cohort, month = _month(signup[order["customer_id"]]), _month(order["order_date"])
            if month >= cohort:
                active[cohort, (month.year - cohort.year) * 12 + month.month - cohort.month].add(order["customer_id"])
    got = {r[:2]: r[2:] for r in _got(retail.customer_cohort_retention(spark, folder))}
    assert got == {k: (size[k[0]], len(ids), pytest.approx(len(ids) / size[k[0]])) for k, ids in active.items()}


def test_query_failure_rates(spark, folder):
    want = defaultdict(lambda: [0, 0, 0])
    for q in _distinct(_rows(folder, "query_history")):
        group = want[q["warehouse_name"], q["start_time"].date()]
        group[0] += 1
        group[1] += q["execution_status"] == "FAIL"
        group[2] += q["execution_status"] == "RUNNING"
    assert {r[:2]: r[2:] for r in _got(usage.query_failure_rates(spark, folder))} == {
        k: (n, failed, running, pytest.approx(failed / (n - running)) if n > running else None)
        for k, (n, failed, running) in want.items()}


def test_warehouse_monthly_credits(spark, folder):
    rows, want = _rows(folder, "credit_usage"), defaultdict(lambda: [None, 0, 0, 0])
    for u in rows:
        want[u["warehouse_name"], _month(u["used_at"])][3] += 1
    for u in _distinct(rows):
        group = want[u["warehouse_name"], _month(u["used_at"])]
        if u["credits"] is not None:
            group[0] = (group[0] or 0) + u["credits"]
        group[1] += 1
        group[2] += u["recorded_at"] - u["used_at"] > datetime.timedelta(hours=24)
        group[3] -= 1
    assert {r[:2]: list(r[2:]) for r in _got(usage.warehouse_monthly_credits(spark, folder))} == want


def test_slow_query_outliers(spark, folder):
    done = defaultdict(list)
    for q in _distinct(_rows(folder, "query_history")):
        if q["execution_status"] == "SUCCESS" and q["total_elapsed_time"] is not None and q["warehouse_name"] is not None:
            done[q["warehouse_name"]].append((q["total_elapsed_time"], q["query_id"]))
    want = {}
    for warehouse, found in done.items():
        median = sorted(found)[(len(found) + 1) // 2 - 1][0]
        want |= {i: (warehouse, t, median, pytest.approx(t / median) if median else None)
                 for t, i in found if t > 10 * median}
    assert {r[0]: r[1:] for r in _got(usage.slow_query_outliers(spark, folder))} == want and want


def test_monthly_active_customers(spark, folder):
    months = defaultdict(lambda: [0, set()])
    for order in _rows(folder, "shop_orders"):
        months[_month(order["order_date"])][0] += 1
        months[_month(order["order_date"])][1].add(order["customer_id"])
    assert {r[0]: r[1:] for r in _got(customers.approx_monthly_active_customers(spark, folder))} == {
        m: (n, len(ids)) for m, (n, ids) in months.items()}
