import re
from decimal import Decimal

import pytest

from tessera.operators import parts
from tessera.plans import retail
from tests.compare import same_rows

QUERIES = [
    (retail.order_item_line_totals, retail.ORDER_ITEM_LINE_TOTALS_SQL),
    (retail.monthly_category_revenue, retail.MONTHLY_CATEGORY_REVENUE_SQL),
    (retail.top_products_by_revenue, retail.TOP_PRODUCTS_BY_REVENUE_SQL),
    (retail.customer_order_summary, retail.CUSTOMER_ORDER_SUMMARY_SQL),
    (retail.orders_without_items, retail.ORDERS_WITHOUT_ITEMS_SQL),
    (retail.price_mismatch_items, retail.PRICE_MISMATCH_ITEMS_SQL),
    (retail.order_status_monthly, retail.ORDER_STATUS_MONTHLY_SQL),
    (retail.revenue_rollup, retail.REVENUE_ROLLUP_SQL),
    (retail.customer_cohort_retention, retail.CUSTOMER_COHORT_RETENTION_SQL),
    (retail.basket_pairs, retail.BASKET_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    same_rows(query(spark, folder), folder, sql)


def test_revenue_by_nation_sorted(spark, sf):
    rows = retail.revenue_by_nation(spark, sf).collect()
    revenues = [r.total_revenue for r in rows]
    assert revenues == sorted(revenues, reverse=True)


def test_table_preview(spark, sf):
    rows = retail.table_preview(spark, sf).collect()
    assert len(rows) == 5
    assert len({r.customer_id for r in rows}) == 5


def test_basket_pairs_pruning_is_exact_on_small_seeds(spark, sf):
    from tests.compare import duckdb_rows
    items = spark.read.parquet(f"{sf}/order_items.parquet")
    got = [tuple(r) for r in retail.top_basket_pairs(items, k=30, seed_products=2).collect()]
    want = duckdb_rows(sf, retail.BASKET_PAIRS_SQL.replace("LIMIT 100", "LIMIT 30"))
    assert sorted((a, b, n) for a, b, n, _ in got) == sorted((a, b, n) for a, b, n, _ in want)


def test_ties_break_by_smaller_ids(spark):
    # Made-up items: pairs (1, 2), (1, 3) and (3, 5) all tie on one order each.
    items = spark.createDataFrame([
        (1, 10, 5, 1, Decimal("10.00")), (2, 10, 3, 2, Decimal("5.00")),
        (3, 11, 1, 1, Decimal("1.00")), (4, 11, 2, 1, Decimal("1.00")),
        (5, 12, 1, 1, Decimal("1.00")), (6, 12, 3, 1, Decimal("0.00")),
    ], "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price decimal(10,2)")
    pairs = [tuple(r)[:3] for r in retail.top_basket_pairs(items, k=2).collect()]
    assert pairs == [(1, 2, 1), (1, 3, 1)]


def test_baskets_and_pairs_are_counted_in_parts_that_follow_the_table(spark, monkeypatch):
    # Made-up baskets of three neighbouring products.
    monkeypatch.setattr(parts, "ROWS_PER_PART", 50)
    items = spark.range(600).selectExpr("id AS order_item_id", "id div 3 AS order_id", "id % 3 + (id div 3) % 7 AS product_id")
    found = retail.top_basket_pairs(items, k=5)
    assert [tuple(r)[:3] for r in found.collect()] == [(1, 2, 58), (2, 3, 58), (3, 4, 58), (4, 5, 57), (5, 6, 56)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(product_a#\d+L, product_b#\d+L, 13\), REPARTITION_BY_NUM", plan)


@pytest.fixture()
def small_shop(spark, scratch):
    # Made-up tables: order 10 has two lines, order 11 an unknown customer, order 12 no line.
    tables = {
        "customers": ([(1, " Ada", "Byron", "a@x", None), (2, "Bo", None, None, None)],
                      "customer_id long, first_name string, last_name string, email string, signup_date date"),
        "products": ([(5, "Pen", "Office", Decimal("2.00"))],
                     "product_id long, product_name string, category string, unit_price decimal(10,2)"),
        "shop_orders": ([(10, 1, None, "PLACED"), (11, 9, None, None), (12, 2, None, None)],
                        "order_id long, customer_id long, order_date date, status string"),
        "order_items": ([(1, 10, 5, 3, Decimal("2.00")), (2, 10, 5, 1, Decimal("1.50")), (3, 11, 5, 1, Decimal("9.00"))],
                        "order_item_id long, order_id long, product_id long, quantity long, unit_price decimal(10,2)"),
        "customer": ([(1, 7), (2, 7), (3, 8)], "c_custkey long, c_nationkey long"),
        "orders": ([(1, 1, 10.5), (2, 2, 1.5), (3, 3, 20.0)], "o_orderkey long, o_custkey long, o_totalprice double"),
        "nation": ([(7, "NORWAY"), (8, "PERU"), (9, "CHAD")], "n_nationkey long, n_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_orders_of_a_small_shop(spark, small_shop):
    lines = retail.order_lines(spark, small_shop).collect()
    assert sorted((r.order_id, r.quantity, r.line_total) for r in lines) == [
        (10, 1, Decimal("1.50")), (10, 3, Decimal("6.00"))]
    totals = retail.order_totals(spark, small_shop).collect()
    assert [(r.order_id, [v for v in r if isinstance(v, Decimal)]) for r in totals] == [(10, [Decimal("7.50")])]
    nations = [tuple(r) for r in retail.revenue_by_nation(spark, small_shop).collect()]
    assert [(r[0], r[-2], float(r[-1])) for r in nations] == [("PERU", 1, 20.0), ("NORWAY", 2, 12.0)]
