"""Retail join and aggregate jobs over customers, shop_orders, order_items, products.

Design notes for large data:

* order_items is by far the largest table. Every job that needs per-order or
  per-product figures aggregates order_items first (map-side partial
  aggregation), so joins and later shuffles carry one row per order or product
  instead of one per item. This also defuses skew: customer 1 places ~3% of all
  orders and product 1 sits in ~10% of item rows, but after pre-aggregation a
  hot key is a single row.
* Joins are plain equi-joins; Catalyst picks broadcast joins for small sides
  from file-size statistics (a size check) and sort-merge joins otherwise, and
  adaptive execution splits skewed partitions.
* Distinct counts are rewritten as counts over already-grouped keys where the
  grouping makes each key unique, which avoids Spark's Expand-based distinct
  aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.money import TOTAL_TYPE, exact_sum, line_amount, line_total
from tessera.functions.text import full_name
from tessera.operators.parts import in_parts
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_items")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customers")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def order_amounts(items: DataFrame) -> DataFrame:
    """One row per order_id: exact item amount, units and item rows."""
    return items.groupBy("order_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount"),
        F.sum(line_total(F.col("quantity"), F.col("unit_price"))).alias("line_total_sum"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("items"),
    )


# --- revenue_by_nation ------------------------------------------------------

def revenue_by_nation_from(customer: DataFrame, orders: DataFrame, nation: DataFrame) -> DataFrame:
    """Distinct orders and order value per nation of the ordering customer.

    Orders are first reduced to one row per customer (order count and price
    sum), so the joins carry customers rather than orders. Order keys are
    unique, so per-customer counts add up to distinct order counts. Repeated
    nation rows are folded into a multiplicity: the sum over joined rows
    counts each repeat, while the distinct order count does not.
    """
    per_customer = orders.groupBy("o_custkey").agg(
        F.count("o_orderkey").alias("n_orders"),
        F.sum("o_totalprice").alias("price_sum"),
    )
    nations = nation.groupBy("n_nationkey", "n_name").agg(F.count(F.lit(1)).alias("copies"))
    joined = (
        per_customer.join(customer.select("c_custkey", "c_nationkey"),
                          per_customer.o_custkey == customer.c_custkey)
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
    )
    return (
        joined.groupBy(F.col("n_name").alias("nation"))
        .agg(
            F.sum("n_orders").cast("bigint").alias("num_orders"),
            F.sum(F.col("price_sum") * F.col("copies")).alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("nation"))
    )


def revenue_by_nation(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_nation_from(
        read_table(spark, folder, "customer"),
        read_table(spark, folder, "orders"),
        read_table(spark, folder, "nation"),
    )


# --- order_item_line_totals -------------------------------------------------

ORDER_ITEM_LINE_TOTALS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(10,2)) AS line_total
FROM order_items
"""


def with_line_total(items: DataFrame) -> DataFrame:
    """Add (or recompute) the declared computed column ``line_total``."""
    return items.withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price")))


def order_item_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    items = _items(spark, folder).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price")
    return with_line_total(items)


# --- order_lines ------------------------------------------------------------

def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order item with its order, customer name and product."""
    items = _items(spark, folder)
    orders = _orders(spark, folder)
    customers = _customers(spark, folder)
    products = _products(spark, folder)
    buyers = orders.join(customers, "customer_id").select(
        "order_id", "order_date", "status",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"))
    return (
        items.join(buyers, "order_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            "order_id", "customer_name", "order_date", "status", "product_name",
            "quantity", items.unit_price,
            line_total(F.col("quantity"), items.unit_price).alias("line_total"),
        )
        .orderBy("order_id")
    )


# --- order_totals -----------------------------------------------------------

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of line totals per order that has items and a known customer."""
    per_order = order_amounts(_items(spark, folder))
    orders = _orders(spark, folder)
    customers = _customers(spark, folder)
    return (
        orders.join(customers, "customer_id")
        .join(per_order, "order_id")
        .select(
            "order_id",
            full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
            "order_date",
            F.col("line_total_sum").cast(TOTAL_TYPE).alias("order_total"),
        )
        .orderBy("order_id")
    )


# --- monthly_category_revenue -----------------------------------------------

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       upper(trim(p.category)) AS category,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       count(DISTINCT i.order_id) AS orders
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY 1, 2
"""


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and distinct orders per order month and product category."""
    items = _items(spark, folder)
    products = _products(spark, folder).select(
        "product_id", F.upper(F.trim("category")).alias("category"))
    # Item rows -> (order, category): each (order, category) row is then
    # unique, so counting rows counts distinct orders. Products are joined to
    # the raw items (one shuffle of the items, or none when products are
    # broadcast) rather than after an (order, product) grouping, which would
    # barely shrink the items and cost a second shuffle.
    per_order_category = (
        items.join(products, "product_id")
        .groupBy("order_id", "category")
        .agg(F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount"),
             F.sum("quantity").alias("units"))
    )
    months = _orders(spark, folder).select(
        "order_id", F.trunc("order_date", "month").alias("month"))
    return (
        per_order_category.join(months, "order_id")
        .groupBy("month", "category")
        .agg(
            exact_sum(F.col("amount")).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


# --- top_products_by_revenue ------------------------------------------------

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT product_id,
         sum(quantity * unit_price) AS revenue,
         sum(quantity) AS units
  FROM order_items GROUP BY product_id
), top AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank FROM r
)
SELECT CAST(t.rank AS INTEGER) AS rank, t.product_id, p.product_name,
       CAST(t.revenue AS DECIMAL(20,2)) AS revenue, CAST(t.units AS BIGINT) AS units
FROM top t LEFT JOIN products p ON t.product_id = p.product_id
WHERE t.rank <= 10
"""


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest item revenue, ranked 1..k."""
    revenue = _items(spark, folder).groupBy("product_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue"),
        F.sum("quantity").alias("units"))
    top = revenue.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    names = _products(spark, folder).select("product_id", "product_name")
    ranked = top.join(names, "product_id", "left")
    # The window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_id")))
    return ranked.select(
        rank.cast("int").alias("rank"), "product_id", "product_name",
        F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
    )


# --- customer_order_summary -------------------------------------------------

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT o.customer_id,
       count(DISTINCT o.order_id) AS order_count,
       count(i.order_item_id) AS item_count,
       CAST(coalesce(sum(i.quantity * i.unit_price), 0) AS DECIMAL(20,2)) AS total_spend,
       min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN order_items i ON o.order_id = i.order_id
GROUP BY o.customer_id
"""


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, items, spend and first/last order date per ordering customer."""
    per_order = order_amounts(_items(spark, folder))
    orders = _orders(spark, folder).join(
        _customers(spark, folder).select("customer_id"), "customer_id")
    return (
        orders.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("item_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("total_spend"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


# --- orders_without_items ---------------------------------------------------

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, customer_id, order_date, status
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    items = _items(spark, folder).select("order_id")
    return _orders(spark, folder).join(items, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "status")


# --- price_mismatch_items ---------------------------------------------------

PRICE_MISMATCH_ITEMS_SQL = """
SELECT i.order_item_id, i.product_id, i.unit_price AS sold_price,
       p.unit_price AS list_price,
       CAST(i.unit_price - p.unit_price AS DECIMAL(11,2)) AS difference
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.unit_price IS NOT NULL AND i.unit_price <> p.unit_price
"""


def price_mismatch_items(spark: SparkSession, folder: str) -> DataFrame:
    items = _items(spark, folder).select("order_item_id", "product_id", "unit_price")
    listed = _products(spark, folder).select(
        "product_id", F.col("unit_price").alias("list_price")).where(
        F.col("list_price").isNotNull())
    return (
        items.join(listed, "product_id")
        .where(F.col("unit_price") != F.col("list_price"))
        .select(
            "order_item_id", "product_id",
            F.col("unit_price").alias("sold_price"), "list_price",
            (F.col("unit_price") - F.col("list_price")).cast("decimal(11,2)").alias("difference"),
        )
    )


# --- order_status_monthly ---------------------------------------------------

ORDER_STATUS_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       coalesce(upper(trim(status)), 'UNKNOWN') AS status,
       count(*) AS orders,
       count(DISTINCT customer_id) AS customers
FROM shop_orders GROUP BY 1, 2
"""


def order_status_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and distinct ordering customers per month and normalised status."""
    from tessera.functions.text import normalised_status

    orders = _orders(spark, folder).select(
        F.trunc("order_date", "month").alias("month"),
        normalised_status(F.col("status")).alias("status"),
        "customer_id")
    # Group by (month, status, customer) first: a heavy customer becomes one
    # row per group, and the second step counts customers without a distinct.
    per_customer = orders.groupBy("month", "status", "customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("month", "status").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"))


# --- revenue_rollup ---------------------------------------------------------

REVENUE_ROLLUP_SQL = """
WITH j AS (
  SELECT year(o.order_date) AS y, month(o.order_date) AS m, day(o.order_date) AS d,
         i.quantity * i.unit_price AS amount
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
)
SELECT CASE grouping(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(d AS INTEGER) AS day,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS items
FROM j GROUP BY ROLLUP (y, m, d)
"""


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by day with month, year and grand-total subtotals (ROLLUP)."""
    per_order = order_amounts(_items(spark, folder))
    dated = per_order.join(_orders(spark, folder).select("order_id", "order_date"), "order_id")
    # Fold orders to days before the rollup so Expand multiplies days, not items.
    per_day = dated.groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.dayofmonth("order_date").alias("day"),
    ).agg(F.sum("amount").alias("amount"), F.sum("items").alias("items"))
    level = (
        F.when(F.grouping_id() == 0, "day")
        .when(F.grouping_id() == 1, "month")
        .when(F.grouping_id() == 3, "year")
        .otherwise("all")
    )
    return per_day.rollup("year", "month", "day").agg(
        level.alias("level"),
        exact_sum(F.col("amount")).alias("revenue"),
        F.sum("items").cast("bigint").alias("items"),
    ).select("level", F.col("year").cast("int"), F.col("month").cast("int"),
             F.col("day").cast("int"), "revenue", "items")


# --- customer_cohort_retention ----------------------------------------------

CUSTOMER_COHORT_RETENTION_SQL = """
WITH c AS (
  SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort
  FROM customers WHERE signup_date IS NOT NULL
), sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
act AS (
  SELECT c.cohort,
         CAST(date_diff('month', c.cohort, CAST(date_trunc('month', o.order_date) AS DATE)) AS INTEGER) AS months_since,
         count(DISTINCT c.customer_id) AS active_customers
  FROM c JOIN shop_orders o ON o.customer_id = c.customer_id
  WHERE o.order_date >= c.cohort
  GROUP BY 1, 2
)
SELECT a.cohort, a.months_since, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size AS retention
FROM act a JOIN sizes s ON a.cohort = s.cohort
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per signup-month cohort and months since signup month."""
    customers = _customers(spark, folder).where(F.col("signup_date").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort"))
    # One row per (customer, order month) before joining: heavy buyers shrink
    # to one row per month they ordered in.
    active_months = _orders(spark, folder).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n"))
    # Cohorts start on the first of a month, so "order date on or after the
    # cohort date" is "order month on or after the cohort month".
    joined = (
        active_months.join(customers, "customer_id")
        .where(F.col("order_month") >= F.col("cohort"))
    )
    active = joined.groupBy(
        "cohort",
        F.months_between("order_month", "cohort").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = customers.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


# --- table_scan and table_preview ------------------------------------------

TABLE_SCAN_SQL = "SELECT * FROM customers"


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the customers table."""
    return _customers(spark, folder)



def table_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of customers, as a quick look at the table."""
    return _customers(spark, folder).select(
        "customer_id", "first_name", "last_name", "email", "signup_date").limit(n)


# --- basket_pairs -----------------------------------------------------------

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, orders,
       orders / (SELECT count(DISTINCT order_id) FROM order_items) AS support
FROM p ORDER BY orders DESC, product_a, product_b LIMIT 100
"""


def _pairs(baskets: DataFrame, rows: int) -> DataFrame:
    baskets = in_parts(baskets, rows, "order_id")
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    return a.join(b, "order_id").where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def _pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def top_basket_pairs(items: DataFrame, k: int = 100, seed_products: int = 16) -> DataFrame:
    """The ``k`` product pairs bought together in the most orders, exactly.

    Counting every pair of every basket is quadratic in basket size. A pair
    held by ``c`` orders needs both products in at least ``c`` orders, so:

    1. count the pairs among the ``seed_products`` most frequent products, and
       among four times as many as long as they form fewer than ``k`` pairs; the
       k-th best of those counts, ``t``, is a lower bound on the k-th best
       count overall;
    2. count pairs only among products found in at least ``t`` orders. Every
       pair of the true top k (ties included) is among them.

    Baskets are only expanded into pairs of frequent products, and the
    scalars that reach the driver are ``t`` and the order count.
    """
    rows = items.count()
    baskets = overwrite(in_parts(items.select("order_id", "product_id"), rows, "order_id", "product_id").distinct(),
                        f"{run_dir(items.sparkSession, 'basket_pairs')}/baskets")     # read by every count
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    products, size = support.count(), max(seed_products, 2)
    while True:
        seed = support.orderBy(F.desc("n"), F.asc("product_id")).limit(size).select("product_id")
        best = _pair_counts(_pairs(baskets.join(seed, "product_id", "left_semi"), rows)).orderBy(F.desc("orders")).limit(k)
        kth = best.agg(F.count(F.lit(1)).alias("n"), F.min("orders").alias("t")).first()
        if kth["n"] >= k or size >= products:
            break
        size *= 4
    # With fewer than k pairs in all baskets together, every pair counts.
    floor = kth["t"] if kth["n"] >= k else 1
    frequent = support.where(F.col("n") >= floor).select("product_id")
    if rows // floor <= 1_000_000:      # no more products can be that frequent; a shuffle would sort the rows of product 1 in one task
        frequent = F.broadcast(frequent)
    pairs = _pair_counts(in_parts(_pairs(baskets.join(frequent, "product_id", "left_semi"), rows), rows, "product_a", "product_b"))
    total_orders = in_parts(baskets.select("order_id"), rows, "order_id").distinct().count()
    return pairs.orderBy(F.desc("orders"), F.asc("product_a"), F.asc("product_b")).limit(k).select(
        "product_a", "product_b", "orders",
        (F.col("orders") / F.lit(float(total_orders) if total_orders else None)).alias("support"))


def basket_pairs(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return top_basket_pairs(_items(spark, folder), k)


# --- column_defaults_on_insert ----------------------------------------------

# The declared orders table: columns in table order and the defaults of the
# columns an insert may omit.
ORDERS_DECLARED = [("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
                   ("status", "string"), ("created_at", "timestamp_ntz"),
                   ("updated_at", "timestamp_ntz")]


def order_defaults(now=None) -> dict:
    from tessera.functions.times import ntz_literal

    stamp = ntz_literal(now) if now is not None else F.localtimestamp()
    return {"status": F.lit("PLACED"), "created_at": stamp, "updated_at": stamp}


def insert_orders(rows: DataFrame, now=None) -> DataFrame:
    """Conform an insert into the declared orders table: omitted columns get
    their default (status PLACED, both timestamps now) or NULL; supplied columns,
    explicit NULLs included, are kept."""
    from tessera.operators.schema import apply_defaults

    return apply_defaults(rows, ORDERS_DECLARED, order_defaults(now))


def column_defaults_on_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the shop orders in two statements.

    Orders of the latest day are new and come without a status; earlier ones
    bring theirs, NULL included. The timestamps are left to their defaults.
    """
    rows = _orders(spark, folder).select("order_id", "customer_id", "order_date", "status")
    latest = F.lit(rows.agg(F.max("order_date")).first()[0]).cast("date")
    new = insert_orders(rows.where(F.col("order_date") == latest).drop("status"))
    return insert_orders(rows.where(~F.col("order_date").eqNullSafe(latest))).unionByName(new)
