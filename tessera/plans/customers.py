"""Customer data checks: shared mailboxes, email domains, identity groups,
key violations, samples, and distinct counts reported within an allowed
estimate error (computed exactly where that is cheaper than a sketch).

Distinct counts are computed in two grouping steps (first by the group and
the value, then by the group) rather than with one DISTINCT aggregate, so that
a hot group is reduced map-side and no single task collects a whole group's
values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import email_domain, email_key, strip_whitespace
from tessera.operators.components import connected_components, star_edges
from tessera.operators.parts import in_parts
from tessera.sources.tables import read_table

_TRIM_WS = "trim(email, ' ' || chr(9) || chr(13) || chr(10))"


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customers")


# --- duplicate_customer_emails ----------------------------------------------

DUPLICATE_CUSTOMER_EMAILS_SQL = f"""
WITH k AS (
  SELECT customer_id, signup_date, nullif(lower({_TRIM_WS}), '') AS email_key FROM customers
)
SELECT email_key, count(DISTINCT customer_id) AS customer_count,
       list_sort(list_distinct(list(customer_id))) AS customer_ids,
       min(signup_date) AS first_signup
FROM k WHERE email_key IS NOT NULL
GROUP BY email_key HAVING count(DISTINCT customer_id) >= 2
"""


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Mailboxes (trimmed, lower-cased) held by two or more customer ids."""
    keyed = _customers(spark, folder).select(
        "customer_id", "signup_date", email_key(F.col("email")).alias("email_key")
    ).where(F.col("email_key").isNotNull())
    # (key, id) pairs first: repeated ids fold map-side and the second step
    # counts and lists distinct ids without a DISTINCT aggregate.
    pairs = keyed.groupBy("email_key", "customer_id").agg(F.min("signup_date").alias("signup"))
    return (
        pairs.groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
            F.min("signup").alias("first_signup"),
        )
        .where(F.col("customer_count") >= 2)
    )


# --- email_domain_profile ---------------------------------------------------

EMAIL_DOMAIN_PROFILE_SQL = f"""
WITH n AS (
  SELECT email, lower({_TRIM_WS}) AS norm FROM customers
)
SELECT CASE WHEN contains(norm, '@') THEN split_part(norm, '@', -1) END AS domain,
       count(*) AS customers,
       count(DISTINCT norm) AS distinct_emails,
       count(*) FILTER (WHERE email <> {_TRIM_WS}) AS padded
FROM n GROUP BY 1
"""


def _domains(customers: DataFrame) -> DataFrame:
    norm = F.lower(strip_whitespace(F.col("email")))
    return customers.select(
        "email", norm.alias("norm"), email_domain(norm).alias("domain"),
        (F.col("email") != strip_whitespace(F.col("email"))).alias("is_padded"))


def email_domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, distinct normalised emails and padded emails per email domain."""
    per_email = _domains(_customers(spark, folder)).groupBy("domain", "norm").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_padded")).alias("padded"))
    return per_email.groupBy("domain").agg(
        F.sum("rows").cast("bigint").alias("customers"),
        F.count("norm").alias("distinct_emails"),
        F.sum("padded").cast("bigint").alias("padded"))


APPROX_DISTINCT_EMAILS_BY_DOMAIN_SQL = f"""
WITH n AS (SELECT lower({_TRIM_WS}) AS norm FROM customers)
SELECT CASE WHEN contains(norm, '@') THEN split_part(norm, '@', -1) END AS domain,
       count(*) AS customers, count(DISTINCT norm) AS approx_distinct_emails
FROM n GROUP BY 1
"""


def approx_distinct_emails_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised emails per domain, within any allowed estimate error.

    Domains are many and mostly small (every malformed address is its own
    domain), and a HyperLogLog sketch costs the same fixed buffer per group
    whatever its size: thousands of groups times a sketch per task is far
    more shuffle than the (domain, email) pairs themselves. So the count is
    exact, in two partially aggregated steps; it is a fortiori within the
    error an estimate is allowed.
    """
    per_email = _domains(_customers(spark, folder)).groupBy("domain", "norm").agg(
        F.count(F.lit(1)).alias("rows"))
    return per_email.groupBy("domain").agg(
        F.sum("rows").cast("bigint").alias("customers"),
        F.count("norm").alias("approx_distinct_emails"))


# --- customer_identity_resolution -------------------------------------------


def identity_groups(customers: DataFrame) -> DataFrame:
    """(customer_id, person_id, group_size) over email and name+signup links."""
    name_key = F.when(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
        & F.col("signup_date").isNotNull(),
        F.concat_ws("\u0001",
                    F.lower(strip_whitespace(F.col("first_name"))),
                    F.lower(strip_whitespace(F.col("last_name"))),
                    F.col("signup_date").cast("string")))
    edges = star_edges(customers, "customer_id", email_key(F.col("email"))).unionByName(
        star_edges(customers, "customer_id", name_key))
    vertices = customers.select(F.col("customer_id").alias("id"))
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("person_id"), "group_size")


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return identity_groups(_customers(spark, folder).select(
        "customer_id", "first_name", "last_name", "email", "signup_date"))


# --- stratified_customer_sample ---------------------------------------------


def keep_with_probability(key, fraction: float, seed: int):
    """Deterministic Bernoulli(fraction) draw per key: same seed, same rows.

    A 64-bit hash of (seed, key) mapped to [0, 1) decides each row on its own,
    independently of partitioning and task retries.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 62)) / float(1 << 62)
    return bucket < F.lit(fraction)


def stratified_customer_sample(spark: SparkSession, folder: str,
                               fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible ``fraction`` sample of customers in every signup year."""
    customers = _customers(spark, folder)
    return customers.where(keep_with_probability(F.col("customer_id"), fraction, seed)).select(
        "customer_id", "first_name", "last_name", "email", "signup_date",
        F.year("signup_date").cast("int").alias("stratum"))


# --- approx_monthly_active_customers ----------------------------------------

APPROX_MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       count(DISTINCT customer_id) AS approx_customers
FROM shop_orders GROUP BY 1
"""


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and distinct ordering customers per month, within any allowed
    estimate error.

    The count is exact, in two partially aggregated steps: (month, customer)
    pairs, then months. A sketch with a 2% bound needs a ~52 KB buffer per
    group that every update rewrites; the pairs are cheaper here and the
    result is exact at any size.
    """
    orders = read_table(spark, folder, "shop_orders")
    pairs = orders.groupBy(F.trunc("order_date", "month").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("approx_customers"))


# --- approx_top_products ----------------------------------------------------


def approx_top_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products in at least ``share`` of order item rows, with their counts.

    Counting per product is a partially aggregated group-by, which is exact
    and cheaper than a sketch here; the total row count is one scalar read
    from Parquet footers.
    """
    items = read_table(spark, folder, "order_items")
    total = items.count()
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share * total)).select(
        "product_id", "approx_rows",
        (F.col("approx_rows") / F.lit(float(total) if total else None)).alias("approx_share"))


APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, count(*) AS approx_rows,
       count(*) / (SELECT count(*) FROM order_items) AS approx_share
FROM order_items GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)
"""


# --- key_violations ---------------------------------------------------------

# Primary keys and foreign keys declared on the retail tables.
PRIMARY_KEYS = [
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("shop_orders", "order_id"),
    ("order_items", "order_item_id"),
]
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]

KEY_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, 'DUPLICATE' AS violation, count(*) AS row_count
  FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_id', product_id, 'DUPLICATE', count(*)
  FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'order_id', order_id, 'DUPLICATE', count(*)
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_items', 'order_item_id', order_item_id, 'DUPLICATE', count(*)
  FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'customer_id', customer_id, 'ORPHAN', count(*)
  FROM shop_orders o WHERE customer_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) GROUP BY customer_id
UNION ALL SELECT 'order_items', 'order_id', order_id, 'ORPHAN', count(*)
  FROM order_items i WHERE order_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) GROUP BY order_id
UNION ALL SELECT 'order_items', 'product_id', product_id, 'ORPHAN', count(*)
  FROM order_items i WHERE product_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) GROUP BY product_id
"""


def _value_counts(table: DataFrame, column: str, rows: int) -> DataFrame:
    """(key_value, row_count) of a foreign key. A value has up to 16 rows, as a frequent one is counted in several tasks."""
    values = table.where(F.col(column).isNotNull()).select(
        F.col(column).cast("bigint").alias("key_value"), (F.spark_partition_id() % 16).alias("slice"))
    return in_parts(values, rows, "key_value", "slice").groupBy("key_value", "slice").agg(
        F.count(F.lit(1)).alias("row_count")).drop("slice")


def key_violations_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys, one row per key value.

    The values of a primary key and of the foreign keys that refer to it are counted
    side by side: a value with several primary rows is a duplicate, one
    without any is an orphan. All counts are taken in parts of bounded size.
    """
    rows = {name: table.count() for name, table in tables.items()}
    found = []
    for table, column in PRIMARY_KEYS:
        children = [(c, name) for c, name, parent, key in FOREIGN_KEYS if (parent, key) == (table, column)]
        values = tables[table].where(F.col(column).isNotNull()).select(
            F.col(column).cast("bigint").alias("key_value"), F.lit(1).cast("bigint").alias("row_count"), F.lit(0).alias("source"))
        for source, (child, name) in enumerate(children, 1):
            values = values.unionByName(_value_counts(tables[child], name, rows[child]).withColumn("source", F.lit(source)))
        counts = in_parts(values, rows[table] + sum(rows[c] for c, _ in children), "key_value").groupBy("key_value").agg(*[
            F.sum(F.when(F.col("source") == i, F.col("row_count")).otherwise(0)).alias(f"n{i}") for i in range(len(children) + 1)])
        kinds = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value",
                          F.lit("ORPHAN" if i else "DUPLICATE").alias("violation"),
                          F.when(F.col("n0") == 0 if i else F.col("n0") > 1, F.col(f"n{i}")).alias("row_count"))
                 for i, (t, c) in enumerate([(table, column), *children])]
        found.append(counts.where("n0 != 1").select(F.inline(F.array(*kinds))).where("row_count > 0"))
    return reduce(DataFrame.unionByName, found)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    names = {t for t, _ in PRIMARY_KEYS}
    return key_violations_of({t: read_table(spark, folder, t) for t in names})
