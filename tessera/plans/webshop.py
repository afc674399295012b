"""Entering the orders of a web shop into the retail tables.

An order arrives as one row per line, all text. It enters as a whole or not at all:
every line must name a known customer and product, hold valid numbers and dates that fit
their columns, and agree with the order's other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import email_key
from tessera.operators.schema import assign_ids, conform
from tessera.plans.quality import append_audit_row
from tessera.session import kept_dir, run_dir
from tessera.sources.catalog import declared_table, insert
from tessera.sources.tables import overwrite, read_table, save_version

STATUS_LENGTH = 20
ORDERS = [("order_id", "BIGINT"), ("web_order_id", "BIGINT"), ("customer_id", "BIGINT"), ("order_date", "DATE"),
          ("status", f"VARCHAR({STATUS_LENGTH}) DEFAULT 'PLACED'")]
ITEMS = [("order_item_id", "BIGINT"), ("order_id", "BIGINT"), ("line_id", "BIGINT"), ("product_id", "BIGINT"),
         ("quantity", "BIGINT"), ("unit_price", "DECIMAL(10,2)"), ("line_total", "DECIMAL(10,2)")]


def parsed(text: str, pattern: str, kind: str) -> Column:
    """The value of a text column without outer white space, NULL unless it matches and fits."""
    plain = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(plain.rlike(rf"^(?:{pattern})\z"), plain.try_cast(kind))


def checked_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``lines`` with typed columns and ``problem``, the first reason to refuse the line's order."""
    known = customers.select(email_key(F.col("email")).alias("key"), F.col("customer_id").alias("id")).where(
        "key IS NOT NULL").groupBy("key").agg(F.min("id").alias("customer_id"))
    sold = products.select(F.col("product_id").alias("known_product")).distinct()
    typed = lines.select(
        "line_id", "web_order_id", email_key(F.col("customer_email")).alias("key"), "status", "product_id",
        parsed("order_date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date").alias("order_date"),
        parsed("quantity", "[+-]?[0-9]+", "bigint").alias("quantity"),
        parsed("unit_price", r"[+-]?[0-9]+(\.[0-9]{1,2})?", "decimal(10,2)").alias("unit_price"))
    found = typed.join(known, "key", "left").join(sold, F.col("product_id") == F.col("known_product"), "left").withColumn(
        "line_total", (F.col("quantity") * F.col("unit_price")).try_cast("decimal(10,2)"))
    reasons = [("UNKNOWN_CUSTOMER", F.col("customer_id").isNull()), ("UNKNOWN_PRODUCT", F.col("known_product").isNull()),
               ("BAD_DATE", F.col("order_date").isNull()), ("BAD_QUANTITY", F.col("quantity").isNull()),
               ("BAD_PRICE", F.col("unit_price").isNull()), ("BAD_TOTAL", F.col("line_total").isNull()),
               ("LONG_STATUS", F.char_length("status") > STATUS_LENGTH)]
    return found.withColumn("problem", F.coalesce(*[F.when(c, r) for r, c in reasons])).drop("key", "known_product")


def judged_orders(lines: DataFrame) -> DataFrame:
    """One row per web order of checked ``lines``: its common values and ``reason`` if it is refused."""
    head = F.struct("customer_id", "order_date", "status")
    return lines.groupBy("web_order_id").agg(
        F.min(head).alias("head"), (F.min(head) != F.max(head)).alias("differ"), F.min("problem").alias("problem")).select(
        "web_order_id", "head.*", F.coalesce("problem", F.when(F.col("differ"), "LINES_DISAGREE")).alias("reason"))


def enter_orders(lines: DataFrame, customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                 folder: str) -> DataFrame:
    """Enter web orders into the catalog tables of ``folder``; return the entered lines.

    Orders that an earlier run entered are not entered again. Refused lines are saved
    with their order's reason, and the audit log gets a row.
    """
    spark = lines.sparkSession
    work, kept = run_dir(spark, "web_order_intake"), kept_dir(spark, folder)
    lines = overwrite(checked_lines(lines, customers, products), f"{work}/lines")
    judged = overwrite(judged_orders(lines), f"{work}/orders")
    last_order = orders.agg(F.max("order_id")).first()[0] or 0
    last_item = items.agg(F.max("order_item_id")).first()[0] or 0
    entered = overwrite(assign_ids(judged.where("reason IS NULL").drop("reason"), last_order, "order_id", "web_order_id"),
                        f"{work}/entered")
    new_lines = overwrite(assign_ids(
        lines.drop("customer_id", "order_date", "status", "problem").join(entered.select("web_order_id", "order_id"), "web_order_id"),
        last_item, "order_item_id", "line_id"), f"{work}/entered_lines")
    saved_orders = declared_table(spark, folder, "web_orders", ORDERS)
    saved_items = declared_table(spark, folder, "web_order_items", ITEMS)
    # Items come first: an order is known as entered only when all of it is there.
    new_items = new_lines.join(spark.table(saved_items).select("line_id"), "line_id", "left_anti")
    insert(conform(new_items, ITEMS, not_null={name for name, _ in ITEMS}), saved_items)
    fresh = overwrite(entered.join(spark.table(saved_orders).select("web_order_id"), "web_order_id", "left_anti"), f"{work}/fresh")
    insert(fresh.where("status IS NOT NULL"), saved_orders)
    insert(fresh.where("status IS NULL").drop("status"), saved_orders)      # takes the default
    refused = lines.join(judged.where("reason IS NOT NULL").select("web_order_id", "reason"), "web_order_id")
    save_version(refused, f"{kept}/web_orders_refused")
    read, passed = lines.count(), new_lines.count()
    append_audit_row(spark, f"{kept}/pipeline_audit_log", "web_order_lines", read, passed, read - passed)
    return spark.table(saved_orders).join(spark.table(saved_items), "order_id").select(
        "order_id", "web_order_id", "customer_id", "order_date", F.col("status").cast("string").alias("status"),
        "order_item_id", "line_id", "product_id", "quantity", "unit_price", "line_total")


WEB_ORDER_INTAKE_SQL = r"""
WITH k AS (SELECT lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS key, min(customer_id) AS customer_id
           FROM customers GROUP BY 1),
w AS (SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS d, regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q,
             regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS p FROM web_order_lines),
t AS (SELECT line_id, web_order_id, k.customer_id, w.status, w.product_id, pr.product_id AS known,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS quantity,
        CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(p AS DECIMAL(10,2)) END AS unit_price
      FROM w LEFT JOIN k ON k.key != '' AND k.key = lower(trim(customer_email, ' ' || chr(9) || chr(10) || chr(13)))
      LEFT JOIN products pr ON pr.product_id = w.product_id),
l AS (SELECT *, TRY_CAST(quantity::DECIMAL(19,0) * unit_price AS DECIMAL(10,2)) AS line_total FROM t),
g AS (SELECT web_order_id FROM l GROUP BY 1
      HAVING count(*) = count(CASE WHEN customer_id IS NOT NULL AND known IS NOT NULL AND order_date IS NOT NULL
                                    AND line_total IS NOT NULL AND coalesce(length(status), 0) <= 20 THEN 1 END)
         AND count(DISTINCT customer_id) = 1 AND count(DISTINCT order_date) = 1
         AND count(DISTINCT coalesce('x' || status, '')) = 1),
o AS (SELECT web_order_id, (SELECT max(order_id) FROM shop_orders) + row_number() OVER (ORDER BY web_order_id) AS order_id FROM g)
SELECT order_id, web_order_id, customer_id, order_date, coalesce(status, 'PLACED') AS status,
       (SELECT max(order_item_id) FROM order_items) + row_number() OVER (ORDER BY line_id) AS order_item_id,
       line_id, product_id, quantity, unit_price, line_total
FROM l JOIN o USING (web_order_id)
"""


def web_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all web orders that could be entered."""
    return enter_orders(*[read_table(spark, folder, t) for t in
                          ("web_order_lines", "customers", "products", "shop_orders", "order_items")], folder)
