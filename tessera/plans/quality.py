"""Rule-driven mapping and validation, quarantine, audit, and table profiling.

Rules are collected on the driver (they are small configuration tables) and
compiled into one projection, so mapping and validation are a single
shuffle-free pass over the data. Counts for the audit log are taken with
``DataFrame.observe`` during the same pass that writes the rejects, so the
audit row and the saved rejects come from one read of the input.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import rules as R
from tessera.session import kept_dir
from tessera.sources.tables import overwrite, read_or_empty, read_table, save_version

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_timestamp", T.TimestampNTZType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("records_read", T.LongType()),
    T.StructField("records_passed", T.LongType()),
    T.StructField("records_rejected", T.LongType()),
    T.StructField("status", T.StringType()),
])

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "signup_date"]


# --- mapping ----------------------------------------------------------------


def map_table(spark: SparkSession, data: DataFrame, config: DataFrame, table: str,
              output_path: str | None = None) -> DataFrame:
    """Apply the active mapping rules of ``table``; overwrite ``output_path``."""
    mapped = R.apply_mappings(data, R.active_rules(config, table, "config_id"))
    if output_path:
        return overwrite(mapped, output_path)
    return mapped


def _mapping_job(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        mapped = map_table(spark, read_table(spark, folder, table), read_table(spark, folder, "config_master"), table)
        return save_version(mapped, f"{kept_dir(spark, folder)}/{table}_mapped")
    job.__name__ = f"{table}_config_mapping"
    job.__doc__ = f"Apply the active mapping rules of {table} and save {table}_mapped."
    return job


customer_config_mapping = _mapping_job("customers")
product_config_mapping = _mapping_job("products")
order_config_mapping = _mapping_job("shop_orders")


# --- validation -------------------------------------------------------------


def validate_table(data: DataFrame, rules_table: DataFrame, table: str) -> DataFrame:
    """``data`` plus ``validation_status`` from the active rules of ``table``."""
    return R.validate(data, R.active_rules(rules_table, table, "rule_id"))


def _validation_job(table: str, columns: list[str]):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        data = read_table(spark, folder, table).select(*columns)
        return validate_table(data, read_table(spark, folder, "validation_rules"), table)
    job.__name__ = f"{table}_validation"
    job.__doc__ = f"Tag every {table} row with its first failing rule's code, or PASS."
    return job


customer_validation = _validation_job("customers", CUSTOMER_COLUMNS)
product_validation = _validation_job(
    "products", ["product_id", "product_name", "category", "unit_price"])
order_validation = _validation_job(
    "shop_orders", ["order_id", "customer_id", "order_date", "status"])


def quarantine(validated: DataFrame, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Replace the rejects table at ``rejects_path`` with the rejected rows.

    Returns (clean, saved rejects); the rejects frame is a scan of what was
    written, so it always equals the saved table.
    """
    clean, rejected = R.split(validated)
    return clean, save_version(rejected, rejects_path)


def customer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected customers, saved as customers_rejects (replacing the last run)."""
    validated = customer_validation(spark, folder)
    _, saved = quarantine(validated, f"{kept_dir(spark, folder)}/customers_rejects")
    return saved


def next_run_id(spark: SparkSession, audit_path: str) -> int:
    last = read_or_empty(spark, audit_path, AUDIT_SCHEMA).agg(F.max("run_id")).first()[0]
    return (last or 0) + 1


def append_audit_row(spark: SparkSession, audit_path: str, source_table: str,
                     read: int, passed: int, rejected: int,
                     now: datetime.datetime | None = None) -> DataFrame:
    """Append one audit row with the next run id; return it."""
    row = (next_run_id(spark, audit_path),
           (now or datetime.datetime.now()).replace(tzinfo=None),
           source_table, read, passed, rejected, "COMPLETED")
    frame = spark.createDataFrame([row], AUDIT_SCHEMA)
    frame.write.mode("append").parquet(audit_path)
    return frame


def audit_validation_run(spark: SparkSession, data: DataFrame, rules_table: DataFrame,
                         table: str, rejects_path: str, audit_path: str,
                         now: datetime.datetime | None = None) -> DataFrame:
    """Validate, save rejects and append one audit row, from a single read.

    The pass that writes the rejects also observes the read and passed counts;
    it is a single result stage, so each partition's counts are applied once
    even when tasks are retried. A failed write raises before any audit row is
    appended.
    """
    validated = validate_table(data, rules_table, table)
    counts = Observation(f"validation_counts_{table}")
    observed = validated.observe(
        counts,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("validation_status") == R.PASS).alias("passed"),
    )
    save_version(observed.where(F.col("validation_status") != R.PASS), rejects_path)
    metrics = counts.get
    read, passed = int(metrics["read"]), int(metrics["passed"])
    return append_audit_row(spark, audit_path, table, read, passed, read - passed, now)


def validation_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate customers, save rejects and append an audit row; return that row."""
    base = kept_dir(spark, folder)
    return audit_validation_run(
        spark, read_table(spark, folder, "customers").select(*CUSTOMER_COLUMNS),
        read_table(spark, folder, "validation_rules"), "customers",
        f"{base}/customers_rejects", f"{base}/pipeline_audit_log")


EMAIL_VALIDATION_SUMMARY_SQL = """
SELECT 'Validation complete. Total: ' || count(*) || ', Bad emails: '
         || count(*) FILTER (WHERE email IS NULL OR NOT contains(email, '@')) AS message,
       count(*) AS total_count,
       count(*) FILTER (WHERE email IS NULL OR NOT contains(email, '@')) AS bad_count
FROM customers
"""


def email_validation_summary_of(spark: SparkSession, customers: DataFrame, audit_path: str,
                                now: datetime.datetime | None = None) -> DataFrame:
    """Fixed email check: count rows and bad emails, log an audit row, return a sentence."""
    bad = F.col("email").isNull() | ~F.col("email").contains("@")
    total, bad_count = customers.agg(F.count(F.lit(1)), F.count_if(bad)).first()
    append_audit_row(spark, audit_path, "customers", total, total - bad_count, bad_count, now)
    return spark.createDataFrame(
        [(f"Validation complete. Total: {total}, Bad emails: {bad_count}", total, bad_count)],
        "message string, total_count bigint, bad_count bigint")


def email_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    audit = f"{kept_dir(spark, folder)}/pipeline_audit_log"
    return email_validation_summary_of(spark, read_table(spark, folder, "customers"), audit)


VALIDATION_TABLES = {
    "customers": CUSTOMER_COLUMNS,
    "products": ["product_id", "product_name", "category", "unit_price"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status"],
}


def validation_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validation outcome counts and shares per table and status code."""
    rules_table = read_table(spark, folder, "validation_rules")
    parts = []
    for table, columns in VALIDATION_TABLES.items():
        validated = validate_table(read_table(spark, folder, table).select(*columns),
                                   rules_table, table)
        parts.append(validated.groupBy("validation_status").agg(
            F.count(F.lit(1)).alias("row_count")).withColumn("source_table", F.lit(table)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    totals = counts.groupBy("source_table").agg(F.sum("row_count").alias("table_rows"))
    return counts.join(totals, "source_table").select(
        "source_table", "validation_status", "row_count",
        (F.col("row_count") / F.col("table_rows")).alias("share"))


# --- profiling and conformance ----------------------------------------------

CUSTOMER_COLUMN_PROFILE_SQL = """
SELECT 'customer_id' AS column_name, count(*) AS total_rows, count(*) - count(customer_id) AS null_count,
       count(DISTINCT customer_id) AS distinct_count, NULL::INTEGER AS min_length, NULL::INTEGER AS max_length FROM customers
UNION ALL
SELECT 'first_name', count(*), count(*) - count(first_name), count(DISTINCT first_name),
       min(length(first_name))::INTEGER, max(length(first_name))::INTEGER FROM customers
UNION ALL
SELECT 'last_name', count(*), count(*) - count(last_name), count(DISTINCT last_name),
       min(length(last_name))::INTEGER, max(length(last_name))::INTEGER FROM customers
UNION ALL
SELECT 'email', count(*), count(*) - count(email), count(DISTINCT email),
       min(length(email))::INTEGER, max(length(email))::INTEGER FROM customers
UNION ALL
SELECT 'signup_date', count(*), count(*) - count(signup_date), count(DISTINCT signup_date),
       NULL::INTEGER, NULL::INTEGER FROM customers
"""


def column_profile(df: DataFrame) -> DataFrame:
    """Row, NULL and exact distinct counts per column, and text lengths.

    One aggregation pass computes every column's figures; the single result
    row is then unpivoted with ``stack`` into one row per column.
    """
    aggs = []
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.count_distinct(c).alias(f"d{i}"),
            (F.min(F.char_length(c)) if is_text else F.lit(None).cast("int")).alias(f"lo{i}"),
            (F.max(F.char_length(c)) if is_text else F.lit(None).cast("int")).alias(f"hi{i}"),
        ]
        entries.append(f"'{field.name.lower()}', nn{i}, d{i}, lo{i}, hi{i}")
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    stacked = wide.select(
        "total_rows",
        F.expr(f"stack({len(entries)}, {', '.join(entries)}) "
               "AS (column_name, non_null, distinct_count, min_length, max_length)"))
    return stacked.select(
        "column_name", "total_rows",
        (F.col("total_rows") - F.col("non_null")).alias("null_count"),
        F.col("distinct_count").cast("bigint"),
        F.col("min_length").cast("int"), F.col("max_length").cast("int"))


def customer_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_table(spark, folder, "customers").select(*CUSTOMER_COLUMNS))


# Declared lengths of the customers table's text columns.
CUSTOMER_MAX_LENGTHS = {"first_name": 50, "last_name": 50, "email": 100}

CUSTOMER_SCHEMA_CONFORMANCE_SQL = """
SELECT customer_id, column_name, value_length, max_length FROM (
  SELECT customer_id, 'first_name' AS column_name, length(first_name)::INTEGER AS value_length, 50 AS max_length FROM customers
  UNION ALL SELECT customer_id, 'last_name', length(last_name)::INTEGER, 50 FROM customers
  UNION ALL SELECT customer_id, 'email', length(email)::INTEGER, 100 FROM customers
) WHERE value_length > max_length
"""


def length_violations(df: DataFrame, key: str, max_lengths: dict[str, int]) -> DataFrame:
    """One row per (key, column) whose value is longer than its declared length."""
    entries = ", ".join(
        f"'{name.lower()}', char_length(`{name}`), {limit}" for name, limit in max_lengths.items())
    long_form = df.select(
        key, F.expr(f"stack({len(max_lengths)}, {entries}) AS (column_name, value_length, max_length)"))
    return long_form.where(F.col("value_length") > F.col("max_length")).select(
        key, "column_name", F.col("value_length").cast("int"), F.col("max_length").cast("int"))


def customer_schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return length_violations(read_table(spark, folder, "customers"), "customer_id",
                             CUSTOMER_MAX_LENGTHS)


# --- reference SQL (DuckDB), for the rule tables as given --------------------

_CUSTOMER_STATUS = """CASE WHEN email IS NULL THEN 'ERR_EMAIL_MISSING'
            WHEN NOT contains(email, '@') THEN 'ERR_EMAIL_SHAPE'
            WHEN first_name IS NULL THEN 'ERR_FIRST_NAME_MISSING' ELSE 'PASS' END"""

CUSTOMER_VALIDATION_SQL = f"""
SELECT customer_id, first_name, last_name, email, signup_date,
       {_CUSTOMER_STATUS} AS validation_status
FROM customers
"""

CUSTOMER_QUARANTINE_SQL = f"""
SELECT * FROM ({CUSTOMER_VALIDATION_SQL}) WHERE validation_status <> 'PASS'
"""

PRODUCT_VALIDATION_SQL = """
SELECT product_id, product_name, category, unit_price,
       CASE WHEN unit_price IS NULL THEN 'ERR_PRICE_MISSING' ELSE 'PASS' END AS validation_status
FROM products
"""

ORDER_VALIDATION_SQL = """
SELECT order_id, customer_id, order_date, status,
       CASE WHEN status IS NULL THEN 'ERR_STATUS_MISSING' ELSE 'PASS' END AS validation_status
FROM shop_orders
"""

VALIDATION_FAILURE_SUMMARY_SQL = f"""
WITH s AS (
  SELECT 'customers' AS source_table, {_CUSTOMER_STATUS} AS validation_status FROM customers
  UNION ALL SELECT 'products', CASE WHEN unit_price IS NULL THEN 'ERR_PRICE_MISSING' ELSE 'PASS' END FROM products
  UNION ALL SELECT 'shop_orders', CASE WHEN status IS NULL THEN 'ERR_STATUS_MISSING' ELSE 'PASS' END FROM shop_orders
)
SELECT source_table, validation_status, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS share
FROM s GROUP BY 1, 2
"""

PRODUCT_CONFIG_MAPPING_SQL = """
SELECT product_id, product_name, category, unit_price,
       trim(product_name, ' ') AS PRODUCT_NAME_STD, trim(upper(category), ' ') AS CATEGORY_STD
FROM products
"""

ORDER_CONFIG_MAPPING_SQL = """
SELECT order_id, customer_id, order_date, status, upper(status) AS STATUS_STD FROM shop_orders
"""


def audit_history(log: DataFrame) -> DataFrame:
    """Each run of the audit log with its counts' change from the table's previous run.

    The log has one row per run, so a table's runs fit one window.
    """
    runs = Window.partitionBy("source_table").orderBy("run_timestamp", "run_id")
    changes = [(F.col(f"records_{n}") - F.lag(f"records_{n}").over(runs)).alias(f"{n}_change")
               for n in ("read", "passed", "rejected")]
    return log.select(
        "run_id", F.col("run_timestamp").cast("timestamp_ntz").alias("run_timestamp"), "source_table",
        "records_read", "records_passed", "records_rejected", "status",
        F.lag("run_id").over(runs).alias("previous_run_id"), *changes)


def pipeline_audit_history(spark: SparkSession, folder: str) -> DataFrame:
    return audit_history(read_table(spark, folder, "audit_log"))
