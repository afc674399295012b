"""One refresh of the customer base: load staged contacts, add them as customers,
validate, quarantine, map and audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import rules as R
from tessera.operators.schema import assign_ids_in_file_order, check_lengths
from tessera.plans import quality as Q
from tessera.plans.loads import CUSTOMER_LENGTHS, PIPE_CONTACT_PATTERN, UPLOAD_KEYS, stage
from tessera.session import kept_dir, run_dir
from tessera.sources import stage as S
from tessera.sources.tables import read_all_versions, read_table, save_version

ADDED_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, signup_date date, "
                "file_path string, size_bytes bigint, modified_at timestamp_ntz")


def add_contacts(files: DataFrame, customers: DataFrame, saved: str) -> DataFrame:
    """Add the contacts of uploads not yet added; return all customers, old and new.

    Each run saves its new customers as one batch that also names their uploads:
    a run that dies leaves neither, so the next one adds them. If a value is
    longer than declared, the run fails before it saves anything.
    """
    spark = files.sparkSession
    added = read_all_versions(spark, f"{saved}/customers_added", ADDED_SCHEMA)
    offered = S.select_files(files, PIPE_CONTACT_PATTERN).select(
        "file_path", F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), "content")
    load = S.load_delimited(offered.join(added.select(*UPLOAD_KEYS).distinct(), UPLOAD_KEYS, "left_anti"),
                            S.PIPE_CONTACTS, keys=UPLOAD_KEYS, staging=f"{run_dir(spark, 'refresh')}/records")
    known = customers.select(*Q.CUSTOMER_COLUMNS).unionByName(added.select(*Q.CUSTOMER_COLUMNS))
    last = known.agg(F.max("customer_id")).first()[0] or 0
    new = assign_ids_in_file_order(load.rows, last, "customer_id").select(
        "customer_id", "first_name", "last_name", "email", F.lit(None).cast("date").alias("signup_date"),
        *UPLOAD_KEYS)
    check_lengths(new, CUSTOMER_LENGTHS)
    save_version(load.errors, f"{saved}/contact_errors")
    if not load.rows.isEmpty():
        save_version(new, f"{saved}/customers_added")
    return customers.select(*Q.CUSTOMER_COLUMNS).unionByName(
        read_all_versions(spark, f"{saved}/customers_added", ADDED_SCHEMA).select(*Q.CUSTOMER_COLUMNS))


def refresh_customers(files: DataFrame, customers: DataFrame, rules: DataFrame, config: DataFrame,
                      saved: str) -> DataFrame:
    """Refresh the tables under ``saved``; return the mapped customers that pass validation.

    Rejected customers replace the last run's, and the audit log gets one row.
    """
    everyone = add_contacts(files, customers, saved)
    Q.audit_validation_run(files.sparkSession, everyone, rules, "customers",
                           f"{saved}/customers_rejects", f"{saved}/pipeline_audit_log")
    passing, _ = R.split(Q.validate_table(everyone, rules, "customers"))
    mapped = Q.map_table(files.sparkSession, passing.drop("validation_status"), config, "customers")
    return save_version(mapped, f"{saved}/customers_mapped")


def customer_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    tables = [read_table(spark, folder, name) for name in ("customers", "validation_rules", "config_master")]
    return refresh_customers(stage(spark, folder), *tables, kept_dir(spark, folder))
