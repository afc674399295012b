"""Customer change-feed jobs: past and current states, branches, net changes,
batch summaries, validity history, sequence checks, and the order status
update that emits change rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.times import ntz_literal
from tessera.operators import history as H
from tessera.session import kept_dir, run_dir
from tessera.sources.tables import append, read_table, read_version, save_version

KEY = "customer_id"
IMAGE = ["first_name", "last_name", "email", "signup_date"]
ALL_COLUMNS = [KEY, *IMAGE, *H.META]

# Shared DuckDB fragments: copies removed, then a per-key ordering.
_DEDUP = "SELECT DISTINCT * FROM customer_changes"
_LAST_PER_KEY = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY _version DESC, CASE _action WHEN 'DELETE' THEN 0 ELSE 1 END DESC) AS rn
  FROM ({rows})
) WHERE rn = 1 AND _action = 'INSERT'
"""


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_changes").select(*ALL_COLUMNS)


# --- customers_as_of --------------------------------------------------------

AS_OF_DEFAULT = datetime.datetime(2025, 1, 1)

CUSTOMERS_AS_OF_SQL = "SELECT customer_id, first_name, last_name, email, signup_date FROM (" + \
    _LAST_PER_KEY.format(rows=_DEDUP + " WHERE _changed_at <= TIMESTAMP '2025-01-01 00:00:00'") + ")"


def customers_as_of_time(changes: DataFrame, instant: datetime.datetime) -> DataFrame:
    return H.state_as_of_time(changes, KEY, IMAGE, instant).drop("_version")


def customers_as_of_offset(changes: DataFrame, now: datetime.datetime, seconds: float) -> DataFrame:
    """The table ``seconds`` before ``now`` (an injectable clock)."""
    return customers_as_of_time(changes, now - datetime.timedelta(seconds=seconds))


def customers_as_of(spark: SparkSession, folder: str,
                    instant: datetime.datetime = AS_OF_DEFAULT) -> DataFrame:
    return customers_as_of_time(_changes(spark, folder), instant)


# --- customers_current_state ------------------------------------------------

CUSTOMERS_CURRENT_STATE_SQL = "SELECT customer_id, first_name, last_name, email, signup_date, " \
    "_version AS last_version FROM (" + _LAST_PER_KEY.format(rows=_DEDUP) + ")"


def current_state(changes: DataFrame) -> DataFrame:
    return H.state_as_of_version(changes, KEY, IMAGE).withColumnRenamed("_version", "last_version")


def merge_into_snapshot(spark: SparkSession, snapshot_path: str, changes: DataFrame) -> DataFrame:
    """Merge change rows into the snapshot table at ``snapshot_path``.

    The snapshot keeps, per key, the deciding change (its image, action and
    version), so merging is a replay of the snapshot's rows plus the new
    changes: reapplying changes already merged, or merging in other batches,
    gives the same snapshot. Each merge starts from the table's last version
    and saves the next one, which is returned.
    """
    rows = changes.select(*ALL_COLUMNS)
    previous = read_version(spark, snapshot_path, rows.schema)
    merged = previous.unionByName(rows)
    deciding = merged.groupBy(KEY).agg(F.max(F.struct(
        F.col("_version").alias("v"), H.action_rank(F.col("_action")).alias("r"),
        *[F.col(c).alias(c) for c in [*IMAGE, "_changed_at", "_action", "_is_update"]],
    )).alias("last"))
    out = deciding.select(KEY, *[F.col(f"last.{c}").alias(c) for c in IMAGE],
                          F.col("last.v").alias("_version"),
                          *[F.col(f"last.{c}").alias(c) for c in ["_changed_at", "_action", "_is_update"]])
    return save_version(out, snapshot_path)


def snapshot_view(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("_action") == H.INSERT).select(
        KEY, *IMAGE, F.col("_version").alias("last_version"))


def customers_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the snapshot table that earlier runs saved, and read it."""
    snapshot = merge_into_snapshot(spark, f"{kept_dir(spark, folder)}/customers_snapshot", _changes(spark, folder))
    return snapshot_view(snapshot)


# --- customers_branch -------------------------------------------------------

CUSTOMERS_BRANCH_SQL = """
SELECT customer_id, first_name, last_name,
       CASE WHEN customer_id % 10 = 0 THEN NULL ELSE email END AS email, signup_date
FROM (""" + _LAST_PER_KEY.format(rows=_DEDUP + " WHERE _version <= 200") + ")"


def branch_state(parent_changes: DataFrame, fork_version: int, branch_changes: DataFrame | None
                 ) -> DataFrame:
    """State of a branch: the parent's changes up to the fork, then the branch's own."""
    rows = parent_changes.where(F.col("_version") <= fork_version)
    if branch_changes is not None:
        rows = rows.unionByName(branch_changes)
    return H.replay(rows, KEY, IMAGE).drop("_version")


def update_branch(spark: SparkSession, parent_changes: DataFrame, fork_version: int,
                  branch_log: str, predicate, assignments: dict, changed_at=None) -> DataFrame:
    """Run an update on a branch; its change rows go to the branch's own log.

    The parent's change table is only read, never copied or written.
    """
    from tessera.sources.tables import read_or_empty

    own = read_or_empty(spark, branch_log, parent_changes.schema)
    state = branch_state(parent_changes, fork_version, own)
    last = own.agg(F.max("_version")).first()[0]
    version = max(fork_version, last or 0) + 1
    _, change_rows = H.update_where(state, KEY, predicate, assignments, version, changed_at)
    append(change_rows.select(*parent_changes.columns), branch_log)
    return branch_state(parent_changes, fork_version,
                        read_or_empty(spark, branch_log, parent_changes.schema))


def customers_branch(spark: SparkSession, folder: str, fork_version: int = 200) -> DataFrame:
    """Fork at ``fork_version`` and null the emails of ids divisible by 10 on the fork."""
    changes = _changes(spark, folder)
    branch_log = f"{run_dir(spark, 'customers_branch')}/branch_changes"
    return update_branch(spark, changes, fork_version, branch_log,
                         F.col(KEY) % 10 == 0, {"email": F.lit(None).cast("string")},
                         changed_at=datetime.datetime(2026, 1, 1))


# --- customer_changes_since -------------------------------------------------

CUSTOMER_CHANGES_SINCE_SQL = _DEDUP + " WHERE _version > 100"


def customer_changes_since(spark: SparkSession, folder: str, version: int = 100) -> DataFrame:
    return H.changes_since(_changes(spark, folder), KEY, version)


# --- customer_net_changes ---------------------------------------------------

CUSTOMER_NET_CHANGES_SQL = """
WITH o AS (""" + _LAST_PER_KEY.format(rows=_DEDUP + " WHERE _version <= 100") + """),
n AS (""" + _LAST_PER_KEY.format(rows=_DEDUP + " WHERE _version <= 300") + """),
j AS (
  SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
         o.customer_id IS NOT NULL AS op, n.customer_id IS NOT NULL AS np,
         o.first_name AS of, o.last_name AS ol, o.email AS oe, o.signup_date AS od,
         n.first_name AS nf, n.last_name AS nl, n.email AS ne, n.signup_date AS nd,
         (o.customer_id IS NOT NULL AND n.customer_id IS NOT NULL AND
          (o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
           OR o.email IS DISTINCT FROM n.email OR o.signup_date IS DISTINCT FROM n.signup_date)) AS upd
  FROM o FULL OUTER JOIN n ON o.customer_id = n.customer_id
)
SELECT customer_id, of, ol, oe, od, 'DELETE', upd FROM j WHERE (op AND NOT np) OR upd
UNION ALL
SELECT customer_id, nf, nl, ne, nd, 'INSERT', upd FROM j WHERE (np AND NOT op) OR upd
"""


def customer_net_changes(spark: SparkSession, folder: str, v1: int = 100, v2: int = 300) -> DataFrame:
    return H.net_changes(_changes(spark, folder), KEY, IMAGE, v1, v2)


# --- change_batch_summary ---------------------------------------------------

CHANGE_BATCH_SUMMARY_SQL = """
SELECT _version, max(_changed_at) AS changed_at,
       count(*) FILTER (WHERE _action = 'INSERT' AND NOT _is_update) AS inserts,
       count(*) FILTER (WHERE _action = 'DELETE' AND NOT _is_update) AS deletes,
       count(DISTINCT customer_id) FILTER (WHERE _is_update) AS updates,
       count(DISTINCT customer_id) AS keys
FROM (""" + _DEDUP + ") GROUP BY _version"


def change_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, deletes, updated keys and keys per change batch."""
    rows = H.distinct_changes(_changes(spark, folder), KEY)
    # Per (version, key) first, so distinct keys become plain row counts.
    per_key = rows.groupBy("_version", KEY).agg(
        F.max("_changed_at").alias("changed_at"),
        F.count_if((F.col("_action") == H.INSERT) & ~F.col("_is_update")).alias("inserts"),
        F.count_if((F.col("_action") == H.DELETE) & ~F.col("_is_update")).alias("deletes"),
        F.max(F.col("_is_update").cast("int")).alias("updated"))
    return per_key.groupBy("_version").agg(
        F.max("changed_at").alias("changed_at"),
        F.sum("inserts").cast("bigint").alias("inserts"),
        F.sum("deletes").cast("bigint").alias("deletes"),
        F.sum("updated").cast("bigint").alias("updates"),
        F.count(F.lit(1)).alias("keys"))


# --- customer_scd2_history --------------------------------------------------

CUSTOMER_SCD2_HISTORY_SQL = """
SELECT customer_id, first_name, last_name, email, signup_date,
       _changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
  SELECT *, lead(_changed_at) OVER (PARTITION BY customer_id
        ORDER BY _version, CASE _action WHEN 'DELETE' THEN 0 ELSE 1 END) AS valid_to
  FROM (""" + _DEDUP + """)
) WHERE _action = 'INSERT'
"""


def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.validity_history(_changes(spark, folder), KEY, IMAGE)


# --- change_sequence_violations ---------------------------------------------

CHANGE_SEQUENCE_VIOLATIONS_SQL = """
WITH r AS (
  SELECT *, lag(_action) OVER w AS pa, lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl,
         lag(email) OVER w AS pe, lag(signup_date) OVER w AS pd
  FROM (""" + _DEDUP + """)
  WINDOW w AS (PARTITION BY customer_id ORDER BY _version, CASE _action WHEN 'DELETE' THEN 0 ELSE 1 END)
), s AS (
  SELECT *, coalesce(pa = 'INSERT', false) AS present FROM r
)
SELECT customer_id, _version, _action, 'DELETE_ABSENT' FROM s WHERE _action = 'DELETE' AND NOT present
UNION ALL SELECT customer_id, _version, _action, 'INSERT_PRESENT' FROM s WHERE _action = 'INSERT' AND present
UNION ALL SELECT customer_id, _version, _action, 'STALE_IMAGE' FROM s
  WHERE _action = 'DELETE' AND present AND (first_name IS DISTINCT FROM pf OR last_name IS DISTINCT FROM pl
        OR email IS DISTINCT FROM pe OR signup_date IS DISTINCT FROM pd)
UNION ALL SELECT a.customer_id, a._version, a._action, 'UNPAIRED_UPDATE' FROM (""" + _DEDUP + """) a
  WHERE a._is_update AND NOT EXISTS (
    SELECT 1 FROM customer_changes b WHERE b.customer_id = a.customer_id
      AND b._version = a._version AND b._action <> a._action)
"""


def change_sequence_violations(spark: SparkSession, folder: str) -> DataFrame:
    return H.sequence_violations(_changes(spark, folder), KEY, IMAGE)


# --- order_status_update ----------------------------------------------------

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status"]

ORDER_STATUS_UPDATE_SQL = """
SELECT order_id, customer_id, order_date, status, 1::BIGINT AS _version, 'DELETE' AS _action, true AS _is_update
FROM shop_orders WHERE status = 'PLACED' AND order_date < DATE '2024-07-01'
UNION ALL
SELECT order_id, customer_id, order_date, 'CANCELLED', 1::BIGINT, 'INSERT', true
FROM shop_orders WHERE status = 'PLACED' AND order_date < DATE '2024-07-01'
"""


def cancel_old_open_orders(orders: DataFrame, before: datetime.date, version: int,
                           state_path: str, change_log: str, changed_at=None) -> DataFrame:
    """Set PLACED orders older than ``before`` to CANCELLED.

    The new table state goes to ``state_path`` (a new location: Spark cannot
    overwrite a table it reads), the change rows are appended to
    ``change_log``, and the change rows are returned. Running a version again
    replaces its rows there.
    """
    predicate = (F.col("status") == "PLACED") & (F.col("order_date") < F.lit(before))
    new_state, change_rows = H.update_where(
        orders.select(*ORDER_COLUMNS), "order_id", predicate,
        {"status": F.lit("CANCELLED")}, version, changed_at)
    new_state.write.mode("overwrite").parquet(state_path)
    change_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_version").parquet(change_log)
    spark = orders.sparkSession
    return spark.read.schema(change_rows.schema).parquet(change_log).where(F.col("_version") == version).select(
        *ORDER_COLUMNS, "_version", "_action", "_is_update")


def order_status_update(spark: SparkSession, folder: str, version: int = 1) -> DataFrame:
    return cancel_old_open_orders(
        read_table(spark, folder, "shop_orders"), datetime.date(2024, 7, 1), version,
        f"{run_dir(spark, 'order_status_update')}/shop_orders", f"{kept_dir(spark, folder)}/shop_order_changes")


# --- customer_snapshot_runs --------------------------------------------------

def run_monthly_merges(spark: SparkSession, changes: DataFrame, snapshot_path: str) -> DataFrame:
    """Merge the feed into the saved snapshot month by month; one row per run.

    Each run starts from the snapshot that the one before it saved.
    """
    month = F.trunc(F.to_date("_changed_at"), "month")
    rows = changes.select(*ALL_COLUMNS)
    report, before = None, snapshot_view(read_version(spark, snapshot_path, rows.schema))
    customers = before.count()
    for first_day in [r[0] for r in rows.select(month.alias("m")).distinct().orderBy("m").collect()]:
        start = datetime.datetime(first_day.year, first_day.month, 1)
        end = (start + datetime.timedelta(days=32)).replace(day=1)
        # A plain range of times is pushed down to the scan.
        own = rows.where((F.col("_changed_at") >= ntz_literal(start)) & (F.col("_changed_at") < ntz_literal(end)))
        after = snapshot_view(merge_into_snapshot(spark, snapshot_path, own))
        changed = own.select(KEY).distinct()        # no other customer can differ
        old, new = (side.join(changed, KEY, "left_semi").select(KEY, F.struct(*IMAGE).alias(name))
                    for side, name in ((before, "old"), (after, "new")))
        counts = old.join(new, KEY, "full_outer").agg(
            F.count_if(F.col("old").isNull()).alias("inserted"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))
            .alias("updated"),
            F.count_if(F.col("new").isNull()).alias("deleted"))
        run = counts.select(F.lit(first_day).alias("month"), "inserted", "deleted", "updated")
        report = run if report is None else report.unionByName(run)
        before = after
    if report is None:
        return spark.createDataFrame(
            [], "month date, inserted bigint, deleted bigint, updated bigint, customers_after bigint")
    so_far = F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("month"))     # one row per month
    return report.withColumn("customers_after", so_far + customers)


def customer_snapshot_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What each monthly merge of the change feed changed in the customer snapshot."""
    return run_monthly_merges(spark, _changes(spark, folder),
                              f"{run_dir(spark, 'customer_snapshot_runs')}/customers_snapshot")
