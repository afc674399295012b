"""Order states saved at month ends, and repairs of the order change feed.

A saved state holds the last change of every order up to the end of a month. The table
at any later instant is the nearest saved state with only the changes after it, so
the feed is never replayed from its start again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.times import ntz_literal
from tessera.operators import history as H
from tessera.session import kept_dir, run_dir
from tessera.sources.tables import append, overwrite, read_or_empty, read_table

KEY = "order_id"
IMAGE = ["customer_id", "order_date", "status"]


def month_states(changes: DataFrame, last_month: datetime.date, key: str = KEY,
                 first_month: datetime.date | None = None) -> DataFrame:
    """For each month up to ``last_month``: the last change of every ``key`` up to its end.

    The months start with the first changes, or with ``first_month``. All states come from one pass: the
    changes of a key are reduced to one per month, and each holds until the next.
    """
    month = F.trunc(F.to_date("_changed_at"), "month").alias("month")
    change = F.struct("_version", H.action_rank(F.col("_action")).alias("rank"),
                      *[c for c in changes.columns if c not in (key, "_version")])
    monthly = changes.groupBy(key, month).agg(F.max(change).alias("last"))
    in_time = Window.partitionBy(key).orderBy("month")
    # A change that arrives with a later month but an earlier version doesn't replace the last one.
    held = monthly.select(
        key, F.greatest("month", F.lit(first_month).cast("date")).alias("month"), F.max("last").over(in_time).alias("last"),
        F.coalesce(F.add_months(F.lead("month").over(in_time), -1), F.lit(last_month)).alias("until"))
    return held.where("month <= until").select(
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"), key, "last.*").drop("rank")


def _last_month(changes: DataFrame) -> datetime.date | None:
    return changes.agg(F.trunc(F.to_date(F.max("_changed_at")), "month")).first()[0]


def _save_states(states: DataFrame, path: str, key: str, mode: str) -> None:
    states.repartition("month", F.pmod(F.xxhash64(key), F.lit(64))).write.mode(mode).partitionBy("month").parquet(path)


def save_month_states(changes: DataFrame, path: str, key: str = KEY) -> DataFrame:
    """Save the states of all months at ``path``, the last one so far included; return them."""
    _save_states(month_states(changes, _last_month(changes), key), path, key, "overwrite")
    return read_states(changes.sparkSession, path, changes)


def extend_month_states(changes: DataFrame, path: str, key: str = KEY) -> None:
    """Add the states of the months completed since the last run to those at ``path``.

    A month is complete when the feed has changes of a later one; what arrives for it after that is not
    in its state. Only the last saved state and the changes after it are read.
    """
    last = _last_month(changes)
    if last is None:
        return
    complete = _next_month(last, -1)
    saved = read_or_empty(changes.sparkSession, path, _state_schema(changes))
    newest = saved.agg(F.max("month")).first()[0]
    if newest is None:
        states = month_states(changes.where(_since(last, before=True)), complete, key)
    elif newest < complete:
        rows = changes.where(_since(_next_month(newest)) & _since(last, before=True)).unionByName(
            saved.where(F.col("month") == F.lit(newest)).drop("month"))
        states = month_states(rows, complete, key, _next_month(newest))
    else:
        return
    _save_states(states, path, key, "append")


def _next_month(month: datetime.date, step: int = 1) -> datetime.date:
    years, index = divmod(month.year * 12 + month.month - 1 + step, 12)
    return datetime.date(years, index + 1, 1)


def _since(month: datetime.date, before: bool = False) -> Column:
    start = ntz_literal(datetime.datetime(month.year, month.month, 1))
    return F.col("_changed_at") < start if before else F.col("_changed_at") >= start


def _state_schema(changes: DataFrame) -> str:
    return f"{changes.schema.simpleString()[7:-1]}, month date".replace(":", " ")


def read_states(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """The saved states under ``path``, as change rows with their ``month``."""
    return spark.read.schema(_state_schema(changes)).parquet(path)


def state_at(changes: DataFrame, path: str, instant: datetime.datetime, key: str = KEY,
             columns: list[str] = IMAGE) -> DataFrame:
    """The table as it stood at ``instant``: the nearest saved state, and only the changes after it."""
    this_month = instant.date().replace(day=1)
    saved = read_or_empty(changes.sparkSession, path, _state_schema(changes))
    nearest = saved.where(F.col("month") < F.lit(this_month)).agg(F.max("month")).first()[0]
    rows = changes.where(F.col("_changed_at") <= ntz_literal(instant))
    if nearest is not None:
        rows = rows.where(_since(_next_month(nearest)))
        rows = rows.unionByName(saved.where(F.col("month") == F.lit(nearest)).drop("month"))
    return H.replay(rows, key, columns).drop("_version")


ORDERS_AT_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC, _action DESC) AS rn
  FROM order_changes WHERE _changed_at <= TIMESTAMP '2025-07-15 12:00:00')
SELECT order_id, customer_id, order_date, status FROM c WHERE rn = 1 AND _action = 'INSERT'
"""


def orders_at(spark: SparkSession, folder: str,
              instant: datetime.datetime = datetime.datetime(2025, 7, 15, 12)) -> DataFrame:
    """The tracked orders as they stood at ``instant``.

    Each run first saves the states of the months completed since the last one.
    """
    changes, path = read_table(spark, folder, "order_changes"), f"{kept_dir(spark, folder)}/order_month_states"
    extend_month_states(changes, path)
    return state_at(changes, path, instant)


def backlog(states: DataFrame) -> DataFrame:
    """Per month end and status: orders, and the date of the oldest."""
    return states.where(F.col("_action") == H.INSERT).groupBy(
        "month", F.upper(F.trim("status")).alias("status")).agg(
        F.count("*").alias("orders"), F.min("order_date").alias("oldest_order_date"))


ORDER_BACKLOG_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
m AS (SELECT unnest(generate_series(date_trunc('month', min(_changed_at)), max(_changed_at), INTERVAL 1 MONTH))::DATE AS month
      FROM c),
last AS (
  SELECT m.month, c.*, row_number() OVER (PARTITION BY m.month, order_id ORDER BY _version DESC, _action DESC) AS rn
  FROM m JOIN c ON c._changed_at < m.month + INTERVAL 1 MONTH)
SELECT month, upper(trim(status)) AS status, count(*) AS orders, min(order_date) AS oldest_order_date
FROM last WHERE rn = 1 AND _action = 'INSERT' GROUP BY ALL
"""


def order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders stood in each status at every month's end."""
    return backlog(save_month_states(
        read_table(spark, folder, "order_changes"), f"{run_dir(spark, 'order_backlog')}/order_states"))


# --- order_feed_repair ----------------------------------------------------------


def missing_halves(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """The lost halves of updates, each with the image that its neighbours give it.

    The new image of an update is the old one of the order's next change, or the order itself
    if nothing follows; the old image is the new one of the change before. ``restored_from``
    tells which, and is NULL, as the image is, where the neighbour is no such image.
    """
    columns = changes.columns
    rows = H.with_adjacent_changes(changes, KEY, ["_version", "_action", *IMAGE])
    deletes = F.col("_action") == H.DELETE
    other = F.when(deletes, F.col("_next")).otherwise(F.col("_previous"))
    paired = F.coalesce((other["_version"] == F.col("_version")) & (other["_action"] != F.col("_action")), F.lit(False))
    lost = rows.where(F.col("_is_update") & ~paired).select(
        KEY, "_version", "_changed_at", "_is_update", F.when(deletes, H.INSERT).otherwise(H.DELETE).alias("_action"),
        F.when(deletes & (other["_action"] == H.DELETE), F.struct(F.lit("NEXT").alias("source"), other.alias("image")))
        .when(~deletes & (other["_action"] == H.INSERT), F.struct(F.lit("PREVIOUS").alias("source"), other.alias("image")))
        .alias("found"), (deletes & other.isNull()).alias("is_last"))
    current = orders.select(F.col(KEY).alias("_order"), F.struct(*IMAGE).alias("_now"))
    joined = lost.join(current, (F.col(KEY) == F.col("_order")) & F.col("is_last"), "left")
    return joined.select(
        *[F.coalesce(F.col(f"found.image.{c}"), F.col(f"_now.{c}")).alias(c) if c in IMAGE else F.col(c) for c in columns],
        F.when(F.col("_now").isNotNull(), "ORDERS").otherwise(F.col("found.source")).alias("restored_from"))


ORDER_FEED_REPAIR_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
n AS (SELECT *, lead(c) OVER w AS nx, lag(c) OVER w AS pv,
             count(*) OVER (PARTITION BY order_id, _version) AS halves
      FROM c WINDOW w AS (PARTITION BY order_id ORDER BY _version, _action)),
l AS (SELECT * FROM n WHERE _is_update AND halves = 1),
r AS (SELECT l.*, o.order_id AS known, o.customer_id AS oc, o.order_date AS od, o.status AS os,
        CASE WHEN l._action = 'DELETE' AND nx._action = 'DELETE' THEN 'NEXT'
             WHEN l._action = 'DELETE' AND nx IS NULL AND o.order_id IS NOT NULL THEN 'ORDERS'
             WHEN l._action = 'INSERT' AND pv._action = 'INSERT' THEN 'PREVIOUS' END AS restored_from
      FROM l LEFT JOIN shop_orders o ON o.order_id = l.order_id)
SELECT order_id,
  CASE restored_from WHEN 'NEXT' THEN nx.customer_id WHEN 'PREVIOUS' THEN pv.customer_id WHEN 'ORDERS' THEN oc END AS customer_id,
  CASE restored_from WHEN 'NEXT' THEN nx.order_date WHEN 'PREVIOUS' THEN pv.order_date WHEN 'ORDERS' THEN od END AS order_date,
  CASE restored_from WHEN 'NEXT' THEN nx.status WHEN 'PREVIOUS' THEN pv.status WHEN 'ORDERS' THEN os END AS status,
  _version, _changed_at, CASE _action WHEN 'DELETE' THEN 'INSERT' ELSE 'DELETE' END AS _action, _is_update, restored_from
FROM r
"""


def repair_feed(changes: DataFrame, orders: DataFrame, saved: str) -> DataFrame:
    """Save the feed with its restored halves under ``saved``; return all lost halves.

    Those that can't be restored are reported in a table of their own.
    """
    halves = overwrite(missing_halves(changes, orders), f"{saved}/lost_halves")
    overwrite(H.distinct_changes(changes, KEY), f"{saved}/order_changes")
    append(halves.where("restored_from IS NOT NULL").drop("restored_from"), f"{saved}/order_changes")
    overwrite(halves.where("restored_from IS NULL"), f"{saved}/not_restored")
    return halves


def order_feed_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The lost halves of order updates, restored from their neighbours."""
    return repair_feed(read_table(spark, folder, "order_changes"), read_table(spark, folder, "shop_orders"),
                       run_dir(spark, "order_feed_repair"))
