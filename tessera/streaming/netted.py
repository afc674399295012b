"""Draining a change feed into a log of each month's net effect.

Each batch saves the last change of every customer and month in it, and of every
customer before the log starts. That is all that is needed to tell what a month did to
the customer in the end, so a customer that came and went in the same month
leaves no trace. Changes may arrive in any order and in batches of any size: each
batch writes the months that it may have changed anew, as one revision per customer
and month, and the log consists of the last revisions. The stream's checkpoint keeps
its position, and a batch that is run again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import kept_dir
from tessera.sources.tables import append, overwrite, read_or_empty
from tessera.streaming.sources import table_stream

KEY = "customer_id"
IMAGE = ["first_name", "last_name", "email", "signup_date"]
# The month is NULL for what predates the log. Of two changes with the same version, the INSERT (rank 1) is the last.
CHANGE = f"struct<_version: bigint, rank: int, image: struct<{', '.join(f'{c}: string' for c in IMAGE)}>>"
CHANGES_SCHEMA = f"{KEY} bigint, month date, rows_read bigint, last {CHANGE}"
SCHEMA = (f"{KEY} bigint, month date, rows_read bigint, "
          + ", ".join(f"{side}_{c} string" for side in ("old", "new") for c in IMAGE)
          + ", deleted boolean, inserted boolean, revision bigint")
AUDIT_SCHEMA = "month date, records_read bigint, records_logged bigint, run_timestamp timestamp_ntz"


def last_changes(changes: DataFrame, after_version: int) -> DataFrame:
    """Rows read and the last change, per customer and month."""
    month = F.when(F.col("_version") > after_version, F.trunc(F.to_date("_changed_at"), "month"))
    rank = F.when(F.col("_action") == "INSERT", 1).otherwise(0)
    image = F.struct(*[F.col(c).cast("string").alias(c) for c in IMAGE])
    return changes.groupBy(KEY, month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.max(F.struct(F.col("_version").cast("bigint").alias("_version"), rank.alias("rank"), image.alias("image"))).alias("last"))


def net_revisions(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """The months that ``new`` changes may have changed, given ``earlier`` ones; both as :func:`last_changes` gives them."""
    known = earlier.join(new.select(F.col(KEY).alias("_key")).distinct(), F.col(KEY).eqNullSafe(F.col("_key")), "left_semi")
    months = new.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False))).groupBy(KEY, "month").agg(
        F.sum("rows_read").alias("rows_read"), F.max("last").alias("last"), F.max("is_new").alias("is_new"))
    upto = Window.partitionBy(KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sides = months.select(KEY, "month", "rows_read", F.max("last").over(before).alias("old"),
                          F.max("last").over(upto).alias("new"), F.max("is_new").over(upto).alias("changed"))
    old, new_image = (F.when(F.col(f"{side}.rank") == 1, F.col(f"{side}.image")) for side in ("old", "new"))
    return sides.where("changed AND month IS NOT NULL").select(KEY, "month", "rows_read", old.alias("old"), new_image.alias("new")).select(
        KEY, "month", "rows_read", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in IMAGE],
        (F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("deleted"),
        (F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("inserted"))


def drain_netted(changes: DataFrame, saved: str, after_version: int) -> DataFrame:
    """Catch up on everything pending and stop; return the log under ``saved``.

    Each run that finds something new appends one audit row per month that it changed.
    """
    def write(batch: DataFrame, number: int) -> None:
        new = overwrite(last_changes(batch, after_version), f"{saved}/changes/batch={number}")
        earlier = read_or_empty(batch.sparkSession, f"{saved}/changes", CHANGES_SCHEMA + ", batch bigint").where(
            F.col("batch") < number).drop("batch")
        net_revisions(new, earlier).withColumn("revision", F.lit(number).cast("bigint")).write.mode("overwrite").parquet(
            f"{saved}/revisions/batch={number}")

    spark = changes.sparkSession
    before = read_or_empty(spark, f"{saved}/revisions", SCHEMA).agg(F.max("revision")).first()[0]
    changes.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{saved}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    last = last_revisions(spark, saved)
    changed = last.groupBy("month").agg(
        F.sum("rows_read").alias("records_read"),
        F.sum(F.col("deleted").cast("bigint") + F.col("inserted").cast("bigint")).alias("records_logged"),
        F.max("revision").alias("revision")).where(F.col("revision") > (-1 if before is None else before))
    append(changed.drop("revision").withColumn("run_timestamp", F.localtimestamp()), f"{saved}/audit")
    return read_netted_log(spark, saved)


def last_revisions(spark: SparkSession, saved: str) -> DataFrame:
    rows = read_or_empty(spark, f"{saved}/revisions", SCHEMA)
    values = [c for c in rows.columns if c not in (KEY, "month", "revision")]
    return rows.groupBy(KEY, "month").agg(F.max("revision").alias("revision"), F.max_by(F.struct(*values), "revision").alias("v")
                                          ).select(KEY, "month", "revision", "v.*")


def read_netted_log(spark: SparkSession, saved: str) -> DataFrame:
    """One row per logged image: month, the customer's columns and change_type."""
    def side(name: str, flag: str, action: str):
        return F.when(F.col(flag), F.struct(*[F.col(f"{name}_{c}").alias(c) for c in IMAGE], F.lit(action).alias("change_type")))

    images = F.explode(F.array(side("old", "deleted", "DELETE"), side("new", "inserted", "INSERT"))).alias("image")
    return last_revisions(spark, saved).select("month", KEY, images).where("image IS NOT NULL").select(
        "month", KEY, *[F.col(f"image.{c}").cast("date" if c == "signup_date" else "string").alias(c) for c in IMAGE],
        "image.change_type")


CUSTOMER_NETTED_CHANGE_LOG_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_changes),
m AS (SELECT DISTINCT date_trunc('month', _changed_at)::DATE AS month FROM c WHERE _version > 50),
t AS (SELECT DISTINCT date_trunc('month', _changed_at)::DATE AS month, customer_id FROM c WHERE _version > 50),
o AS (SELECT t.month, c.*, row_number() OVER (PARTITION BY t.month, c.customer_id ORDER BY _version DESC, _action DESC) AS rn
      FROM t JOIN c ON c.customer_id = t.customer_id AND (_version <= 50 OR _changed_at < t.month)),
n AS (SELECT t.month, c.*, row_number() OVER (PARTITION BY t.month, c.customer_id ORDER BY _version DESC, _action DESC) AS rn
      FROM t JOIN c ON c.customer_id = t.customer_id AND (_version <= 50 OR _changed_at < t.month + INTERVAL 1 MONTH)),
b AS (SELECT t.month, t.customer_id,
             (SELECT o FROM o WHERE o.month = t.month AND o.customer_id = t.customer_id AND rn = 1 AND _action = 'INSERT') AS o,
             (SELECT n FROM n WHERE n.month = t.month AND n.customer_id = t.customer_id AND rn = 1 AND _action = 'INSERT') AS n
      FROM t),
d AS (SELECT * FROM b WHERE (o IS NULL) != (n IS NULL) OR o.first_name IS DISTINCT FROM n.first_name
      OR o.last_name IS DISTINCT FROM n.last_name OR o.email IS DISTINCT FROM n.email OR o.signup_date IS DISTINCT FROM n.signup_date)
SELECT month, customer_id, o.first_name, o.last_name, o.email, o.signup_date, 'DELETE' AS change_type FROM d WHERE o IS NOT NULL
UNION ALL
SELECT month, customer_id, n.first_name, n.last_name, n.email, n.signup_date, 'INSERT' FROM d WHERE n IS NOT NULL
"""


def customer_netted_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's net changes of customers since version 50 of the feed."""
    return drain_netted(table_stream(spark, folder, "customer_changes"),
                        f"{kept_dir(spark, folder)}/customer_net_changes", 50)
