"""Weighted shards by rendezvous hashing.

Every record draws a number for each shard from a hash of its key and the
shard's number; the shard with the best draw, given its weight, holds the
record. A record's draws do not depend on the other shards, so one more shard
only takes the records for which it is now the best, and no record moves
between the old ones.

Rows with equal keys share a shard; NULL is a key like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

SHARDS = 24
BUCKETS = 4096          # slices of a shard that are numbered separately


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that holds a key; shard i takes a share of weights[i]."""

    def draw(shard: int) -> Column:
        # Uniform in (0, 1), from the upper 53 bits of the hash.
        u = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11) + 0.5) / 2.0**53
        return F.struct((-F.log(u) / weights[shard]).alias("wait"), F.lit(shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return F.least(*map(draw, range(len(weights))))["shard"]


def assign(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """``docs`` with column ``shard`` (any earlier column of that name is replaced)."""
    return docs.withColumn("shard", shard_of(key, weights))


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (with ``shard``) with ``slot``: a number from 0 without gaps in each shard.

    Shards are numbered in slices, each from the count of the slices before it.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*rows.columns), F.lit(BUCKETS)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy("shard", "slice").agg(F.count("*").alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = Window.partitionBy("shard", "slice").orderBy(key, *[c for c in rows.columns if c != key])
    # At most one row per shard and slice: a fixed number.
    return (sliced.join(F.broadcast(counts), ["shard", "slice"])
            .withColumn("slot", F.col("before") + F.row_number().over(place) - 1)
            .select(*rows.columns, "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = overwrite(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of("doc_id", (1.0,) * SHARDS).alias("shard"),
        shard_of("doc_id", (1.0,) * (SHARDS + 1)).alias("grown_shard")), run_dir(spark, "sharding"))
    return numbered(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
