"""Mixing sources to target weights, in whole and fractional repetitions.

The sources share a budget of as many words as all documents hold, in
proportion to their weights. No source is repeated more than
:data:`MAX_EPOCHS` times: what a source cannot take is shared out again among
the rest by weight, until no source is above its limit. Each document is then
repeated as often as its source's target holds the source in whole, and a
seeded selection of documents once more to fill the rest. The selection walks
the documents in the order of a seeded hash until the rest is used up, so a
source misses its target by half a document at most, and reruns agree.

Words are runs of anything but ASCII white space. Sources are ordered by code
point, NULL last, and take the weights in turn. NULL and empty texts have size
0. Rows that repeat an id and text are repeated equally often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 17
BUCKETS = 4096          # slices of a source that are put in order separately


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (source, source_size) with column ``target``, in words.

    The windows run over one row per source.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    none = F.lit(0.0)
    # In the order in which sources reach their limits, one is at its limit if
    # the share left by the earlier ones would exceed it.
    return (
        sources
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.row_number().over(in_turn) - 1) % len(weights) + 1))
        .withColumn("limit", (F.col("source_size") * MAX_EPOCHS).cast("double"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(earlier), none))
                    / (F.col("all_weights") - F.coalesce(F.sum("weight").over(earlier), none)))
        .withColumn("full", F.col("level") >= F.col("ratio"))
        .withColumn("left", F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(none)).over(everything))
        .withColumn("left_weights", F.sum(F.when(F.col("full"), none).otherwise(F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit"))
                    .otherwise(F.try_divide(F.col("left") * F.col("weight"), "left_weights")))
        .select("source", "source_size", "target"))


def repetitions(docs: DataFrame, id_col: str = "doc_id", weights: tuple[float, ...] = WEIGHTS,
                seed: int = SEED) -> DataFrame:
    """How often the mix repeats each row of ``docs`` (id, text, source).

    Returns id, ``draw`` (the row's seeded hash), source, size, source_size,
    target and repeats.
    """
    spark = docs.sparkSession
    draw = draws(id_col, seed)
    sized = overwrite(docs.select(
        id_col, "source", draw.alias("draw"), F.pmod(draw, F.lit(BUCKETS)).cast("int").alias("bucket"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ), run_dir(spark, "mixing"))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    planned = targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (buckets.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .join(planned.withColumnRenamed("source", "planned"), F.col("source").eqNullSafe(F.col("planned")))
            .select(F.col("source").alias("of"), F.col("bucket").alias("slice"), "before", "source_size", "target",
                    F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("whole")))
    # Equal rows have equal places, so they are repeated equally often.
    place = Window.partitionBy("source", "bucket").orderBy("draw", id_col)
    middle = F.col("before") + F.sum("size").over(place) - F.col("size") / 2
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("slice")))
            .withColumn("repeats", (F.col("whole") + F.when(
                middle <= F.col("target") - F.col("whole") * F.col("source_size"), 1).otherwise(0)).cast("int"))
            .withColumn("repeats", F.least("repeats", F.lit(MAX_EPOCHS)))
            .select(id_col, "draw", "source", "size", "source_size", "target", "repeats"))


def draws(id_col: str, seed: int):
    """A row's seeded hash: rows differ in it unless both id and text are equal."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col("text"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return repetitions(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
        "source", "repeats")


def mix(docs: DataFrame, id_col: str = "doc_id", weights: tuple[float, ...] = WEIGHTS,
        seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    taken = (repetitions(docs, id_col, weights, seed).where("repeats > 0")
             .select(F.col(id_col).alias("id"), "draw", "repeats").distinct())
    # The columns of docs may have any names, so they travel as one.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), draws(id_col, seed).alias("draw"))
    return (rows.join(taken, rows["id"].eqNullSafe(taken["id"]) & (rows["draw"] == taken["draw"]))
            .select(F.explode(F.array_repeat("row", F.col("repeats"))).alias("row")).select("row.*"))
