"""Connected components of a graph held as DataFrames.

Used to resolve records that describe the same entity through chains of
links. Groups of records sharing a key are linked as a star (every member to
the group's smallest id), so a key shared by many records yields one edge per
record instead of one per pair.

The components are found by alternating edge contraction. Every edge points
from a larger id to a smaller one. A large-star step moves the larger
neighbours of a vertex to the smallest id the vertex knows; a small-star step
does the same with its smaller neighbours. Both keep the components, and both
shrink long chains by more than half, so a chain of n records needs about
log(n) rounds. When a round changes nothing, every vertex points straight at
its component's smallest id. Each round is written to the shared folder and read back: that cuts
the lineage and gives the next joins a real size (a checkpointed frame keeps an
estimate that multiplies with every join). A count and a checksum of the edges
are all that reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import overwrite


def star_edges(df: DataFrame, id_col: str, key: Column) -> DataFrame:
    """Edges (src, dst) linking every record to the smallest id sharing its key.

    Records with a NULL key are not linked. The group minimum comes from a
    partially aggregated ``groupBy``, so a key held by a large share of rows
    is reduced map-side before the shuffle.
    """
    keyed = df.select(F.col(id_col).alias("src"), key.alias("_key")).where(F.col("_key").isNotNull())
    centers = keyed.groupBy("_key").agg(F.min("src").alias("dst"))
    return keyed.join(centers, "_key").where(F.col("src") != F.col("dst")).select("src", "dst")


def _lowest(edges: DataFrame) -> DataFrame:
    """(v, low): the smallest id each vertex points at.

    Grouping by the id and its hash makes Spark shuffle the result again for a
    join on the id alone. Only joins fed by such shuffles on both sides can
    have their skewed partitions split at run time.
    """
    return (edges.groupBy(F.col("child").alias("v"), F.hash("child"))
            .agg(F.min("parent").alias("low")).select("v", "low"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` with the smallest id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (undirected, NULLs and self-links ignored). Returns (id, component).
    """
    folder, step = run_dir(vertices.sparkSession, "components"), 0
    links = overwrite(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"),
    ).distinct(), f"{folder}/0")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        large = links.join(_lowest(links), F.col("parent") == F.col("v"), "left").select(
            "child", F.coalesce("low", "parent").alias("parent")).distinct()
        small = large.join(_lowest(large), F.col("child") == F.col("v")).select(
            F.explode(F.array(F.struct("child", F.col("low").alias("parent")),
                              F.struct(F.col("parent").alias("child"), F.col("low").alias("parent")))))
        step += 1
        links = overwrite(small.select("col.*").where("child != parent").distinct(), f"{folder}/{step}")
    return vertices.join(links, F.col("id") == F.col("child"), "left").select(
        "id", F.coalesce("parent", "id").alias("component"))
