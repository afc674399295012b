"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A text is lower-cased (A-Z only) and cut into words at ASCII white space. Each
run of ``words`` words is hashed with XXH64 (seed 42); a bit of the 64-bit
fingerprint is set when more than half of the hashes set it. Two documents are
linked when their fingerprints differ in at most ``max_bits`` bits, and linked
documents form components.

Finding the links: split into ``max_bits + 2`` blocks, two linked fingerprints
agree in at least two of them. Each pair of blocks is a shard key, and the
fingerprints of a shard are searched with a BK-tree, whose children are keyed
by their Hamming distance to the parent, following only edges within the
radius. A shard above :data:`TREE_SIZE` fingerprints is cut into slices with a
tree each. Links between its slices are found in a second step, which asks
the trees of all slices only about the fingerprints that the first step did
not already put into the shard's largest component. So no task holds more than
a slice, no link between different components is lost, and equal texts take
part once.

NULL and empty texts, and texts of white space only, have fingerprint zero and
are linked like any others. Repeated rows share their component. A row without
an id links nothing: it gets the component of an equal fingerprint, or NULL.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.batches import map_rows
from tessera.operators.components import connected_components
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

WORDS = 4
MAX_BITS = 4
TREE_SIZE = 1024

_BYTE_AT = np.arange(8) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words \
        else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    # How often each byte value occurs at each place tells how often each bit is set.
    at = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_AT
    ones = np.bincount(at.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", words: int = WORDS) -> DataFrame:
    """(id, fp) of every row of ``docs``, fp a signed 64-bit number."""

    def start():
        def each(key, text):
            yield key, fingerprint(text, words)
        return each

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, "text"), f"id {kind}, fp bigint", start)


def shards(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` with one row per shard key of its fingerprint."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    # Key: the fingerprint's bits in two blocks, and which two blocks they are.
    masks = [((1 << b1) - (1 << a1)) | ((1 << b2) - (1 << a2))
             for (a1, b1), (a2, b2) in combinations(zip(cuts, cuts[1:]), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(signed)]
    return prints.select("*", F.explode(F.array(*keys)).alias("shard")).select(
        *prints.columns, "shard.pair", "shard.bits")


class Tree:
    """A BK-tree of fingerprints that keeps track of which ones are connected."""

    def __init__(self, max_bits: int):
        self.max_bits, self.prints, self.ids = max_bits, [], []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []

    def root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def near(self, fp: int) -> list[int]:
        found, todo = [], [0] if self.prints else []
        while todo:
            i = todo.pop()
            away = (fp ^ self.prints[i]).bit_count()
            if away <= self.max_bits:
                found.append(i)
            todo += [c for edge, c in self.children[i].items() if abs(edge - away) <= self.max_bits]
        return found

    def links(self, key, fp: int, guest: bool):
        """Ids that connect ``key`` with members it is not connected to yet.

        A guest is only compared; any other fingerprint joins the tree.
        """
        me, at = len(self.ids), 0
        near = {self.root(i) for i in self.near(fp)}
        for i in near:
            yield self.ids[i]
        if guest:
            for i in near:
                self.group[i] = min(near)
            return
        while self.prints:
            edge = (fp ^ self.prints[at]).bit_count()
            if edge not in self.children[at]:
                self.children[at][edge] = me
                break
            at = self.children[at][edge]
        self.ids.append(key)
        self.prints.append(fp)
        self.children.append({})
        self.group.append(me)
        for i in near:
            self.group[i] = me


def tree_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) within each slice of a shard, at most one per member and component."""

    def start():
        mask, place, tree, first = (1 << 64) - 1, None, None, None

        def each(pair, bits, part, guest, key, fp):
            nonlocal place, tree, first
            here = (pair, bits, part)
            if here != place:
                place, tree, first = here, None, (key, fp & mask, guest)
                return
            if tree is None:  # most shards hold one fingerprint and need no tree
                tree = Tree(max_bits)
                if not first[2]:
                    list(tree.links(*first))
            for other in tree.links(key, fp & mask, guest):
                yield key, other

        return each

    kind = members.schema["id"].dataType.simpleString()
    where = ["pair", "bits", "part"]
    return map_rows(members.repartition(*where).sortWithinPartitions(*where, "guest")
                    .select(*where, "guest", "id", "fp"), f"src {kind}, dst {kind}", start)


def components(prints: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """(id, component) for distinct fingerprints, given as (id, fp)."""
    folder = run_dir(prints.sparkSession, "simhash")
    keys = ["pair", "bits"]
    sharded = shards(prints, max_bits)
    large = sharded.groupBy(*keys).count().where(F.col("count") > tree_size).select(
        *keys, F.ceil(F.col("count") / tree_size).cast("int").alias("parts"))
    large = overwrite(large, f"{folder}/large")
    members = sharded.join(large, keys, "left").withColumn(
        "part", F.pmod(F.xxhash64("fp", "pair"), F.coalesce("parts", F.lit(1))).cast("int"))
    links = overwrite(tree_links(members.withColumn("guest", F.lit(False)), max_bits), f"{folder}/links")
    found = connected_components(prints, links)
    if large.isEmpty():
        return found
    sliced = overwrite(members.where("parts IS NOT NULL").join(found, "id"), f"{folder}/sliced")
    main = (sliced.groupBy(*keys, "component").count()
            .groupBy(*keys).agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    guests = (sliced.join(main, keys).where("component != main")
              .withColumn("own", F.col("part"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .where("part != own"))
    columns = ["id", "fp", *keys, "part"]
    across = tree_links(sliced.select(*columns, F.lit(False).alias("guest")).unionByName(
        guests.select(*columns, F.lit(True).alias("guest"))), max_bits)
    return connected_components(prints, links.unionByName(overwrite(across, f"{folder}/across")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", words: int = WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fp, component_id) per row: component_id is the smallest id of the row's component."""
    folder = run_dir(docs.sparkSession, "near-duplicates")
    prints = overwrite(fingerprints(docs, id_col, words), f"{folder}/prints")
    distinct = overwrite(prints.where("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("id")), f"{folder}/distinct")
    named = distinct.join(components(distinct, max_bits), "id").select("fp", "component")
    return prints.join(named, "fp", "left").select(
        F.col("id").alias(id_col), "fp", F.col("component").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of ``docs`` per component: the one with the smallest id.

    Rows that repeat that id are reduced to one of them. Rows without an id stay.
    """
    kept = near_duplicates(docs, id_col).where(F.col(id_col) == F.col("component_id"))
    named = docs.join(kept.select(id_col).distinct(), id_col, "left_semi").dropDuplicates([id_col])
    return named.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
