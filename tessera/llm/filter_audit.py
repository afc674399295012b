"""How filters interact: what each one removes after those before it.

Five filters judge every text: A drops texts of few words, B texts of few different
words, C texts in capitals, D texts with symbols, and E every text but the first
(smallest id) of those that are identical. Each filter's failing ids are stored as
a relation of their own. The documents are then divided by one relation after the
other: a left-semi join gives those that fail the filter, a left-anti join those that
pass it. What is left behind is how many documents fail exactly which filters. The
survivors of any prefix of an order are those that fail none of its filters, and
what the next filter removes are the survivors that fail it; so the divided
documents answer all orders at once.

Counts are given per part (the source; NULL counts as ''), for every order and step,
zeros included. Labels tell how many good and toxic documents are lost.

NULL texts are empty. Rows without an id fail no filter, as no relation can hold
them. Rows that share an id fail together. An id with several labels is good or
toxic if one of them says so. Without documents there are no parts and no rows.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_rows
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT = 65       # per cent of the words
MAX_CAPITALS = 5        # per cent of the characters
SYMBOL = re.compile("[#$%&*|]")
CAPITALS = bytes(range(65, 91))


def failures(text: str | None) -> str:
    """The letters of the filters A to D that a text fails."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT * len(words),
             100 * capitals > MAX_CAPITALS * len(text), SYMBOL.search(text) is not None)
    return "".join(letter for letter, failed in zip(FILTERS, fails) if failed)


def examined(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, part, fails, digest) of each row's ``text`` and ``source``."""

    def start():
        def each(key, part, text):
            yield key, part or "", failures(text), hashlib.sha256((text or "").encode("utf-8", "replace")).digest()
        return each

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, F.col("source").cast("string"), "text"),
                    f"{id_col} {kind}, part string, fails string, digest binary", start)


def id_tables(rows: DataFrame, folder: str, id_col: str = "doc_id") -> dict[str, DataFrame]:
    """Save the failing ids of each filter under ``folder``; return the saved relations.

    ``rows`` is the saved result of :func:`examined`.
    """
    known = rows.where(F.col(id_col).isNotNull())
    firsts = known.groupBy("digest").agg(F.min(id_col).alias(id_col))
    failing = {letter: known.where(F.col("fails").contains(letter)) for letter in FILTERS[:-1]}
    failing["E"] = known.join(firsts, id_col, "left_anti")
    return {letter: overwrite(ids.select(id_col), f"{folder}/{letter}") for letter, ids in failing.items()}


def divided(rows: DataFrame, relations: dict[str, DataFrame], folder: str, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with column ``fails``: the letters of all relations that hold the row's id.

    Each division is saved, so that the next one reads every row once.
    """
    rows = rows.withColumn("fails", F.lit(""))
    for letter, ids in relations.items():
        removed = rows.join(ids, id_col, "left_semi").withColumn("fails", F.concat("fails", F.lit(letter)))
        rows = overwrite(removed.unionByName(rows.join(ids, id_col, "left_anti")), f"{folder}/after-{letter}")
    return rows


def steps(groups: DataFrame) -> DataFrame:
    """One row per part, order and step, from ``groups`` (part, fails, docs, good, toxic).

    ``groups`` has one row per part and set of failed filters, 32 per part at most.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    each = groups.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    here = F.expr("contains(fails, substring(filter_order, step, 1))")
    earlier = F.expr("translate(fails, left(filter_order, step - 1), '') != fails")

    def total(value: str | Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value if isinstance(value, Column) else F.col(value)).otherwise(0)).cast("long")

    # Each document is removed by the first of its failed filters, which is each of them in equally many orders.
    share = F.col("docs") * len(orders) / F.length("fails")
    return each.groupBy("part", "filter_order", "step").agg(
        total("docs", ~here & ~earlier).alias("kept"), total("docs", here & ~earlier).alias("removed"),
        total("docs", here & earlier).alias("redundant"),
        total("docs", here & (F.length("fails") == 1)).alias("unique_fails"),
        total("good", here & ~earlier).alias("good_lost"), total("toxic", here & ~earlier).alias("toxic_lost"),
        total(share, here).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per part, order of the filters and step; see the module's description.

    ``docs`` holds the id, ``source`` and ``text``; ``labels`` the id, ``quality`` and ``toxic``.
    """
    folder = run_dir(docs.sparkSession, "filter-audit")
    rows = overwrite(examined(docs, id_col), f"{folder}/examined")
    known = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    sets = divided(rows.select(id_col, "part"), id_tables(rows, folder, id_col), folder, id_col)
    groups = sets.join(known, id_col, "left").groupBy("part", "fails").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return steps(groups)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters interact on the documents of each source."""
    return audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
