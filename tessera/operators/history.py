"""Table history kept as an append-only change table.

A change row holds a key, the row image, ``_version`` (increasing batch
number), ``_changed_at``, ``_action`` (``INSERT`` = new image, ``DELETE`` =
old image) and ``_is_update`` (true on both halves of an update). Past states,
current state, branches and net differences are all DataFrame operations over
this shape; nothing is copied.

Ordering within a key is (``_version``, DELETE before INSERT). The state of a
key after some prefix of its changes is decided by the last change of the
prefix: present with that image when it is an INSERT, absent otherwise. That
makes a replay a ``groupBy(key)`` with a ``max`` over an ordering struct,
which Spark partially aggregates map-side, so a key with very many changes
does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.times import ntz_literal
from tessera.operators.sequence import with_neighbours

INSERT = "INSERT"
DELETE = "DELETE"
META = ["_version", "_changed_at", "_action", "_is_update"]


def action_rank(action: Column) -> Column:
    """0 for DELETE, 1 for INSERT: the order of actions inside a version."""
    return F.when(action == DELETE, F.lit(0)).otherwise(F.lit(1))


def distinct_changes(changes: DataFrame, key: str) -> DataFrame:
    """Drop delivered-twice copies: rows equal in key, version and action are copies."""
    return changes.dropDuplicates([key, "_version", "_action"])


def replay(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """State after all given changes: one row per present key, plus ``_version``.

    Copies of a change row do not matter: the last change is a maximum.
    """
    last = changes.groupBy(key).agg(
        F.max(F.struct(
            F.col("_version").alias("v"),
            action_rank(F.col("_action")).alias("r"),
            *[F.col(c).alias(f"c_{i}") for i, c in enumerate(columns)],
        )).alias("last"))
    return last.where(F.col("last.r") == 1).select(
        key, *[F.col(f"last.c_{i}").alias(c) for i, c in enumerate(columns)],
        F.col("last.v").alias("_version"))


def state_as_of_time(changes: DataFrame, key: str, columns: Sequence[str], instant) -> DataFrame:
    """The table as it stood at ``instant`` (changes at exactly that time count)."""
    upto = changes.where(F.col("_changed_at") <= ntz_literal(instant))
    return replay(upto, key, columns)


def state_as_of_version(changes: DataFrame, key: str, columns: Sequence[str],
                        version: int | None = None) -> DataFrame:
    """The table after ``version`` (all changes when ``version`` is None)."""
    rows = changes if version is None else changes.where(F.col("_version") <= F.lit(version))
    return replay(rows, key, columns)


def changes_since(changes: DataFrame, key: str, version: int) -> DataFrame:
    """Distinct change rows after ``version``; reading does not consume them."""
    return distinct_changes(changes.where(F.col("_version") > F.lit(version)), key)


def update_where(state: DataFrame, key: str, predicate: Column,
                 assignments: dict[str, Column], version: int, changed_at=None
                 ) -> tuple[DataFrame, DataFrame]:
    """Apply ``UPDATE ... SET ... WHERE predicate`` to a state frame.

    The predicate and every assignment see the old row; a NULL predicate
    matches nothing. Returns (new state, change rows): for each matching row
    a DELETE of the old image and an INSERT of the new one, both with
    ``_is_update`` true and ``_version`` = ``version``.
    """
    columns = state.columns
    hit = F.coalesce(predicate, F.lit(False))
    flagged = state.withColumn("_hit", hit)
    new_state = flagged.select(*[
        (F.when(F.col("_hit"), assignments[c]).otherwise(F.col(c)) if c in assignments
         else F.col(c)).alias(c) for c in columns])
    matched = flagged.where(F.col("_hit"))
    stamp = ntz_literal(changed_at) if changed_at is not None else F.localtimestamp()
    old = matched.select(*[F.col(c) for c in columns],
                         F.lit(version).cast("bigint").alias("_version"),
                         stamp.alias("_changed_at"), F.lit(DELETE).alias("_action"),
                         F.lit(True).alias("_is_update"))
    new = matched.select(*[(assignments[c] if c in assignments else F.col(c)).alias(c)
                           for c in columns],
                         F.lit(version).cast("bigint").alias("_version"),
                         stamp.alias("_changed_at"), F.lit(INSERT).alias("_action"),
                         F.lit(True).alias("_is_update"))
    return new_state, old.unionByName(new)


def _same_image(columns: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def net_changes(changes: DataFrame, key: str, columns: Sequence[str],
                from_version: int, to_version: int) -> DataFrame:
    """Action-tagged rows that turn the state after ``from_version`` into the
    state after ``to_version``.

    Only keys with a change in (from, to] can differ, so both states are
    rebuilt for those keys alone (a left-semi join on the changed keys).
    """
    rows = changes
    touched = rows.where((F.col("_version") > from_version) & (F.col("_version") <= to_version)) \
        .select(key).distinct()
    scoped = rows.join(touched, key, "left_semi")
    old = replay(scoped.where(F.col("_version") <= from_version), key, columns).drop("_version")
    new = replay(scoped.where(F.col("_version") <= to_version), key, columns).drop("_version")
    both = old.withColumn("_p", F.lit(1)).alias("o").join(
        new.withColumn("_p", F.lit(1)).alias("n"), key, "full_outer")
    old_present = F.col("o._p").isNotNull()
    new_present = F.col("n._p").isNotNull()
    differs = ~_same_image(columns, "o", "n")
    is_update = old_present & new_present & differs
    deletes = both.where((old_present & ~new_present) | is_update).select(
        key, *[F.col(f"o.{c}").alias(c) for c in columns],
        F.lit(DELETE).alias("_action"), is_update.alias("_is_update"))
    inserts = both.where((~old_present & new_present) | is_update).select(
        key, *[F.col(f"n.{c}").alias(c) for c in columns],
        F.lit(INSERT).alias("_action"), is_update.alias("_is_update"))
    return deletes.unionByName(inserts)


# Versions whose changes of one key are ordered together.
VERSIONS_PER_BLOCK = 1024


def with_adjacent_changes(changes: DataFrame, key: str, carry: Sequence[str]) -> DataFrame:
    """Distinct change rows with ``_previous`` and ``_next`` of the same key, in
    (version, DELETE before INSERT) order."""
    rows = distinct_changes(changes, key).withColumn("_rank", action_rank(F.col("_action")))
    block = F.floor(F.col("_version") / VERSIONS_PER_BLOCK)
    return with_neighbours(rows, [key], block, ["_version", "_rank"], carry).drop("_rank")


def validity_history(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per INSERT image with ``valid_from`` and ``valid_to``.

    ``valid_to`` is the time of the key's next change row after the INSERT,
    NULL while it is still current.
    """
    return with_adjacent_changes(changes, key, ["_changed_at"]).where(F.col("_action") == INSERT).select(
        key, *columns, F.col("_changed_at").alias("valid_from"),
        F.col("_next._changed_at").alias("valid_to"), F.col("_next").isNull().alias("is_current"))


def image_intervals(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per known image of a key, with the versions and times it held.

    An INSERT starts its image, and the key's next change row ends it. A DELETE
    that does not directly follow an INSERT ends an image from before the
    recorded history, whose start is NULL.
    """
    rows = with_adjacent_changes(changes, key, ["_version", "_changed_at", "_action"])
    starts = F.col("_action") == INSERT
    unknown_start = ~starts & ~F.coalesce(F.col("_previous._action") == INSERT, F.lit(False))
    return rows.where(starts | unknown_start).select(
        key, *columns,
        F.when(starts, F.col("_version")).alias("from_version"),
        F.when(starts, F.col("_next._version")).otherwise(F.col("_version")).alias("to_version"),
        F.when(starts, F.col("_changed_at")).alias("valid_from"),
        F.when(starts, F.col("_next._changed_at")).otherwise(F.col("_changed_at")).alias("valid_to"),
        (starts & F.col("_next").isNull()).alias("is_current"))


def sequence_violations(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Change rows that contradict the replayed state.

    The state before a change row is decided by the key's previous row alone
    (present with its image after an INSERT, absent otherwise), so each check
    needs only the previous row in (version, DELETE before INSERT) order,
    plus a count of actions per (key, version) for unpaired update halves.
    """
    rows = distinct_changes(changes, key)
    prev = with_adjacent_changes(changes, key, ["_action", *columns])
    present = F.coalesce(F.col("_previous._action") == INSERT, F.lit(False))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_previous.{c}"))
    kinds = F.array(
        F.when((F.col("_action") == DELETE) & ~present, F.lit("DELETE_ABSENT")),
        F.when((F.col("_action") == INSERT) & present, F.lit("INSERT_PRESENT")),
        F.when((F.col("_action") == DELETE) & present & ~same, F.lit("STALE_IMAGE")),
    )
    state_checks = prev.select(key, "_version", "_action",
                               F.explode(kinds).alias("violation")).where(
        F.col("violation").isNotNull())
    actions = rows.groupBy(key, "_version").agg(
        F.count_if(F.col("_action") == INSERT).alias("_ins"),
        F.count_if(F.col("_action") == DELETE).alias("_del"))
    unpaired = rows.where(F.col("_is_update")).join(actions, [key, "_version"]).where(
        ((F.col("_action") == INSERT) & (F.col("_del") == 0))
        | ((F.col("_action") == DELETE) & (F.col("_ins") == 0))
    ).select(key, "_version", "_action", F.lit("UNPAIRED_UPDATE").alias("violation"))
    return state_checks.unionByName(unpaired)
