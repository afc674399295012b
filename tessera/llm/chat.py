"""Repairing the roles of conversations at the lowest cost, then rendering them.

A legal conversation is an optional system turn, then user and assistant turns
by turns, and ends with the assistant. Each turn of a conversation is kept,
given another role, or merged into the turn before it, and an empty turn may be
put in first; every such repair has a price. Dynamic programming over the legal
states finds the cheapest repairs. Ties go to the choice that comes first in
:func:`choices`.

Turns are ordered by turn number (NULL first), then role and text; exact
repeats of a row count once. Roles are compared without case or outer white
space; NULL and unknown roles must be given a role. NULL texts are empty.

A conversation of up to :data:`PART` turns is one row, whatever its turn numbers
are. A longer one is cut into parts of about that many turns, by their place in the conversation
and never inside a turn number. The cheapest cost of getting from any state to any
other is computed per part, which is all that is needed to choose the states at the
cuts; then each part is repaired on its own. So a conversation of any length is
spread over many tasks, and its rendered parts, joined in order, are what one pass
would give.

Without turns there are no rows. Turns without a conv_id form one conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sequence import with_running_sum
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

PART = 4096

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)                               # the role of the turn before
NEXT = {START: (USER, SYSTEM), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL = 1, 2, 3                                        # prices
NEVER = 1 << 40


def choices(state: int, role: int) -> Iterator[tuple[int, int, tuple[int, ...], bool]]:
    """(cost, next state, empty turns put in first, merged?) for a turn of ``role`` (0: unknown)."""
    for new in NEXT[state]:
        yield (0 if new == role else RELABEL), new, (), False
    if state != START:
        yield MERGE + (0 if state == role else RELABEL), state, (), True
    for empty in NEXT[state]:
        for new in NEXT[empty]:
            yield INSERT + (0 if new == role else RELABEL), new, (empty,), False


ENDING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}   # empty turns at the end


def cheapest(roles: list[int], state: int) -> tuple[list[int], list[list]]:
    """From ``state``: the cost of ending in each state, and for each turn how each state was reached."""
    costs, steps = [0 if s == state else NEVER for s in range(4)], []
    for role in roles:
        best, came = [NEVER] * 4, [None] * 4
        for old in range(4):
            if costs[old] < NEVER:
                for price, new, empty, merged in choices(old, role):
                    if costs[old] + price < best[new]:
                        best[new], came[new] = costs[old] + price, (old, empty, merged)
        costs = best
        steps.append(came)
    return costs, steps


def path(costs: list[list[list[int]]]) -> tuple[list[int], int]:
    """The states at the cuts between parts, and the total cost.

    ``costs[part][a][b]`` is the cost of getting from state a to b.
    """
    best, back = [0, NEVER, NEVER, NEVER], []
    for part in costs:
        found = [min((best[a] + part[a][b], a) for a in range(4)) for b in range(4)]
        best = [min(cost, NEVER) for cost, _ in found]
        back.append([a for _, a in found])
    total, last = min((best[s] + INSERT * len(ENDING[s]), s) for s in range(4))
    states = [last]
    for came in reversed(back):
        states.append(came[states[-1]])
    return states[::-1], total


def open_turn(state: int, role: int) -> str:
    return ("<|im_end|>\n" if state != START else "") + f"<|im_start|>{ROLES[role - 1]}\n"


def render(roles: list[int], texts: list[str], state: int, end: int, last: bool) -> tuple[str, int]:
    """The rendered turns of one part, and how many turns were changed or put in."""
    _, steps = cheapest(roles, state)
    taken = []
    for came in reversed(steps):
        taken.append((end, *came[end]))
        end = came[end][0]
    out, changed = [], 0
    for (new, old, empty, merged), role, text in zip(reversed(taken), roles, texts):
        for turn in empty:
            out.append(open_turn(old, turn))
            old = turn
        out.append("\n\n" if merged else open_turn(old, new))
        out.append(text)
        changed += len(empty) + (merged or new != role)
        state = new
    if last:
        for turn in ENDING[state]:
            out.append(open_turn(state, turn))
            state, changed = turn, changed + 1
        out.append("<|im_end|>\n")
    return "".join(out), changed


def by_part(rows: DataFrame, schema: str, work: Callable[[tuple, list[tuple]], tuple]) -> DataFrame:
    """One output row per (conv_id, part); only one part is held at a time.

    ``work`` gets the key and the part's rows, in order, without their key.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, done = None, [], []
        for batch in batches:
            for conv, part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv, part) != key:
                    if held:
                        done.append(work(key, held))
                    key, held = (conv, part), []
                held.append(tuple(row))
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])
                done = []
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, work(key, held)))])

    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "part", "turn", "role", "text") if c in rows.columns]
    return rows.repartition("conv_id", "part").sortWithinPartitions(*order).mapInArrow(run, schema)


def with_parts(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn and more) with column ``part``, from 0, by their place in the conversation.

    Turns are counted per turn number first, and only conversations of more than
    :data:`PART` turns are looked at any further.
    """
    folder = run_dir(turns.sparkSession, "chat")
    turns = turns.withColumn("conv", F.struct("conv_id"))       # equal for NULL, too
    counts = overwrite(turns.groupBy("conv", "turn").count(), f"{folder}/counts")
    long = counts.groupBy("conv").agg(F.sum("count").alias("turns")).where(F.col("turns") > PART)
    # Blocks of neighbouring turns, so that no task has to order a long conversation alone.
    blocks = overwrite(counts.join(long, "conv", "left_semi").repartitionByRange("conv", "turn")
                       .withColumn("block", F.spark_partition_id()), f"{folder}/blocks")
    parts = with_running_sum(blocks, ["conv"], F.col("block"), ["turn"], F.col("count")).select(
        F.col("conv").alias("part_conv"), F.col("turn").alias("part_turn"),
        F.floor((F.col("_running") - F.col("count")) / PART).alias("part"))
    return turns.join(parts, (F.col("conv") == F.col("part_conv")) & F.col("turn").eqNullSafe(F.col("part_turn")), "left"
                      ).drop("conv", "part_conv", "part_turn").withColumn("part", F.coalesce("part", F.lit(0)))


def repair(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as rendered conversations.

    Returns conv_id, part (from 0), text, cost (of the whole conversation) and
    changes (in the part).
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    role = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role"))), F.lit(0)).cast("int")
    rows = with_parts(turns.select("conv_id", "turn", "role", "text").distinct()).select(
        "conv_id", "part", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def crossing(key, held):
        return *key, [cheapest([r for _, r in held], s)[0] for s in range(4)]

    costs = by_part(rows.select("conv_id", "part", "turn", "role"),
                    f"conv_id {kind}, part bigint, costs array<array<bigint>>", crossing)

    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, parts in zip(*(c.to_pylist() for c in batch.columns)):
                states, total = path([p["costs"] for p in parts])
                out += [{"cut_conv": conv, "cut_part": p["part"], "number": i, "entry": states[i],
                         "leave": states[i + 1], "last": i + 1 == len(parts), "cost": total}
                        for i, p in enumerate(parts)]
            if out:
                yield pa.RecordBatch.from_pylist(out)

    states = overwrite(
        costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
        .mapInArrow(cuts, f"cut_conv {kind}, cut_part bigint, number bigint, entry bigint, leave bigint, "
                          "last boolean, cost bigint"), run_dir(turns.sparkSession, "chat"))

    def rendered(key, held):
        _, _, _, number, entry, leave, last, cost = held[0]
        text, changed = render([h[1] for h in held], [h[2] for h in held], entry, leave, last)
        return key[0], number, text, cost, changed

    return by_part(rows.join(states, F.col("conv_id").eqNullSafe(F.col("cut_conv")) & (F.col("part") == F.col("cut_part")))
                   .drop("cut_conv", "cut_part"),
                   f"conv_id {kind}, part bigint, text string, cost bigint, changes bigint", rendered)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, repaired and rendered."""
    return repair(read_table(spark, folder, "conversations"))
