"""Quality rules, and an isolation forest over their statistics.

Every text gets the statistics that quality rules look at: words, symbols,
repeated lines and passages, capitals, punctuation. A text fails outright when it
has few words or mostly repeats itself. All others are judged by an isolation
forest: its trees split the space of the statistics at random places until each
training row stands alone, and a text that is set apart after few splits is unlike them.

The trees are grown from documents labelled as good, at most about
:data:`SAMPLE` of them; each tree sees :data:`TREE_ROWS`. The score above which a
text is dropped comes from all labelled rows: it is the one that tells good from
bad rows best, counting a lost good row :data:`GOOD_WEIGHT` times.

NULL texts are empty and fail. Without any good row there is no forest, and
without any bad row no threshold: then only the outright rules drop texts. Rows
without an id, or whose id has no label, are judged but teach nothing. Rows that
repeat an id are each judged by their own text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.batches import map_rows
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

MIN_WORDS = 50
MAX_REPEATED = 50       # per cent of the words that may stand in repeated passages
WINDOW = 3              # words of a passage

SAMPLE = 50_000
TREES = 100
TREE_ROWS = 1024
DEPTH = 12              # splits on a path, at most
GOOD_WEIGHT = 20
STEPS = 10_000          # a score is rounded to this many steps for the threshold
SEED = 29

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["words", "word_length", "symbols", "dup_lines", "repeated", "distinct", "capitals", "marks", "digits"]

SPACE = b" \t\n\x0b\x0c\r"
SYMBOL = b"#*$%&|<>"
CAPITAL = bytes(range(65, 91))
DIGIT = bytes(range(48, 58))
MARK = b"!?;:=_~^@+/\\{}[]()"


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a run of WINDOW words that occurs twice or more."""
    runs = list(zip(*(words[i:] for i in range(WINDOW))))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    total = end = 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            total += i + WINDOW - max(i, end)
            end = i + WINDOW
    return total


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The :data:`COUNTS` and :data:`SHARES` of a text."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(SPACE)]

    def count(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    n, chars, symbols = len(words), len(text) - count(SPACE), count(SYMBOL)
    repeated, dup_lines = repeated_words(words), len(lines) - len(set(lines))
    each, letters = max(n, 1), max(chars, 1)
    shares = [symbols / letters, dup_lines / max(len(lines), 1), repeated / each, len(set(words)) / each,
              count(CAPITAL) / letters, count(MARK) / letters, count(DIGIT) / letters]
    return [n, chars, symbols, dup_lines, repeated], [log1p(n), log1p(chars / each), *map(sqrt, shares)]


class Forest:
    """Isolation trees, each an array of nodes: statistic (-1: leaf), place of the split, path length of a leaf.

    The children of node i are 2i+1 and 2i+2. A node covers a box, at the root that
    from ``low`` to ``high``, and is split anywhere in its box. So what lies outside the
    training rows is set apart early, even by a statistic that is the same in all of them.
    """

    def __init__(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = SEED):
        rng = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(rows))
        shape = (TREES, 2 ** (DEPTH + 1) - 1)
        self.feature, self.split = np.full(shape, -1, np.int8), np.zeros(shape, np.float32)
        self.length = np.zeros(shape, np.float32)
        self.usual = max(self.rest(size), 1.0)
        for tree in range(TREES):
            self._grow(tree, 0, 0, rows[rng.choice(len(rows), size, replace=False)], low, high, rng)

    @staticmethod
    def rest(n: int) -> float:
        """The mean number of further splits that would set n rows apart."""
        return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
              rng: np.random.Generator) -> None:
        wide = np.flatnonzero(high > low)
        if depth == DEPTH or len(rows) < 2 or not len(wide):
            self.length[tree, node] = depth + self.rest(len(rows))
            return
        k = rng.choice(wide)
        at = np.float32(rng.uniform(low[k], high[k]))
        self.feature[tree, node], self.split[tree, node] = k, at
        left, own = rows[:, k] <= at, np.arange(len(low)) == k
        self._grow(tree, 2 * node + 1, depth + 1, rows[left], low, np.where(own, at, high), rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~left], np.where(own, at, low), high, rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1 per row; the fewer splits set it apart, the higher."""
        trees = np.arange(TREES)[:, None]
        node = np.zeros((TREES, len(rows)), int)
        for _ in range(DEPTH):
            k = self.feature[trees, node]
            right = rows[np.arange(len(rows)), k] > self.split[trees, node]
            node = np.where(k < 0, node, 2 * node + 1 + right)
        return 2.0 ** (-self.length[trees, node].mean(axis=0) / self.usual)


def measure(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, the counts, ``shares``, base_failed) of each row's ``text``."""

    def start():
        def each(key, text):
            counts, shares = statistics(text)
            yield key, *counts, shares, counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED * counts[0]
        return each

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, "text"), f"{id_col} {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)
                    + ", shares array<double>, base_failed boolean", start)


def grow(good: DataFrame, measured: DataFrame) -> Forest | None:
    """A forest of the rows of ``good`` (shares), or None if there are none.

    Its box is that of all ``measured`` rows.
    """
    share = min(1.0, SAMPLE / max(1, good.count()))
    picked = F.pmod(F.xxhash64("shares", F.lit(SEED)), F.lit(1_000_000)) < share * 1_000_000
    rows = sorted(r.shares for r in good.where(picked).select("shares").collect())
    if not rows:
        return None
    ends = measured.agg(*(f(F.col("shares")[i]) for f in (F.min, F.max) for i in range(len(SHARES)))).first()
    return Forest(np.array(rows), *np.array(ends).reshape(2, -1))


def with_scores(measured: DataFrame, forest: Forest | None) -> DataFrame:
    """``measured`` with column ``anomaly``, NULL without a forest."""
    if forest is None:
        return measured.withColumn("anomaly", F.lit(None).cast("double"))
    shared = measured.sparkSession.sparkContext.broadcast(forest)      # TREES trees of bounded depth

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            rows = batch.column("shares").flatten().to_numpy().reshape(-1, len(SHARES))
            yield batch.append_column("anomaly", pa.array(forest.scores(rows), pa.float64()))

    return measured.mapInArrow(run, StructType([*measured.schema, StructField("anomaly", DoubleType())]))


def threshold(scored: DataFrame) -> float | None:
    """The score that parts the labelled rows of ``scored`` (anomaly, good) best, or None."""
    rows = (scored.where("anomaly IS NOT NULL AND good IS NOT NULL")
            .groupBy(F.ceil(F.col("anomaly") * STEPS).alias("step"))
            .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
            .orderBy(F.desc("step")).collect())                       # STEPS rows at most
    gain, most, best = 0, 0, None
    for row in rows:
        gain += row.bad - GOOD_WEIGHT * row.good
        if gain > most:
            most, best = gain, (row.step - 1) / STEPS
    return best


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """:func:`measure` with ``anomaly`` and ``kept`` for each row of ``docs``.

    ``labels`` holds the id and ``quality`` (1: good, 0: bad).
    """
    measured = overwrite(measure(docs, id_col), run_dir(docs.sparkSession, "quality-rules"))
    known = labels.where("quality IS NOT NULL").groupBy(id_col).agg((F.min("quality") == 1).alias("good"))
    rated = measured.where(~F.col("base_failed")).join(known, id_col)
    forest = grow(rated.where("good"), measured)
    most = threshold(with_scores(rated, forest))
    fits = F.lit(True) if most is None else F.col("anomaly") <= most
    return with_scores(measured, forest).withColumn("kept", ~F.col("base_failed") & fits)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    found = judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
