"""Finding benchmark items inside documents.

A document is contaminated when one of its windows is the same as a benchmark
item in most of its text. Texts are lower-cased (A-Z only) and cut into words at
ASCII white space; shingles are runs of five words. A window has as many
shingles as the item it is compared with; a document that is shorter than the
item is one window as a whole.

Each item and window gets a 64-bit SimHash of its shingles. The fingerprint is
cut into eight blocks; a window within :data:`MAX_BITS` bits of an item differs
from it in at most two bits of some block, so looking up each block in a table
of all values that close finds every such item. The similarity of each
candidate is then computed exactly: shingles weighted by how often they occur,
common weight over total weight. Windows that hold too few shingles of any item
to reach the threshold get no fingerprint.

Benchmark texts are sent to the tasks in portions of :data:`PORTION` characters
or one item, so a benchmark of any size is compared as a whole. Items of fewer than
five words have no shingle, and common words would be found everywhere: they match a
document that has them as a whole line, word for word. NULL texts and texts without
a word match nothing. Repeated items and rows are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.batches import map_rows
from tessera.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
MAX_BITS = 23           # eight blocks, at most two differing bits in one of them
PORTION = 8_000_000     # characters of benchmark text compared in one pass

_CLOSE = np.array([v for v in range(256) if v.bit_count() <= MAX_BITS // 8], np.uint8)


def lower_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each run of five words, in order."""
    words = lower_words(text)
    return combined(np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words)))


def combined(each: np.ndarray) -> np.ndarray:
    """The shingle hashes of the words with the hashes ``each``."""
    if len(each) < WORDS:
        return np.empty(0, np.uint64)
    out = np.zeros(len(each) - WORDS + 1, np.uint64)
    for i in range(WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + each[i: i + len(out)]
    return out ^ (out >> np.uint64(32))


def window_prints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash (as 8 bytes) of the ``size`` hashes from each of ``starts``, which ascend."""
    out = np.empty((len(starts), 8), np.uint8)
    # Windows that lie close together share one running sum of bits.
    for run in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) > size) + 1):
        low, high = starts[run[0]], starts[run[-1]] + size
        bits = np.unpackbits(hashes[low:high].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
        sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
        at = starts[run] - low
        out[run] = np.packbits((sums[at + size] - sums[at]) * 2 > size, axis=1)
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Common over total weight of two lists of shingles, weighted by their counts."""
    x, nx = np.unique(a, return_counts=True)
    y, ny = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = int(np.minimum(nx[i], ny[j]).sum())
    return common / (len(a) + len(b) - common)


class Items:
    """One portion of a benchmark, ready to be searched for in texts."""

    def __init__(self, ids: list, texts: list[str | None]):
        found = [(i, h) for i, h in zip(ids, map(shingle_hashes, texts)) if len(h)]
        self.short: dict[tuple[bytes, ...], list] = {}      # items without a shingle, by their words
        for i, text in zip(ids, texts):
            words = lower_words(text)
            if 0 < len(words) < WORDS:
                self.short.setdefault(tuple(words), []).append(i)
        self.ids, self.hashes = [i for i, _ in found], [h for _, h in found]
        # Hashes of the items' words. A shingle with any other word is in no item.
        self.vocabulary = {w: xxh64_intdigest(w, 0) for text in texts for w in lower_words(text)}
        self.known = np.unique(np.concatenate(self.hashes)) if found else np.empty(0, np.uint64)
        # A quick first look: which leading 20 bits occur among the known shingles.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.known >> np.uint64(44)).astype(np.int64)] = True
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, list[np.ndarray]]] = {}
        for size in sorted({len(h) for h in self.hashes}):
            own = np.array([k for k, h in enumerate(self.hashes) if len(h) == size])
            prints = np.concatenate([window_prints(self.hashes[k], np.array([0]), size) for k in own])
            # For each block: pairs (block value, item) of all values close enough to an item's.
            tables = []
            for block in range(8):
                near = (prints[:, block, None] ^ _CLOSE).astype(np.int64)
                tables.append(np.sort((near << 32 | np.arange(len(own))[:, None]).ravel()))
            self.by_size[size] = own, prints, tables

    def matches(self, text: str | None) -> list[tuple]:
        """(item id, similarity, first word, words) of the best window of each item found."""
        return self._long_matches(text) + (self._short_matches(text) if self.short else [])

    def _short_matches(self, text: str | None) -> list[tuple]:
        first, found = 0, {}
        for line in (text or "").split("\n"):
            words = tuple(lower_words(line))
            if words in self.short:
                found.setdefault(words, first)
            first += len(words)
        return [(i, 1.0, first, len(words)) for words, first in found.items() for i in self.short[words]]

    def _long_matches(self, text: str | None) -> list[tuple]:
        words = lower_words(text)
        hashes = combined(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words)))
        maybe = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(maybe) or not len(self.known):
            return []
        at = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        hits = np.zeros(len(hashes) + 1, np.int64)
        hits[maybe[self.known[at] == hashes[maybe]] + 1] = 1
        hits = np.cumsum(hits)
        best: dict[int, tuple] = {}
        exact = False       # are all words hashed, or only those of the items?
        for size, (own, prints, tables) in self.by_size.items():
            width = min(size, len(hashes))
            # common / (size + width - common) >= SIMILARITY needs this many known shingles
            least = (size + width) * SIMILARITY / (1 + SIMILARITY) - 1e-9
            if least > width:
                break       # this item and all longer ones are too long for the text
            starts = np.flatnonzero(hits[width:] - hits[:-width] >= least)
            if not len(starts):
                continue
            if not exact:
                hashes, exact = shingle_hashes(text), True
            found = window_prints(hashes, starts, width)
            for w, k in self._candidates(found, prints, tables):
                alike = similarity(hashes[starts[w]: starts[w] + width], self.hashes[own[k]])
                if alike >= SIMILARITY and alike > best.get(own[k], (0,))[0]:
                    best[own[k]] = alike, int(starts[w]), width + WORDS - 1
        return [(self.ids[k], *found) for k, found in sorted(best.items())]

    @staticmethod
    def _candidates(found: np.ndarray, prints: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """(window, item) pairs within MAX_BITS bits."""
        pairs = []
        for block, table in enumerate(tables):
            value = found[:, block].astype(np.int64) << 32
            low, high = np.searchsorted(table, value), np.searchsorted(table, value + (1 << 32))
            n = high - low
            window = np.repeat(np.arange(len(found)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
            pairs.append(window << 32 | (table[at] & 0xFFFFFFFF))
        pairs = np.unique(np.concatenate(pairs))
        window, item = pairs >> 32, pairs & 0xFFFFFFFF
        away = np.bitwise_count(found[window] ^ prints[item]).sum(axis=1)
        return np.stack((window, item), axis=1)[away <= MAX_BITS]


def portions(benchmark: DataFrame) -> Iterator[Items]:
    """The items of ``benchmark`` (item_id, text), at most PORTION characters at a time."""
    sized = benchmark.where("text IS NOT NULL")
    parts = 1 + (sized.agg(F.sum(F.length("text"))).first()[0] or 0) // PORTION
    for part in range(parts):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select(
            "item_id", "text").toArrow()
        yield Items(rows.column("item_id").to_pylist(), rows.column("text").to_pylist())


def contaminations(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: id, item_id, similarity, first_word (position of the best window,
    from 0) and n_words (its length).
    """
    context = docs.sparkSession.sparkContext
    kind, item = docs.schema[id_col].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for items in portions(benchmark):
        shared = context.broadcast(items)

        def start(shared=shared):
            items = shared.value

            def each(key, text):
                for match in items.matches(text):
                    yield key, *match
            return each

        rows = map_rows(docs.select(id_col, "text"), f"{id_col} {kind}, item_id {item}, similarity double, "
                        "first_word bigint, n_words bigint", start)
        found = rows if found is None else found.unionByName(rows)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminations(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    for items in portions(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                yield batch.filter(pa.array([not items.matches(t.as_py()) for t in batch.column("text")],
                                            pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
