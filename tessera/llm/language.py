"""Language identification for texts that may mix several languages.

Each language is a distribution over hashed character trigrams, counted over
all labelled training texts. A document is a mixture of languages:
expectation-maximisation estimates their proportions, and languages leave the
mixture as long as that lowers the penalised negative log-likelihood (each
language costs :data:`PENALTY` times the logarithm of the text's length). The
prediction is the language with the largest proportion, the score its share.

Texts that are NULL or hold no letter are ``und`` with score 0. Training rows
with a NULL text or language are ignored. Without any training row every text
is ``und``. Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_rows
from tessera.sources.tables import read_table

BUCKETS = 1 << 14       # hashed trigrams; bounds the model at this many numbers per language
SMOOTHING = 0.1         # added to each trigram count
PENALTY = 4.0           # cost of one more language, times log(trigrams)
STEPS = 30              # at most this many estimation steps for one language set
MAX_NOISE = 0.8         # of a text that is kept; short texts of rare words may hold much
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Per code point: is it a letter?"""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts per bucket of the trigrams of letters and word ends; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return None
    # Anything that is no letter counts as one space, however long it is.
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    codes = np.where(letters, codes, 32)[kept].astype(np.uint64)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    keys = (codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]
    keys *= np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((keys >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)


def train(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Trigram probabilities of each language, from columns ``text`` and ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                found = trigram_counts(text.as_py())
                if found is not None:
                    name = lang.as_py()
                    sums[name] = sums[name] + found if name in sums else found
        for name, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(counts[used], pa.int64())], ["lang", "bucket", "n"])

    rows = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs, buckets, n = (rows.column(i).to_numpy() for i in range(3))
    model = {}
    for name in sorted(set(langs)):
        own = langs == name
        counts = np.full(BUCKETS, SMOOTHING)
        counts[buckets[own]] += n[own]
        model[name] = counts / counts.sum()
    return model


def mixture(counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Proportions of the languages (columns of ``table``) in one text.

    ``counts`` holds the trigram counts per bucket. Languages left out of the
    selected set have proportion 0.
    """
    used = np.flatnonzero(counts)
    n, p = counts[used].astype(float), table[used]
    total, kept = n.sum(), np.arange(table.shape[1])

    def fit(p: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, float]:
        for _ in range(STEPS if len(share) > 1 else 0):
            new = share * ((n / (p @ share)) @ p) / total
            moved, share = np.abs(new - share).max(), new
            if moved < 1e-3:
                break
        return share, float(n @ np.log(p @ share))

    share, fitted = fit(p, np.full(len(kept), 1 / len(kept)))
    while len(kept) > 1:
        rest = np.arange(len(kept)) != len(kept) - 1 - np.argmin(share[::-1])
        less, worse = fit(p[:, rest], share[rest] / max(share[rest].sum(), 1e-300))
        if fitted - worse > PENALTY * np.log(total + 1):
            break
        p, kept, share, fitted = p[:, rest], kept[rest], less, worse
    out = np.zeros(table.shape[1])
    out[kept] = share
    return out


def identify(docs: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id") -> DataFrame:
    """(id, lang_pred, score, languages) of each row's ``text``.

    ``languages`` lists the selected languages with their proportions.
    """
    names = sorted(model)
    table = np.stack([model[k] for k in names], axis=1) if names else None
    shared = docs.sparkSession.sparkContext.broadcast(table)  # BUCKETS numbers per language

    def start():
        table = shared.value

        def each(key, text):
            counts = trigram_counts(text) if table is not None else None
            if counts is None:
                yield key, UNKNOWN, 0.0, []
                return
            share = mixture(counts, table)
            best = int(np.argmax(share))
            yield key, names[best], min(1.0, float(share[best])), [
                {"lang": names[i], "share": float(share[i])} for i in np.flatnonzero(share)]

        return each

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, "text"),
                    f"{id_col} {kind}, lang_pred string, score double, "
                    "languages array<struct<lang:string,share:double>>", start)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the rows that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is mostly in known languages, one or several.

    Learns from the rows with a language that are not held out. Beside the languages,
    the mixture of each text may hold noise, in which all trigrams are equally likely.
    Texts without a letter go, and so do those of which noise makes up more than
    :data:`MAX_NOISE`. If no row has a language, nothing can be told and all rows stay.
    """
    model = train(docs.where(~held_out()))
    if not model:
        return docs
    table = np.stack([*(model[k] for k in sorted(model)), np.full(BUCKETS, 1 / BUCKETS)], axis=1)
    shared = docs.sparkSession.sparkContext.broadcast(table)  # BUCKETS numbers per language

    def known(text: str | None) -> bool:
        counts = trigram_counts(text)
        return counts is not None and mixture(counts, shared.value)[-1] <= MAX_NOISE

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(t.as_py()) for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
