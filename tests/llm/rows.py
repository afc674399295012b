"""Small made-up tables for the tests."""

import random

import pyarrow as pa

SYLLABLES = {"en": "the ing and tion er ou sh".split(), "de": "sch ung ein ver keit zu ß".split(),
             "es": "ción que los ñ ar mente por".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, sources=None, langs=None, ids=None):
    """Documents with a column whose name also occurs inside the operators."""
    n = len(texts)
    return spark.createDataFrame(pa.table({
        "doc_id": pa.array(ids or range(n), pa.int64()), "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * n, pa.string()), "source": pa.array(sources or [None] * n, pa.string()),
        "n_chars": pa.array([len(t or "") for t in texts], pa.int64()),
        "bucket": pa.array([7] * n, pa.int64()), "repeats": pa.array([7] * n, pa.int64()),
        "taken_id": pa.array([7] * n, pa.int64())}))
