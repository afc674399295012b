"""Quality rules, whitening and the filter audit against plain Python versions."""

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from tests.llm.rows import documents, prose
from tessera.llm import filter_audit, quality_forest, whitening


def labels(spark, rows):
    """(doc_id, quality, toxic) and a column that documents have, too."""
    ids, quality, toxic = zip(*rows)
    return spark.createDataFrame(pa.table({
        "doc_id": pa.array(ids, pa.int64()), "quality": pa.array(quality, pa.int32()),
        "toxic": pa.array(toxic, pa.int32()), "text": pa.array(["x"] * len(ids))}))


def counts(text):
    """Statistics of a text, looking at one position after the other."""
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_rule_statistics_and_anomalies(spark):
    rng = random.Random(1)
    good = [prose(rng, rng.choice(["en", "de"]), rng.randint(60, 300)) for _ in range(150)]
    bad = [" ".join(w + "###" for w in prose(rng, "en", 100).split()) for _ in range(20)]
    odd = [None, "", " \n\x0b\t", "a b c a b c a", "one line\none line\n\none line\r\n", "ß ß\x1fß <b> | ",
           "again and " * 40, prose(rng, "es", 20_000)]
    texts = good + bad + odd
    docs = documents(spark, texts)
    marks = labels(spark, [(i, 1, 0) for i in range(100)] + [(i, 0, 0) for i in range(150, 160)] + [(None, 1, 0), (9, None, 1)])
    found = {r.doc_id: r for r in quality_forest.judge(docs, marks).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        got = found[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == counts(text)
        assert got.base_failed == (got.n_words < 50 or 100 * got.n_repeat_words > 50 * got.n_words)
        assert not (got.base_failed and got.kept)
    assert all(found[i].kept for i in range(100))
    assert sum(found[i].kept for i in range(100, 150)) >= 48        # never seen in training
    assert not any(found[i].kept for i in range(150, 170))
    unlabelled = quality_forest.judge(docs, marks.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)
    assert quality_forest.judge(docs.limit(0), marks).count() == 0


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 40)) * np.geomspace(30, 0.5, 40)).tolist()
    vectors += vectors[:50] + [None, [], [1.0] * 39, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [None] + [0.0] * 39]
    rows = spark.createDataFrame(pa.table({
        "vec_id": pa.array(range(len(vectors)), pa.int64()), "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "x": pa.array(["clash"] * len(vectors)), "n": pa.array([1] * len(vectors))}))
    got = whitening.whiten(rows).orderBy("vec_id", "component").toPandas()
    x = np.floor(np.array(vectors[:450]) * 64).astype(np.int64) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    white = got.whitened.to_numpy().reshape(450, 16)
    assert np.abs(white * np.sign((white * want).sum(axis=0)) - want).max() < 1e-7
    assert (got.deviation.to_numpy()[::16] == ((n * x - sums)**2).sum(axis=1)).all() and set(got.n) == {n}
    assert np.allclose(got.explained[:16], values[:16] / values.sum(), rtol=1e-9) and got.identity_error.max() < 1e-9
    assert whitening.whiten(rows.where("vec_id >= 450 AND vec_id != 452")).count() == 0


def test_whitening_of_few_dimensions_and_equal_vectors(spark):
    flat = spark.createDataFrame([(i, [float(i % 7), 2.0 * (i % 7), 3.0]) for i in range(40)], "vec_id long, embedding array<double>")
    rows = whitening.whiten(flat).collect()
    assert len(rows) == 40 and {r.component for r in rows} == {1} and abs(rows[0].explained - 1) < 1e-9
    assert whitening.whiten(flat.where("vec_id % 7 = 3")).count() == 0
    assert whitening.whiten(flat.limit(0)).count() == 0
    x = np.array([[2**33 * 64, 0], [5, 7]])
    assert whitening.deviation(x, 3, [10, 20]) == [None, 26]


def test_filter_audit_follows_every_order(spark):
    rng = random.Random(3)
    texts = [prose(rng, "en", n) for n in rng.choices((20, 60, 90), k=40)]
    texts = [rng.choice([t, t.upper(), t + " #", "a " * 60 + t]) for t in texts]
    texts += texts[:15] + [None, "", None, "ÄÖÜ"]
    sources = [rng.choice(["a", "b", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    marks = [(i, i % 2, i % 3 == 0) for i in range(0, len(texts), 2)] + [(0, 0, 0), (None, 1, 1)]
    want, alive = {}, {}
    for i, text in enumerate(texts):
        text = text or ""
        words = text.split()
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in [t or "" for t in texts[:i]]}
        alive[i] = "".join(k for k, failed in fails.items() if failed)
    for part in ("a", "b", ""):
        own = [i for i, s in enumerate(sources) if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in alive[i]]
                left = [i for i in left if letter not in alive[i]]
                want[part, order, step] = (
                    len(left), len(gone), sum(letter in alive[i] for i in own) - len(gone),
                    sum(alive[i] == letter for i in own), sum(any(m[0] == i and m[1] == 1 for m in marks) for i in gone),
                    sum(any(m[0] == i and m[2] for m in marks) for i in gone))
    rows = filter_audit.audit(docs, labels(spark, [(i, int(q), int(t)) for i, q, t in marks])).collect()
    assert want == {(r.part, r.filter_order, r.step):
                    (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for r in rows}
    for r in rows[::50]:
        letter = r.filter_order[r.step - 1]
        assert r.shapley == sum(v[1] for (p, o, s), v in want.items() if p == r.part and o[s - 1] == letter)
    assert filter_audit.audit(docs.limit(0), labels(spark, [(1, 1, 1)])).count() == 0
