import hashlib
import random

import pyarrow as pa
from xxhash import xxh64_intdigest

from tests.llm.rows import documents, prose
from tessera.llm import exact_dedup, simhash


def naive_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    """Smallest id reachable from each id, over all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            low = min(label[j] for j, b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_fingerprint_follows_its_definition():
    rng = random.Random(1)
    for text in [None, "", " \n\t", "One", "one TWO three", "a b c d", "a a a a a a a", "Äpfel ÄPFEL x y z",
                 *(prose(rng, "de", n) for n in (5, 40, 3000))]:
        assert simhash.fingerprint(text) & (1 << 64) - 1 == naive_fingerprint(text)


def test_components_match_all_pairs_with_sliced_shards(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    centre = rng.getrandbits(64)
    for i in range(240):        # a dense group and a few chains around it
        near = centre if i < 160 else prints[rng.randrange(len(prints))]
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            near ^= 1 << bit
        prints.append(near)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(dict.fromkeys(prints))]
    table = spark.createDataFrame(pa.table({"id": [i for i, _ in rows], "fp": [p for _, p in rows]}))
    want = brute_components(rows, 4)
    for tree_size in (1024, 16):
        got = {r.id: r.component for r in simhash.components(table, 4, tree_size).collect()}
        assert got == want


def test_near_duplicates_keep_one_row_each(spark):
    rng = random.Random(4)
    long = prose(rng, "en", 4000)
    texts = [prose(rng, "en", 60), None, long, "", long + " more", prose(rng, "de", 50), long, "short", None]
    ids = [4, 9, 5, 3, 8, 1, 5, 2, None]
    docs = documents(spark, texts, ids=ids)
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 2, 3, 4, 5]
    assert simhash.keep_representatives(docs.limit(0)).count() == 0


def test_exact_groups_match_a_dictionary(spark):
    rng = random.Random(5)
    start = prose(rng, "en", 100)       # longer than the prefix that is hashed first
    texts = [start + end for end in ("a", "b", "a", "ab", "b", "a")] + [None, "", " ", "x", "Ä", "Ä", "x" * 200_000]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    docs = documents(spark, texts)
    every = exact_dedup.duplicate_groups(docs, every_digest=True).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in every} == want
    assert all(r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in every)
    needed = exact_dedup.duplicate_groups(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in needed} == want
    assert {r.doc_id for r in needed if r.text_sha256} == {0, 1, 2, 4, 5, 6, 7, 10, 11}
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0
