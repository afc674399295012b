import random

from tests.llm.rows import documents, prose
from tessera.llm import decontaminate, language, mixing, sharding


def test_language_of_unseen_and_mixed_texts(spark):
    rng = random.Random(1)
    langs = ["en", "de"] * 60
    docs = documents(spark, [prose(rng, lang, 80) for lang in langs], langs=langs)
    model = language.train(docs)
    odd = documents(spark, [prose(rng, "de", 30), prose(rng, "en", 20_000), None, "", "12 34 !?",
                            prose(rng, "en", 100) + " " + prose(rng, "de", 100)])
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["de", "en", "und", "und", "und"]
    assert {x.lang for x in got[5].languages} == {"de", "en"} and 0.4 < got[5].score < 0.7
    # Random letters, made up for the test
    noise = ["xqzv kkkj zzzq", " ".join("".join(rng.choices("qxzjkvw", k=6)) for _ in range(200))]
    mixed = documents(spark, [*[r.text for r in docs.collect()], *[r.text for r in odd.collect()], *noise],
                      langs=langs + [None] * 8)
    assert {r.doc_id for r in language.keep_identified(mixed).collect()} == {*range(122), 125}
    assert {r.lang_pred for r in language.identify(odd, {}).collect()} == {"und"}
    assert language.keep_identified(docs.limit(0)).count() == 0


def test_texts_in_three_languages_are_kept(spark):
    rng = random.Random(5)
    langs = ["en", "de", "es"] * 40
    mixed = " ".join(prose(rng, lang, 100) for lang in ("en", "de", "es"))
    docs = documents(spark, [*(prose(rng, lang, 80) for lang in langs), mixed, None, "12 34 !?"], langs=[*langs, None, None, None])
    assert {r.doc_id for r in language.keep_identified(docs).collect()} == set(range(121))
    assert language.keep_identified(docs.where("lang IS NULL")).count() == 3      # nothing to learn from


def test_benchmark_items_are_found_like_by_all_windows(spark):
    rng = random.Random(2)
    items = [prose(rng, "en", n) for n in (15, 30, 30, 60)] + [None, "too short here"]
    texts = []
    for i in range(80):
        words = prose(rng, "en", rng.randint(10, 300)).split()
        if i % 2:
            inner = items[i % 4].split()
            if i % 3 == 0:
                inner[rng.choice((0, 1, -1, len(inner) // 2))] = "changed"
            words[5:5] = inner
        texts.append(" ".join(words).upper() if i % 5 == 0 else "\n ".join(words))
    texts += [None, "", items[3] * 500, "Too  short HERE", "one\ntoo short here \ntwo", "it is too short here"]
    short = range(len(texts), len(texts) + 8)       # whole documents, one word shorter than an item
    texts += [part for item in items[:4] for part in (item.split(" ", 1)[1], item.rsplit(" ", 1)[0])]

    def alike(a, b):
        a, b = [[tuple(x[i:i + 5]) for i in range(len(x) - 4)] for x in (a, b)]
        common = sum(min(a.count(s), b.count(s)) for s in set(a))
        return common / (len(a) + len(b) - common)

    want = set()
    for d, text in enumerate(texts):
        words = (text or "").lower().split()
        for k, item in enumerate(items[:4]):
            item = item.split()
            if any(alike(words[i:i + len(item)], item) >= 0.8 for i in range(max(1, len(words) - len(item) + 1))):
                want.add((d, k))
    assert {(d, i // 2) for i, d in enumerate(short)} <= want
    want |= {(83, 5), (84, 5)}          # a short item as a whole line
    docs = documents(spark, texts)
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    got = decontaminate.contaminations(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) > 30
    clean = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert clean == set(range(len(texts))) - {d for d, _ in want}
    assert decontaminate.contaminations(docs, benchmark.limit(0)).count() == 0


def water_levels(sizes, weights):
    """Targets by sharing out the excess again and again."""
    target, capped = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = {s: w for s, w in weights.items() if s not in capped}
        target = {s: 3.0 * sizes[s] if s in capped else left * free[s] / sum(free.values()) for s in sizes}
        over = {s for s in free if target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sources = [rng.choice(["b", "b", "b", "b", "a", "Z", "é", None]) for _ in range(1500)]
    texts = [prose(rng, "en", rng.randint(1, 60)) for _ in sources]
    texts[:3] = [None, "", prose(rng, "en", 500)]
    docs = documents(spark, texts, sources)
    rows = mixing.repetitions(docs).collect()
    sizes = {}
    for source, text in zip(sources, texts):
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s), key=lambda s: [*map(ord, s)]) + [None]
    want = water_levels(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for source in order:
        own = [r for r in rows if r.source == source]
        assert abs(own[0].target - want[source]) < 1e-6 and own[0].source_size == sizes[source]
        assert abs(sum(r.size * r.repeats for r in own) - want[source]) <= max(r.size for r in own)
    repeats = {r.doc_id: r.repeats for r in rows}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counted = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counted == {i: n for i, n in repeats.items() if n}
    assert mixing.mix(docs.limit(0)).count() == 0
    twice = mixing.mix(documents(spark, ["a b"] * 4, ["s"] * 4, ids=[1, 1, 1, 1]))
    assert twice.count() in (0, 4, 8)       # equal rows are repeated equally often


def test_one_more_shard_only_takes_rows(spark):
    rng = random.Random(4)
    docs = documents(spark, [rng.choice(["x", "y", None, ""]) for _ in range(6000)])
    rows = sharding.assign(docs, weights=[1.0, 1.0, 2.0]).withColumn(
        "grown", sharding.shard_of("doc_id", [1.0, 1.0, 2.0, 1.0])).collect()
    share = [sum(r.shard == s for r in rows) / len(rows) for s in range(3)]
    assert abs(share[0] - 0.25) < 0.03 and abs(share[2] - 0.5) < 0.03
    assert {r.grown for r in rows if r.grown != r.shard} == {3}
    numbered = sharding.numbered(sharding.assign(docs.select("doc_id"), weights=[1.0] * 5), "doc_id").collect()
    for shard in range(5):
        slots = sorted(r.slot for r in numbered if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign(docs.limit(0)).count() == 0
