from pyspark.sql import functions as F

from tessera.operators.sequence import with_neighbours, with_running_sum

# Made-up rows: key 0 holds half of them; every fifth label is NULL.
ROWS = [(0 if i % 2 == 0 else i % 37, i, None if i % 5 == 0 else f"v{i}", i * 37 % 101 - 50)
        for i in range(3000)]
SCHEMA = "k bigint, pos bigint, label string, v bigint"


def _by_key():
    found = {}
    for row in ROWS:
        found.setdefault(row[0], []).append(row)
    return found.values()


def test_neighbours_cross_blocks_of_a_hot_key(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(7)
    got = with_neighbours(df, ["k"], F.floor(F.col("pos") / 100), ["pos"], ["pos", "label"])
    want = {}
    for rows in _by_key():
        ends = [None, *[(r[1], r[2]) for r in rows], None]
        want |= {r[1]: (ends[i], ends[i + 2]) for i, r in enumerate(rows)}
    assert {r.pos: (r._previous and tuple(r._previous), r._next and tuple(r._next))
            for r in got.collect()} == want


def test_running_sum_crosses_blocks_of_a_hot_key(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(7)
    got = with_running_sum(df, ["k"], F.floor(F.col("pos") / 100), ["pos"], F.col("v"))
    want = {}
    for rows in _by_key():
        total = 0
        for r in rows:
            total += r[3]
            want[r[1]] = total
    assert {r.pos: r._running for r in got.collect()} == want


def test_running_sum_without_keys_numbers_all_rows(spark):
    df = spark.createDataFrame([(i * i,) for i in range(50)], "pos bigint")
    got = with_running_sum(df, [], F.floor(F.col("pos") / 100), ["pos"], F.lit(1))
    assert sorted((r.pos, r._running) for r in got.collect()) == [(i * i, i + 1) for i in range(50)]


def test_empty_input_and_null_values(spark):
    df = spark.createDataFrame([(1, 1, None, None), (1, 2, None, 5)], SCHEMA)
    block = F.col("pos")
    assert [r._running for r in with_running_sum(df, ["k"], block, ["pos"], F.col("v"))
            .orderBy("pos").collect()] == [0, 5]
    none = df.where("k = 2")
    assert with_neighbours(none, ["k"], block, ["pos"], ["v"]).count() == 0
    assert with_running_sum(none, ["k"], block, ["pos"], F.col("v")).count() == 0
