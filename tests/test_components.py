import random

import pyarrow as pa

from tessera.operators.components import connected_components


def components(spark, ids, pairs):
    vertices = spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))
    edges = spark.createDataFrame(pa.table({
        "src": pa.array([a for a, _ in pairs], pa.int64()),
        "dst": pa.array([b for _, b in pairs], pa.int64())}))
    return {r.id: r.component for r in connected_components(vertices, edges).collect()}


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(10_000))
    random.Random(5).shuffle(ids)
    found = components(spark, ids, list(zip(ids, ids[1:])))
    assert len(found) == 10_000 and set(found.values()) == {0}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(11)
    ids = list(range(600))
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(450)] + [(7, i) for i in range(0, 600, 9)]
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    assert components(spark, ids, pairs) == {i: root(i) for i in ids}


def test_no_edges_leaves_every_vertex_alone(spark):
    assert components(spark, [3, 5], []) == {3: 3, 5: 5}
