import random

from tessera.operators.medians import lower_medians


def test_medians_equal_a_full_sort_whatever_the_spread_of_the_cuts(spark):
    draw = random.Random(3)
    groups = {
        "one": [4.5], "two": [2.0, 1.0], "ties": [1.0] * 70 + [0.5] * 20 + [9.0] * 10, "half": [1.0] * 50 + [2.0] * 50,
        "many": [draw.random() for _ in range(3001)], "long tail": [draw.lognormvariate(0, 4) for _ in range(2000)],
        "negative": [-draw.random() for _ in range(10)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("empty", None), (None, 1.0)]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(5)
    want = {g: sorted(values)[(len(values) + 1) // 2 - 1] for g, values in groups.items()}
    for spread in (0.001, 0.2, 0.5):
        assert {r.g: r["median"] for r in lower_medians(frame, "g", "v", spread).collect()} == want
