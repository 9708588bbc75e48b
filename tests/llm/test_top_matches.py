"""Top-k search against scoring every pair."""

from __future__ import annotations

import numpy as np

from attrition.llm import top_matches as search


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "RANGE_ROWS", 64)
    rng = np.random.default_rng(5)
    table = rng.integers(-40, 60, (700, 24)) * (rng.random((700, 24)) < 0.6)
    table[200:430] = table[7]  # a third of all rows are copies
    items = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(table)],
                                  "vec_id long, vector array<long>, score string").repartition(3)
    got = search.top_matches(items, items.filter("vec_id % 7 = 0"), 5).toPandas()
    for query, own in got.groupby("query_id"):
        scores = table @ table[query]
        want = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:5]
        own = own.sort_values("rank")
        assert list(zip(-own.score, own.vec_id)) == want and own["rank"].tolist() == [1, 2, 3, 4, 5]
    assert got.query_id.nunique() == 100


def test_odd_vectors(spark):
    rows = [(0, [1.0, -0.5]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 1.0]),
            (5, [0.001, -0.001]), (6, [2.0]), (None, [1.0, 1.0])]
    vectors = search.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.vector for r in vectors.collect()} == {0: [256, -128], 5: [0, -1], 6: [512], None: [256, 256]}
    got = search.top_matches(vectors, vectors, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [
        (0, 6, 131072), (0, 5, 128), (5, 0, 128), (5, 6, 0), (6, 0, 131072), (6, 5, 0)]
    assert search.top_matches(vectors.limit(0), vectors, 5).count() == 0
