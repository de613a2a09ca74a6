"""Recall of the tree search against brute force, ties and odd vectors."""

from __future__ import annotations

import numpy as np

from eventlens.llm import neighbours


def test_recall_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    points = np.round(centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 12)), 3)
    points[500:1500] = points[500]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [None] * 12), (None, [1.0] * 12), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 20 = 0")
    found = neighbours.nearest(vectors, queries, 10).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own.vec_id)
        assert np.allclose(own.score, points[own.vec_id] @ points[query])
        score = np.round(points @ points[query], 9)
        score[query] = -np.inf
        true = np.lexsort((np.arange(3000), -score))[:10]
        hits += len(set(true) & set(own.vec_id))
        if 500 <= query < 1500 and score.max() == score[501 if query == 500 else 500]:
            assert own.vec_id.tolist() == true.tolist()
    assert hits >= 0.95 * len(found)


def test_sparse_leaves_do_not_shorten_the_result(spark):
    points = np.random.default_rng(5).normal(size=(600, 6))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 70, recall=0.01)  # a leaf holds 64 at most
    assert {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()} == dict.fromkeys(range(0, 600, 20), 70)


def test_few_and_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    out = neighbours.nearest(few, few.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in out] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert neighbours.nearest(few.limit(0), few.limit(0)).count() == 0
