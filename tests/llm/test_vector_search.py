"""Exact top-k search against scoring every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from larkspur.llm.vector_search import NONE, MTree, top_k


def test_top_k_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 16))
    rows = [(i, (centers[i % 12] * rng.uniform(0.5, 2) + rng.normal(size=16) * 0.1).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3400)]  # many equal vectors: ties
    rows += [(3400, None), (3401, [None] * 16), (3402, [float("nan")] * 16), (3403, [float("inf")] * 16), (None, rows[0][1]), (3404, [])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x")), F.col("vec_id") % 50 == 0, k=5)
    good = [(i, np.floor(256 * np.array(v))) for i, v in rows if i is not None and i < 3400]
    ids, matrix = np.array([i for i, _ in good]), np.stack([v for _, v in good])
    want = []
    for i, v in good:
        if i % 50 == 0:
            scores = matrix @ v
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            want += [(i, r, int(ids[j]), int(scores[j])) for r, j in enumerate(best, 1)]
    assert sorted(map(tuple, got.where("query_id < 3400").collect())) == sorted(want)


def test_search_goes_on_from_tree_to_tree():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * (rng.normal(size=(20, 8))[rng.integers(0, 20, 8000)] + rng.normal(size=(8000, 8)) * 0.05))
    trees = [MTree(np.arange(a, a + 2000), vectors[a:a + 2000]) for a in range(0, 8000, 2000)]
    for query in (0, 17, 4321):
        best = NONE
        for tree in trees:
            best = tree.search(vectors[query], query, 5, best)
        scores = vectors @ vectors[query]
        want = [i for i in np.lexsort((np.arange(8000), -scores)) if i != query][:5]
        assert best[1].tolist() == want and best[0].tolist() == scores[want].tolist()


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (50, [0.0, -1.0])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_k(df, F.col("vec_id") % 50 == 0).collect()))
    assert got == [(0, 1, 1, 65536), (0, 2, 50, -131072), (50, 1, 1, 0), (50, 2, 0, -131072)]
    assert top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert top_k(df, F.col("vec_id") < 0).count() == 0
