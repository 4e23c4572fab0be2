"""Hard negatives against scoring every pair of vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from larkspur.llm import hard_negatives


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in good:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, v, other in good if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            near = [(j, -s) for s, j, other in scores if other != label and 80 * -positive <= 100 * -s <= 100 * -positive][:5]
            out += [(anchor, i, rank, j, -positive, s) for rank, (j, s) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(6, 24))
    rows = [(i, (centers[i % 6] + rng.normal(size=24) * 0.6).tolist(), int(rng.integers(0, 4))) for i in range(1500)]
    rows += [(i, rows[8][1], i % 3) for i in range(1500, 1560)]  # equal vectors: ties
    rows += [(1560, None, 1), (1561, [None] * 24, 1), (1562, [float("nan")] * 24, 1), (1563, [float("-inf")] * 24, 2), (1564, rows[0][1], None),
             (None, rows[0][1], 1), (1565, [0.0] * 24, 1), (1600, [], 2), (1567, rows[20][1][:5], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("x"))
    got = sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % 40 == 0).collect()))
    assert len(got) > 500 and got == _expected(rows, 40)


def test_products_lie_within_their_bounds():
    rng = np.random.default_rng(1)
    for width in (1, 7, 64, 100):
        vectors = np.floor(rng.normal(size=(500, width)) * rng.choice([1, 300], size=(500, 1)))
        vectors[:20] = 0
        code, aligned = hard_negatives.codes(vectors)
        for anchor in vectors[::50]:
            low, high = hard_negatives.bounds(anchor, code, aligned, np.sqrt((vectors * vectors).sum(1)))
            assert ((low <= vectors @ anchor) & (vectors @ anchor <= high)).all()


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.9], 0)], "vec_id long, embedding array<double>, label int")
    every = F.col("vec_id") == 0
    assert [tuple(r) for r in hard_negatives.hard_negatives(df, every).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives.hard_negatives(df.limit(0), every).count() == 0
    assert hard_negatives.hard_negatives(df.where("vec_id > 0"), every).count() == 0
    assert hard_negatives.hard_negatives(df.where("vec_id < 2"), every).count() == 0
