"""Shards are equally full, and equal texts stay together while a shard can hold them."""

from __future__ import annotations

from collections import Counter, defaultdict

from larkspur.llm.sharding import shard_documents


def test_shards_are_level_and_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(2000)] + ["hot"] * 1000 + [f"pair {i // 3}" for i in range(600)] + [None] * 5 + [""] * 3
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "x", 0), (7, "text 7", 0)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard int")).collect()
    assert Counter(r.doc for r in found) == Counter(r[0] for r in rows)
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    places = defaultdict(Counter)
    for r in found:
        if r.doc is not None:
            places[texts[r.doc]][r.shard] += 1
    triples = [c for t, c in places.items() if t and t.startswith("pair")]
    assert sum(len(c) == 1 for c in triples) > 0.9 * len(triples)
    assert sum(n for _, n in places["hot"].most_common(9)) > 900


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in shard_documents(df, 2).collect()) == [(0, 0), (0, 1), (1, 0)]
    assert shard_documents(df.limit(0)).count() == 0


def test_copies_stay_together_when_most_rows_have_some(spark):
    texts = ["hot"] * 1600 + [f"triple {i // 3}" for i in range(1890)] + ["large"] * 250 + [f"text {i}" for i in range(1060)]
    found = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert set(Counter(r.shard for r in found).values()) == {300}
    places = defaultdict(set)
    for r in found:
        places[texts[r.doc]].add(r.shard)
    assert all(len(shards) == 1 for text, shards in places.items() if text != "hot") and len(places["hot"]) <= 8
