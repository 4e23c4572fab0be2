"""Every source stays within one block of its share."""

from __future__ import annotations

from collections import Counter

import pytest

from larkspur.llm.mixing import mix, schedule


def most_off(blocks, weights):
    """How far any stream is ever from its share, in blocks, until the first one runs out."""
    done, total, most = [0] * len(blocks), sum(weights), 0
    for slot, stream in enumerate(schedule(blocks, weights), 1):
        most = max(most, abs(done[stream] - (slot - 1) * weights[stream] / total))
        done[stream] += 1
        most = max(most, abs(done[stream] - slot * weights[stream] / total))
        if done[stream] == blocks[stream]:
            return most


@pytest.mark.parametrize("shares", [[1], [1, 1], [500, 300, 199, 1], [7, 11, 13, 17, 2], [333, 333, 334], [1] * 50 + [950]])
def test_cycle_stays_within_one_block(shares):
    order = list(schedule(shares, shares))
    period = sum(shares)
    assert len(order) == period
    slots = [[s for s, stream in enumerate(order) if stream == i] for i in range(len(shares))]
    for share, places in zip(shares, slots, strict=True):
        assert len(places) == share
        for i, slot in enumerate(places):  # before and after the i-th block
            assert abs(i - slot * share / period) < 1 and abs(i + 1 - (slot + 1) * share / period) < 1


@pytest.mark.parametrize("weights", [[2, 1], [0.9999, 0.0001], [0.7, 0.2, 0.1], [3 ** 0.5, 2 ** 0.5, 1]])
def test_long_mixes_stay_within_one_block(weights):
    assert most_off([int(150_000 * w / sum(weights)) for w in weights], weights) < 1.000001


def test_schedule_places_every_block_once():
    for blocks, weights in (([5000, 1, 130, 0, 77], [0.5, 0.1, 0.3, 0.2, 0.1]), ([3, 40, 5], [0, 0.5, 0]), ([], [])):
        order = list(schedule(blocks, weights))
        assert Counter(order) == {i: n for i, n in enumerate(blocks) if n}
    assert set(list(schedule([3, 40, 5], [0, 0.5, 0]))[:40]) == {1}


def test_every_one_of_many_sources_has_its_share(spark):
    df = spark.range(6000).selectExpr("id as doc_id", "concat('s', id % 1000) as source")
    for weights in (None, {f"s{i}": 3.0 if i < 500 else 1.0 for i in range(1000)}):
        first = [r.source for r in mix(df, weights, block=1).orderBy("position").limit(2000).collect()]
        counts = Counter(first)
        assert all(abs(counts[f"s{i}"] - (weights[f"s{i}"] if weights else 2)) <= 1 for i in range(1000))


def test_mix_keeps_all_rows_and_follows_weights(spark):
    rows = [(i, "big" if i % 3 else "small", i) for i in range(3000)] + [(None, None, 1), (5, "big", 5), (5, "big", 5), (9001, "rare", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, slot int")
    got = mix(df, {"big": 0.5, "small": 0.5}, block=10).orderBy("position").collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter(r[:2] for r in rows)
    assert len({r.position for r in got}) == len(rows)
    for n in range(10, 1900, 130):
        counts = Counter(r.source for r in got[:n])
        assert abs(counts["big"] - counts["small"]) <= 30
    assert mix(df.limit(0)).count() == 0
    assert mix(df).count() == len(rows)
