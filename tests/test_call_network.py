"""Network ranks and burst alerts against plain Python, on calls made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.plans.network import network_rank
from larkspur.session import work_folder
from larkspur.streaming import bursts, folders, upsert, windows

CALL = "caller_id long, callee_id long, duration int, seq long, ts timestamp"
START = dt.datetime(2024, 3, 1)


def solved(pairs, follow):
    """Ranks from the linear equations themselves."""
    people = sorted({p for pair in pairs for p in pair})
    n, place = len(people), {p: i for i, p in enumerate(people)}
    share = np.zeros((n, n))
    for a, b in {(a, b) for a, b in pairs if a != b}:
        share[place[b], place[a]] = 1
    callers = share.sum(1)
    called = share.sum(0)
    share = np.where(called > 0, share / np.maximum(called, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - follow * share, np.full(n, (1 - follow) / n))
    return {p: (pytest.approx(ranks[i], rel=1e-3), callers[i]) for p, i in place.items()}


@pytest.mark.parametrize("shape,follow", [("random", 0.85), ("hub", 0.4), ("alone", 0.85)])
def test_ranks_solve_the_equations(spark, shape, follow):
    rng = random.Random(3)
    pairs = {"random": [(rng.randrange(60), rng.randrange(80)) for _ in range(150)] + [(200, 200)],
             "hub": [(i, 0) for i in range(1, 50)] + [(0, 1), (0, 1), (0, 2)],
             "alone": [(4, 4)]}[shape]
    got = network_rank(spark.createDataFrame(pairs, "caller_id long, callee_id long"), work_folder(spark, "t-rank"), follow).collect()
    assert {r.subscriber_id: (r["rank"], r.callers) for r in got} == solved(pairs, follow)
    assert sum(r["rank"] for r in got) == pytest.approx(1)


def test_missing_ids_and_empty_tables(spark):
    calls = spark.createDataFrame([(1, 2), (None, 2), (3, None), (None, None)], "caller_id long, callee_id long")
    got = {r.subscriber_id: r.callers for r in network_rank(calls, work_folder(spark, "t-rank")).collect()}
    assert got == {1: 0, 2: 1, 3: 0}
    assert network_rank(calls.limit(0), work_folder(spark, "t-rank")).count() == 0


def plain_bursts(rows, least):
    found = {}
    for caller, _, _, _, ts in rows:
        reach = len({r[1] for r in rows if r[0] == caller and ts - dt.timedelta(1) < r[4] <= ts})
        first, peak = found.get(caller, (None, 0))
        if reach >= least:
            first = min(first or ts, ts)
        found[caller] = (first, max(peak, reach))
    return {caller: v for caller, v in found.items() if v[0]}


def calls():
    """Calls of few people at few moments, so that calls exactly 24 hours apart and ties are common."""
    rng = random.Random(8)
    return [(rng.randrange(25), rng.randrange(9), 5, i, START + dt.timedelta(hours=6 * rng.randrange(40))) for i in range(300)]


def test_alerts_do_not_depend_on_batches(spark):
    rows = calls()
    want = plain_bursts(rows, 4)
    assert 3 < len(want) < 25
    base = work_folder(spark, "t-bursts")

    def run(checkpoint):
        stream = windows.parquet_stream(spark, f"{base}/landing", spark.createDataFrame([], CALL).schema, max_files_per_trigger=1)
        bursts.start_burst_alerts(stream, f"{base}/calls", f"{base}/alerts", checkpoint, least=4).awaitTermination()
        return {r.caller_id: (r.first_alert, r.peak_reach) for r in upsert.read_table_version(spark, f"{base}/alerts").collect()}

    def land(part):
        spark.createDataFrame(part, CALL).coalesce(1).write.mode("append").parquet(f"{base}/landing")

    # The latest calls arrive first, and some arrive again.
    rows.sort(key=lambda r: r[4], reverse=True)
    land(rows[:100])
    land(rows[50:180])
    assert run(f"{base}/checkpoint") == plain_bursts(rows[:180], 4)
    land(rows[180:])
    assert run(f"{base}/checkpoint") == want
    assert run(f"{base}/checkpoint-replay") == want


@pytest.mark.parametrize("least", [1, 4, 9])
def test_bursts_within_hours_in_one_pass(spark, least):
    rng = random.Random(5)
    rows = [(rng.randrange(12), rng.randrange(15), 5, i, START + dt.timedelta(minutes=7 * rng.randrange(500))) for i in range(400)]
    at = F.unix_micros("ts")
    days = bursts.first_and_last(spark.createDataFrame(rows, CALL).select(
        "caller_id", "callee_id", F.floor(at / bursts.DAY).alias("day"), at.alias("first"), at.alias("last")), bursts.PAIR_DAY)
    found = bursts.bursts(days, least)
    assert {r.caller_id: (r.first_alert, r.peak_reach) for r in found.collect()} == plain_bursts(rows, least)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()  # whose sides would both be made from all calls


def test_alerts_are_made_up_for_after_a_stop_between_both_tables(spark, monkeypatch):
    base = work_folder(spark, "t-bursts-stop")
    rows = calls()
    partial = [(None, 1, 5, 900, START), (1, None, 5, 901, START), (1, 77, 5, 902, None)]
    spark.createDataFrame(rows + partial, CALL).coalesce(1).write.parquet(f"{base}/landing")
    stream = windows.parquet_stream(spark, f"{base}/landing", spark.createDataFrame([], CALL).schema)
    start = lambda: bursts.start_burst_alerts(stream, f"{base}/calls", f"{base}/alerts", f"{base}/checkpoint", least=4).awaitTermination()
    with monkeypatch.context() as broken:
        broken.setattr(bursts, "bursts", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivision"):
            start()
    assert folders.committed(spark, f"{base}/calls") == [0] and folders.committed(spark, f"{base}/alerts") == []
    start()
    assert folders.committed(spark, f"{base}/calls") == [0]
    got = {r.caller_id: (r.first_alert, r.peak_reach) for r in upsert.read_table_version(spark, f"{base}/alerts").collect()}
    assert got == plain_bursts(rows, 4)
