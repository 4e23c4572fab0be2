"""Interest, scores, node history and interest rules on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from larkspur.plans import customers, users
from larkspur.session import work_folder
from tests.test_stays import NODES, TXNS, day


def test_interest_day_by_day(spark):
    txns = spark.createDataFrame([
        (1, "2024-01-30", "deposit", 1000), (1, "2024-02-10", "purchase", 1500), (1, "2024-03-02", " deposit ", 700),
        (2, "2024-03-31", "deposit", None), (3, "2024-02-30", "deposit", 9)], TXNS)
    changes = {day("2024-01-30"): 1000, day("2024-02-10"): -1500, day("2024-03-02"): 700}
    want, balance, date = {}, 0.0, day("2024-01-30")
    while date <= day("2024-03-31"):
        balance += changes.get(date, 0)
        earned = max(balance, 0) * 0.06 / 365
        balance += earned
        want[date.month] = (want.get(date.month, (0, 0))[0] + earned, balance)
        date += dt.timedelta(1)
    got = {(r.customer_id, r.month_end.month): (r.interest, r.closing_balance) for r in customers.interest(txns).collect()}
    assert got.pop((2, 3)) == (0, 0)
    assert got == {(1, month): pytest.approx(figures) for month, figures in want.items()}
    assert customers.interest(txns.limit(0)).count() == 0


def test_history_goes_back_to_an_earlier_stay(spark):
    nodes = spark.createDataFrame([
        (1, 1, 1, "2023-01-01", "9999-12-31"), (1, 1, 2, "2023-01-10", "2023-01-20"), (1, 1, 2, "2023-01-10", "2023-01-12"),
        (1, 2, 3, "2023-01-15", "2023-01-10"), (2, 1, None, "2023-01-01", "2023-01-05"), (2, 1, None, "2023-01-06", "2023-01-07"),
        (2, 1, 4, "2023-01-09", "2023-01-09"), (2, 1, 4, None, "2023-01-09")], NODES)
    booked = spark.createDataFrame([(1, 1, 1, "2023-01-10", " 2023-01-11 "), (1, 1, 5, "soon", "2023-01-11")], NODES)
    out = work_folder(spark, "t-history")
    got = sorted((tuple(map(str, r)) for r in customers.allocation_history(nodes, booked, out).collect()))
    assert got == [("1", "1", "2023-01-01", "2023-01-11"), ("1", "1", "2023-01-21", "9999-12-31"), ("1", "2", "2023-01-12", "2023-01-20"),
                   ("2", "4", "2023-01-09", "2023-01-09"), ("2", "None", "2023-01-01", "2023-01-07")]
    assert sorted(r.origin for r in spark.read.parquet(f"{out}/set_aside").collect()) == ["allocations", "allocations", "corrections"]


def test_rules_count_every_common_set(spark):
    likes = [["a", "b", "c"], ["a", "b", "b", None], ["b", "c", "a"], ["c"], [], ["a", "é"], ["é", "a"], None, ["z"], ["a", "b", "c", "d"]]
    df = spark.createDataFrame([(str(i), x) for i, x in enumerate(likes)], "username string, interests array<string>")
    sets = [set(x or []) - {None} for x in likes]
    count = lambda items: sum(set(items) <= s for s in sets)
    want = {}
    for size in (2, 3, 4):
        for items in combinations(["a", "b", "c", "d", "z", "é"], size):
            for last in items if count(items) >= 2 else ():
                before = tuple(i for i in items if i != last)
                confidence = count(items) / count(before)
                want[before, last] = (count(items), pytest.approx(confidence), pytest.approx(confidence * 10 / count([last])))
    got = {(tuple(r.antecedent), r.consequent): (r.users, r.confidence, r.lift) for r in users.interest_rules(df, per_thousand=200).collect()}
    assert len(got) > 8 and got == want
    assert users.interest_rules(df.limit(0)).count() == 0
