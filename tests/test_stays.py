"""Hand-worked cases of stays, storage and the call log, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from larkspur.plans import call_log, stays, storage
from larkspur.session import work_folder

NODES = "customer_id long, region_id long, node_id int, start_date string, end_date string"
TXNS = "customer_id long, txn_date string, txn_type string, txn_amount int"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_overlaps_across_both_tables(spark):
    nodes = spark.createDataFrame([
        (1, 1, 1, "2023-01-01", "2023-01-31"), (1, 2, 1, "2023-01-01", " 2023-01-31 "),  # one stay
        (1, 1, 2, "2023-02-01", "9999-12-31"), (2, 1, 1, "2023-01-01", "9999-12-31")], NODES)
    booked = spark.createDataFrame([
        (1, 1, None, "2023-01-31", "2023-02-01"), (1, 1, 3, "2023-03-05", "2023-03-01"),
        (1, 1, 3, "2023-02-30", "2023-03-01"), (1, 1, 5, "2023-02-01", "9999-12-31")], NODES)
    got = {(r.customer_id, r.first_node_id, r.second_node_id): r.overlap_days
           for r in stays.allocation_overlaps(nodes, booked).collect()}
    until_9999 = (day("9999-12-31") - day("2023-02-01")).days + 1
    assert got == {(1, 1, None): 1, (1, None, 2): 1, (1, None, 5): 1, (1, 2, 5): until_9999}


def test_transactions_fall_on_the_latest_stay_of_their_day(spark):
    nodes = spark.createDataFrame([
        (1, 1, 1, "2023-01-01", "9999-12-31"), (1, 1, 2, "2023-01-10", "2023-01-20"), (2, 1, None, "2022-01-01", "9999-12-31")], NODES)
    txns = spark.createDataFrame([
        (1, "2023-01-09", "deposit", 1), (1, "2023-01-10", "deposit", 2), (1, "2023-01-10", "deposit", None),
        (1, "2023-01-21", None, 4), (2, "2023-01-05", "deposit", 8), (3, "2023-01-05", "deposit", None), (3, "soon", "deposit", 5)], TXNS)
    got = {r.node_id: (r.txns, r.customers, r.total_amount) for r in stays.node_monthly_load(nodes, txns).collect()}
    assert got == {1: (2, 1, 5), 2: (2, 1, 2), None: (2, 2, 8)}


def test_storage_by_three_rules(spark):
    txns = spark.createDataFrame([
        (1, "2023-01-31", "deposit", 300), (1, "2023-02-10", "withdrawal", 200), (1, "2023-02-10", "deposit", 50),
        (2, "2023-01-15", "purchase", 70), (3, "2023-04-02", "transfer", 9)], TXNS)
    got = {str(r.month_start): (r.previous_close, round(r.average_30_days, 6), r.month_peak) for r in storage.storage_plan(txns).collect()}
    assert got == {"2023-01-01": (0, 0.0, 300), "2023-02-01": (300, 10.0, 300),
                   "2023-03-01": (150, (300 * 10 + 150 * 19) / 30, 150), "2023-04-01": (150, 150.0, 150)}


def test_far_dates_add_no_work_per_customer(spark):
    """One odd date must not spread every open stay and balance over thousands of years."""
    txns = spark.createDataFrame(
        [(i, "2023-01-05", "deposit", 10) for i in range(2000)] + [(1, "9999-12-30", "deposit", 5), (2, "2023-05-20", "purchase", 30)], TXNS)
    nodes = spark.createDataFrame([(i, 1, 1, "2023-01-01", "9999-12-31") for i in range(2000)], NODES)
    assert stays._by_month(stays._stays(nodes), txns.selectExpr("to_date(txn_date) AS day"), "day").count() == 3 * 2000
    load = {str(r.month_start): r.txns for r in stays.node_monthly_load(nodes, txns).collect()}
    assert load == {"2023-01-01": 2000, "2023-05-01": 1, "9999-12-01": 1}
    plan = {str(r.month_start): (r.previous_close, r.average_30_days, r.month_peak) for r in storage.storage_plan(txns).collect()}
    assert len(plan) == 12 * (10_000 - 2023)
    assert plan["2023-05-01"] == (20_000, 20_000.0, 20_000) and plan["2023-07-01"] == plan["9000-02-01"] == (19_990, 19_990.0, 19_990)
    assert plan["9999-12-01"] == (19_990, 19_990.0, 19_995)


def test_contradictory_calls_are_set_aside_with_all_rows(spark):
    shape = "CallNumber long, UnitID string, CallDate string, CallType string, Address string, AvailableDtTm string, Delay double"
    calls = spark.createDataFrame([
        (1, "E1", "01/02/2018", None, "A st", "01/02/2018 12:05:00 AM", 3.0), (1, "E2", None, "Fire", "A st", None, 2.0),
        (2, "E1", "01/02/2018", "Fire", "B st", None, None), (2, "E1", "01/02/2018", "fire", "B st", None, None),
        (3, None, "bad", None, None, None, None)], shape)
    out = work_folder(spark, "t-call-log")
    got = {r.CallNumber: tuple(r)[1:] for r in call_log.call_log(calls, out).collect()}
    assert got == {1: (day("2018-01-02"), "Fire", "A st", 2, 2.0, dt.datetime(2018, 1, 2, 0, 5)), 3: (None, None, None, 0, None, None)}
    assert [r.CallNumber for r in spark.read.parquet(f"{out}/contradictory_rows").collect()] == [2, 2]
