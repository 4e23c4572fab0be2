"""Small hand-built inputs with answers worked out by hand: nulls, repeats, ties and bounds."""

from __future__ import annotations

import datetime as dt

import pytest

from larkspur.plans import bank, calls, candy, devices, incidents

# Allocation rows made up for the tests.
NODES = [
    (1, 1, 1, "2020-01-01", "2020-01-11"),
    (1, 1, 1, "2020-01-01", "2020-01-11"),
    (1, 1, 2, "2020-01-12", "2020-01-15"),
    (1, 1, 1, "2020-01-16", "2020-01-21"),
    (1, 1, 3, "2020-01-22", "9999-12-31"),
    (2, 2, 1, "2020-02-27", "2020-03-02"),
    (3, 2, None, "2020-01-01", None),
    # Odd rows: padded dates, an impossible day, a slash date and an empty start.
    (4, None, 2, " 2021-06-01 ", " 2021-06-03"),
    (5, 8, 4, "2023-02-30", "2023-03-05"),
    (6, 1, 5, "2023/3/7", " 9999-12-31 "),
    (7, 1, 5, "", "2023-01-02"),
]

TXNS = [
    (1, "2020-01-02", "deposit", 100),
    (1, "2020-01-05", "deposit", 50),
    (1, "2020-01-09", "purchase", 30),
    (1, "2020-03-01", "withdrawal", 20),
    (2, "2020-01-03", "purchase", 10),
    (3, "2020-01-04", "deposit", 70),
    (4, "2020-01-06", "deposit", 5),
    (4, "2020-01-07", "deposit", 5),
    (4, "2020-01-08", "purchase", 1),
    (4, "2020-01-09", "purchase", 2),
]


FIRE_COLS = ("CallNumber long, CallType string, CallDate string, WatchDate string, "
             "AvailableDtTm string, Address string, Zipcode int, NumAlarms int, Delay double, "
             "RowID string, UnitID string")
FIRE = [
    (1, "Medical", "01/02/2018", "01/01/2018", "01/02/2018 01:05:00 AM", "A St", 94101, 1, 2.5, "1-a", "a"),
    (2, "Medical", "01/03/2018", "01/03/2018", "01/03/2018 01:05:00 PM", "B St", 94101, 1, 9.0, "2-a", "a"),
    (3, "Alarm", "01/09/2018", "01/08/2018", "01/09/2018 12:05:00 AM", "C St", 94102, 2, 9.0, "3-a", "a"),
    (4, None, "01/10/2018", "01/10/2018", "01/10/2018 12:05:00 PM", "D St", None, 1, None, "4-a", "a"),
    (5, "Alarm", "12/31/2017", "12/31/2017", None, "E St", 94101, 3, 1.5, "5-a", "a"),
]


@pytest.fixture(scope="module")
def fire(spark):
    return spark.createDataFrame(FIRE, FIRE_COLS)


def test_call_type_counts(fire):
    assert fire.transform(incidents.call_type_count).first()[0] == 3
    assert fire.transform(incidents.known_call_type_count).first()[0] == 2


def test_twelve_hour_clock(fire):
    hours = {r.CallNumber: None if r.AvailableDtTs is None else r.AvailableDtTs.hour
             for r in incidents.normalize_dates(fire).collect()}
    assert hours == {1: 1, 2: 13, 3: 0, 4: 12, 5: None}


def test_recent_window_bounds(fire):
    normalized = incidents.normalize_dates(fire)
    assert {r.CallNumber for r in incidents.recent_calls(normalized).collect()} == {2, 3}
    dates = [r.IncidentDate for r in incidents.recent_dates(normalized).collect()]
    assert dates == [dt.datetime(2018, 1, 9), dt.datetime(2018, 1, 3)]


def test_delay_stats_and_worst(fire):
    s = incidents.alarm_delay_stats(fire).first()
    assert (s.total_alarms, s.avg_delay, s.max_delay, s.min_delay) == (8, 5.5, 9.0, 1.5)
    worst = {(r.CallType, r.Address) for r in incidents.worst_delay(fire).collect()}
    assert worst == {("Medical", "B St"), ("Alarm", "C St")}


def test_year_questions(fire):
    normalized = incidents.normalize_dates(fire)
    assert incidents.type_dates_in_year(normalized).count() == 4
    assert {r.CallType for r in incidents.types_in_year(normalized).collect()} == {"Medical", "Alarm", None}
    assert incidents.peak_month_count(normalized).first()[0] == 4
    assert [tuple(r) for r in incidents.peak_months(normalized).collect()] == [(1, 4)]
    assert incidents.peak_month_count(normalized, 1999).first()[0] is None


def test_candy_counts_rows_not_sums(spark):
    tallies = spark.createDataFrame([("CA", "Red", 5), ("CA", "Red", None), ("TX", "Blue", 1),
                                     (None, "Red", 3)], "State string, Color string, Count int")
    counts = [tuple(r) for r in candy.sorted_counts(candy.state_color_counts(tallies)).collect()]
    assert counts == [(None, "Red", 1), ("CA", "Red", 1), ("TX", "Blue", 1)]
    totals = {(r.State, r.Color): (r.total_count, r.rows) for r in candy.state_color_totals(tallies).collect()}
    assert totals[("CA", "Red")] == (5, 2)


def test_device_duplicates_count_once(spark):
    cols = "device_id long, cn string, temp long, c02_level long"
    readings = spark.createDataFrame([(1, "X", 10, 1500), (1, "X", 10, 1500), (2, "X", 20, None),
                                      (3, None, 30, 900)], cols)
    got = {r.cn: (r.devices, r.avg_temp, r.max_c02_level, r.high_co2_devices)
           for r in devices.country_stats(readings).collect()}
    assert got == {"X": (2, 15.0, 1500, 1), None: (1, 30.0, 900, 0)}


def test_call_replays_count_once(spark):
    ts = dt.datetime(2024, 3, 1, 10, 15)
    cols = "caller_id long, callee_id long, duration int, seq long, ts timestamp"
    records = spark.createDataFrame([
        (1, 2, 30, 1, ts), (1, 2, 30, 1, ts), (1, 3, None, 2, ts + dt.timedelta(hours=1)),
        (1, 2, 10, 3, ts - dt.timedelta(minutes=20))], cols)
    s = calls.caller_stats(records).first()
    assert (s.calls, s.callees, s.total_duration) == (3, 2, 40)
    hourly = {r.window_start.hour: (r.calls, r.total_duration) for r in calls.hourly_counts(records).collect()}
    assert hourly == {9: (1, 10), 10: (1, 30), 11: (1, None)}
    assert calls.dedup_replays(records).count() == 3


def test_daily_top_callees_exact_with_ties(spark):
    ts = dt.datetime(2024, 3, 1, 12)
    cols = "caller_id long, callee_id long, duration int, seq long, ts timestamp"
    rows, seq = [], 0
    # callee c is called by c distinct callers (each twice, a replay); callee 9 ties callee 8
    for callee in range(1, 10):
        n = min(callee, 8)
        for caller in range(n):
            for _ in range(2):
                seq += 1
                rows.append((100 + caller, callee, 5, seq, ts))
    records = spark.createDataFrame(rows, cols)
    top = [(r.rank, r.callee_id, r.callers) for r in calls.daily_top_callees(records, k=3, salt=4).collect()]
    assert sorted(top) == [(1, 8, 8), (2, 9, 8), (3, 7, 7)]


def test_battalion_percentiles_interpolate(spark):
    cols = ("CallNumber long, CallType string, CallDate string, WatchDate string, AvailableDtTm string, "
            "Battalion string, Delay double")
    fire = spark.createDataFrame([
        (1, "x", "01/02/2018", "01/02/2018", None, "B01", 1.0),
        (2, "x", "01/05/2018", "01/05/2018", None, "B01", 3.0),
        (3, "x", "01/09/2018", "01/09/2018", None, "B01", None),
        (4, "x", "02/01/2018", "02/01/2018", None, None, 2.0),
    ], cols)
    got = {(r.Battalion, r.month): (r.calls, r.p50_delay, r.p90_delay)
           for r in incidents.battalion_delay_percentiles(incidents.normalize_dates(fire)).collect()}
    assert got[("B01", dt.date(2018, 1, 1))] == (3, 2.0, pytest.approx(2.8))
    assert got[(None, dt.date(2018, 2, 1))] == (1, 2.0, 2.0)


def test_transaction_preview_returns_clean_rows_of_the_table(spark):
    txns = spark.createDataFrame([(1, " 2023-01-01", "deposit ", 5), (2, "", "  ", None)],
                                 "customer_id long, txn_date string, txn_type string, txn_amount int")
    clean = {(1, "2023-01-01", "deposit", 5), (2, None, None, None)}
    assert {tuple(r) for r in bank.txns_preview(txns).collect()} == clean
    assert bank.txns_preview(txns, 1).count() == 1
