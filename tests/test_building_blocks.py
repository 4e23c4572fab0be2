"""The small operators the analyses are built from, on made-up rows with nulls and ties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larkspur.functions import dates, expressions
from larkspur.operators import aggregates, ordering

COLS = "k string, v int, d string"
ROWS = [("a", 1, "2024-01-05"), ("a", None, "2024-01-06"), ("b", 3, "2024-02-01"),
        (None, 4, "2023-12-31"), ("b", 3, "2024-02-01")]


def test_preview_follows_its_order(spark):
    df = spark.createDataFrame(ROWS, COLS)
    assert [tuple(r) for r in ordering.preview_rows(df, 2, [F.col("v").desc_nulls_last()]).collect()] == [
        (None, 4, "2023-12-31"), ("b", 3, "2024-02-01")]


def test_top_k_ranks_with_tiebreak(spark):
    df = spark.createDataFrame(ROWS, COLS)
    top = ordering.top_k(df, [F.col("v").desc_nulls_last(), F.col("d").asc()], 3)
    assert [(r["rank"], r.v) for r in top.collect()] == [(1, 4), (2, 3), (3, 3)]


def test_grouped_aggregates_and_distinct_counts(spark):
    df = spark.createDataFrame(ROWS, COLS)
    counts = {r.k: r.n for r in aggregates.group_count(df, ["k"], "v", "n").collect()}
    assert counts == {"a": 1, "b": 2, None: 1}
    assert df.agg(aggregates.distinct_count_with_null("k")).first()[0] == 3


def test_year_bounds_are_half_open(spark):
    stamped = spark.createDataFrame(ROWS, COLS).withColumn("t", F.to_timestamp("d"))
    lo, hi = dates.year_bounds(2024)
    kept = stamped.where((F.col("t") >= lo) & (F.col("t") < hi))
    assert sorted(r.d for r in kept.collect()) == ["2024-01-05", "2024-01-06", "2024-02-01", "2024-02-01"]


def test_date_helpers(spark):
    df = spark.createDataFrame([("2024-03-10", "2024-02-29")], "a string, b string")
    row = df.select(
        dates.days_between(dates.parse_ymd_date("a"), dates.parse_ymd_date("b")).alias("days"),
        dates.month_start(dates.parse_ymd_date("a")).alias("m")).first()
    assert (row.days, row.m) == (10, dt.date(2024, 3, 1))


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (22, 3), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(expressions.ratio_half_up("n", "d", 2)).collect()]
    assert got == [1.01, -1.01, 7.33, 0.33]


def test_quantiles_of_groups_of_all_sizes(spark):
    """Groups of 1 to 300 rows, and one with very many different values, hold the value at the nearest rank."""
    groups = {n: [(i * 7919) % (n // 2 + 1) for i in range(n)] for n in range(1, 301)} | {None: [3, 3, 1], 1000: list(range(20_000))}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [(1, None), (2000, None)]
    df = spark.createDataFrame(rows, "size int, value double")
    got = {r[0]: r[1:] for r in aggregates.ranked_quantiles(df, "size", "value", {"q80": 0.8, "q95": 0.95}).collect()}
    nearest = lambda values, p: sorted(values)[max(1, int(len(values) * p + 0.5)) - 1]
    assert got == {k: (nearest(values, 0.8), nearest(values, 0.95)) for k, values in groups.items()}
