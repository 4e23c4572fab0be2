"""Candy tallies per state and colour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.aggregates import group_count
from larkspur.sources.sinks import row_sink
from larkspur.tables import read_table

KEYS = ("State", "Color")


def state_color_counts(tallies: DataFrame) -> DataFrame:
    """Rows with a non-null Count per (State, Color): Count is counted, not summed."""
    return group_count(tallies, KEYS, "Count", "agg_count")


def sorted_counts(counts: DataFrame) -> DataFrame:
    """Counts ordered by State, then Color, nulls first."""
    return counts.orderBy(F.col("State").asc_nulls_first(), F.col("Color").asc_nulls_first())


def state_color_totals(tallies: DataFrame) -> DataFrame:
    """Summed Count and row count per (State, Color), ordered by State then Color."""
    totals = tallies.groupBy(*KEYS).agg(F.sum("Count").alias("total_count"),
                                        F.count(F.lit(1)).alias("rows"))
    return sorted_counts(totals)


class Tally:
    """A row callback that adds up, over all executors, what it is handed."""

    def __init__(self, spark: SparkSession) -> None:
        self.groups = spark.sparkContext.accumulator(0)
        self.tallies = spark.sparkContext.accumulator(0)

    def __call__(self, row: Row) -> None:
        self.groups.add(1)
        self.tallies.add(row["agg_count"])


def deliver_counts(spark: SparkSession, tallies: DataFrame, callback: Callable[[Row], None]) -> DataFrame:
    """Hand every (State, Color) count row to ``callback`` on the executors; return the delivered counts."""
    counts = state_color_counts(tallies)
    row_sink(spark, counts, callback)
    return counts


def _tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candy_counts")


def candy_state_color_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_color_totals(_tallies(spark, tables_dir))


def candy_row_callback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how many groups, and how many tallies in all, reached a callback on the executors."""
    tally = Tally(spark)
    deliver_counts(spark, _tallies(spark, tables_dir), tally)
    return spark.range(1).select(F.lit(tally.groups.value).cast("long").alias("groups"),
                                 F.lit(tally.tallies.value).cast("long").alias("tallies"))


STATE_COLOR_COUNTS_SQL = """
SELECT State, Color, COUNT("Count") AS agg_count FROM candy_counts GROUP BY State, Color
ORDER BY State NULLS FIRST, Color NULLS FIRST
"""

DELIVERED_COUNTS_SQL = f"""
SELECT COUNT(*) AS groups, CAST(COALESCE(SUM(agg_count), 0) AS BIGINT) AS tallies FROM ({STATE_COLOR_COUNTS_SQL}) c
"""

STATE_COLOR_TOTALS_SQL = """
SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS total_count, COUNT(*) AS rows
FROM candy_counts GROUP BY State, Color ORDER BY State NULLS FIRST, Color NULLS FIRST
"""
