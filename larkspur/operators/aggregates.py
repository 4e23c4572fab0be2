"""Aggregates used by the analyses.

All of them are built-in Spark aggregates, so they get partial (map-side)
aggregation before the shuffle: a key holding a third of the rows is reduced
inside each map task rather than sent whole to one reducer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Ranges into which the values of a key are cut to find a rank.
RANGES = 64


def group_count(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Non-null values of ``col`` per group; null keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(col).alias(name))


def distinct_count_with_null(col: str | Column) -> Column:
    """Distinct values of ``col`` with null counting as one value when present.

    One aggregate instead of ``select(col).distinct().count()``: the distinct
    non-null count plus one if any row is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))).cast("bigint")


def relative_error_accuracy(rel_error: float) -> int:
    """The ``accuracy`` argument of ``percentile_approx`` for a relative rank error."""
    return int(math.ceil(1.0 / rel_error))


def approx_quantiles(col: str | Column, probs: Sequence[float], rel_error: float) -> Column:
    """Approximate quantiles (an array, one per probability) with bounded rank error.

    Spark's sketch keeps O(1/rel_error) entries per group, merges partial
    sketches across map tasks and never holds a group's rows in memory.
    """
    return F.percentile_approx(col, list(probs), relative_error_accuracy(rel_error))


def values_at_ranks(df: DataFrame, key: str, value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per ``key``, the value at each named rank, counted from 1; exact.

    A rank is a function of the key's number of values.

    Rows are counted per value first. Each key's values are then cut into ranges
    at approximate quantiles; counting the rows of every range shows which one
    holds a rank, and only the values of that range are put in order. So no
    task sorts all values of a key, however many there are. Null values are left
    out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("k"), F.col(value).alias("v")).count()
    # Any cuts give right results; even ones give ranges of equal size.
    cuts = counts.groupBy("k").agg(F.percentile_approx("v", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    at = F.size(F.filter("cuts", lambda cut: cut < F.col("v")))
    ranges = (counts.join(cuts.withColumnRenamed("k", "of"), F.col("k").eqNullSafe(F.col("of")))
              .groupBy("k", at.alias("at")).agg(F.sum("count").alias("rows"), F.min("v").alias("low"), F.max("v").alias("high")))
    group = Window.partitionBy("k")
    before = F.coalesce(F.sum("rows").over(group.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    named = [F.struct(F.lit(name).alias("name"), rank(F.sum("rows").over(group)).cast("long").alias("rank")) for name, rank in ranks.items()]
    wanted = (ranges.withColumns({"before": before, "ranks": F.array(*named)})
              .select(F.col("k").alias("of"), "low", "high", "before", "rows", F.inline("ranks"))
              .where((F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("rows"))))
    inside = counts.join(wanted, F.col("k").eqNullSafe(F.col("of")) & F.col("v").between(F.col("low"), F.col("high")))
    upto = F.col("before") + F.sum("count").over(Window.partitionBy("k", "name").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    found = inside.withColumn("upto", upto).where((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("count")))
    return found.groupBy(F.col("k").alias(key)).agg(*(F.max(F.when(F.col("name") == name, F.col("v"))).alias(name) for name in ranks))


def ranked_quantiles(df: DataFrame, key: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per ``key``, the value at the rank nearest to p * n for each named probability; exact."""
    nearest = lambda p: lambda n: F.greatest(F.floor(n * p + 0.5), F.lit(1))
    return values_at_ranks(df, key, value, {name: nearest(p) for name, p in probs.items()})


def exact_percentiles(col: str | Column, probs: Sequence[float]) -> Column:
    """Exact percentiles with linear interpolation between neighbouring ranks.

    Spark's ``percentile`` keeps one counter per distinct value (not per row)
    and merges partial maps, so memory follows the number of distinct values.
    """
    return F.percentile(col, list(probs))
