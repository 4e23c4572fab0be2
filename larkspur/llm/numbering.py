"""Consecutive numbers within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, on average, and the fewest slices of a group.
SLICE_ROWS, LEAST_SLICES = 100_000, 256


def numbered(df: DataFrame, group: str, order: list[str], name: str, last: Column | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group`` (null is a value too).

    The order is that of a hash of the ``order`` columns, so it looks random and
    is the same every time; rows where ``last`` is true come after all others.
    Each group is cut into slices by that hash. Slices are counted first, and a
    row's number is its place in its slice plus the size of the slices before,
    so no task ever sees a whole group. Rows equal in ``order`` are numbered in
    any order.
    """
    slices = max(LEAST_SLICES, df.count() // SLICE_ROWS)
    part = F.pmod(F.xxhash64(*order), F.lit(slices))
    if last is not None:
        part += F.when(last, slices).otherwise(0)
    return numbered_by_slice(df, group, part, [F.xxhash64(*order, F.lit(1)), *order], name)


def numbered_by_slice(df: DataFrame, group: str, part: Column, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in the order of ``part`` and then of ``order``.

    A task sees the rows of one group and ``part`` at a time.
    """
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    cut = df.withColumn("_slice", part)
    sizes = (cut.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part")).count()
             .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    return (cut.join(sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part")))
            .withColumn(name, F.col("_before") + place - 1).drop("_group", "_part", "_before", "_slice"))
