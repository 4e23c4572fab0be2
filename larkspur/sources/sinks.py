"""Sinks that hand rows to user code or write answer tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession


def row_sink(spark: SparkSession, df: DataFrame,
             callback: Callable[[Row], None] | None = None) -> int:
    """Pass every row of ``df`` to ``callback`` on the executors; return the rows delivered.

    Rows are streamed per partition (``foreachPartition``), so nothing is
    gathered on the driver; there is no order across partitions. The count
    comes back through an accumulator.
    """
    delivered = spark.sparkContext.accumulator(0)

    def deliver(rows):
        n = 0
        for row in rows:
            if callback is not None:
                callback(row)
            n += 1
        delivered.add(n)

    df.foreachPartition(deliver)
    return delivered.value


def write_answer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one multi-row answer to its own new folder (an existing folder is an error)."""
    df.write.format(fmt).option("header", True).save(path)
