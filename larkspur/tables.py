"""Reading the stored input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
