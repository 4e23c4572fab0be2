"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larkspur.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    The result no longer depends on how ``df`` was computed, so a lost executor
    costs a re-read instead of a recomputation, and every later use sees the
    same rows. It also lets Spark see the size of a list before joining it, and
    split the rows of a very common key, which it can't do between an
    aggregation and the join that follows.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
