"""Sorts, previews and top-k with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, n: int = 20, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` the preview is repeatable."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps
    only its own best ``k`` rows, so the rank window afterwards sees at most
    ``k`` rows in its single partition.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_name, *[c for c in df.columns])
