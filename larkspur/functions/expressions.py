"""Projections, predicates and scalar expressions used across the analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with surrounding spaces removed."""
    return F.trim(_col(c))


def flag_above(c: str | Column, limit: int) -> Column:
    """``c > limit``; null stays null."""
    return _col(c) > F.lit(limit)


def flag_at_least(c: str | Column, limit: int) -> Column:
    """``c >= limit``; null stays null."""
    return _col(c) >= F.lit(limit)


def concat_key(cols: Iterable[str | Column], sep: str = "_") -> Column:
    """Join parts with ``sep``; null if any part is null (unlike ``concat_ws``, which skips nulls)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, computed exactly.

    Rounding an averaged double can land on the wrong side of a half (1.005 is
    stored as 1.00499...). With integer inputs the rounded value is
    ``sign(n) * floor((2 * 10^p * |n| + d) / (2d)) / 10^p``, done in 38-digit
    decimals so it cannot overflow.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scale = 10 ** places
    scaled = (F.abs(n) * (2 * scale) + d).cast("decimal(38,0)")
    two_d = (d * 2).cast("decimal(38,0)")
    # Remove the remainder first so the division is exact.
    quotient = ((scaled - scaled % two_d) / two_d).cast("decimal(38,0)")
    return (F.signum(n) * quotient.cast("double") / F.lit(float(scale)))


def signed_amount(txn_type: str | Column, amount: str | Column) -> Column:
    """Deposits add, purchases and withdrawals subtract, anything else adds 0."""
    t = _col(txn_type)
    a = F.coalesce(_col(amount).cast("bigint"), F.lit(0).cast("bigint"))
    return (F.when(t == "deposit", a)
            .when(t.isin("purchase", "withdrawal"), -a)
            .otherwise(F.lit(0).cast("bigint")))
