"""Shared fragments for the DuckDB statements that restate each analysis."""

from __future__ import annotations


def ymd_date(expr: str) -> str:
    """DuckDB: trimmed year-month-day text naming a real day, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime(trim({expr}), '%Y-%m-%d') AS DATE) END)")


def us_day(expr: str) -> str:
    """DuckDB: MM/dd/yyyy text as a midnight timestamp, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN try_strptime({expr}, '%m/%d/%Y') END)")


def us_clock(expr: str) -> str:
    """DuckDB: MM/dd/yyyy hh:mm:ss AM|PM text on a 12-hour clock as a timestamp, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
            f"THEN try_strptime({expr}, '%m/%d/%Y %I:%M:%S %p') END)")


def half_up(num: str, den: str, places: int = 2) -> str:
    """DuckDB: num / den rounded half away from zero, exactly, as a DOUBLE."""
    scale = 10 ** places
    return (f"(CAST(sign({num}) * ((2 * {scale} * abs(CAST({num} AS HUGEINT)) + {den}) "
            f"// (2 * {den})) AS DOUBLE) / {scale})")
