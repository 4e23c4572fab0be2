"""Archive emergency calls as CSV files, each distinct row once, as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.plans.incidents import normalize_dates


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Calls with parsed dates, without rows that were seen before, in this batch or any earlier one.

    Copies may arrive at any time, so every row must be remembered; the state
    holds a 32-byte digest of each instead of the row. Empty text becomes null.
    """
    text = [name for name, kind in calls.dtypes if kind == "string"]
    rows = normalize_dates(calls.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text}))
    digest = F.unhex(F.sha2(F.to_json(F.struct(*rows.columns)), 256))
    return rows.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
