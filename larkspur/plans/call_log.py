"""One record per emergency call from its unit rows; calls whose rows contradict each other are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_us_clock_timestamp, parse_us_date
from larkspur.plans.sqltext import us_clock, us_day
from larkspur.session import use_utc, work_folder
from larkspur.tables import read_table

SHARED = ("IncidentDate", "CallType", "Address")


def call_log(calls: DataFrame, out_dir: str) -> DataFrame:
    """Return the calls whose rows agree; write all rows of the others to ``{out_dir}/contradictory_rows``.

    Rows agree if they hold at most one value each for date, type and address;
    a value missing in one row is taken from the others. Unit rows are grouped
    once, into ``{out_dir}/checked``, which both outcomes are read from.
    """
    spark = calls.sparkSession
    known = calls.withColumns({"IncidentDate": parse_us_date("CallDate"),
                               "_available": parse_us_clock_timestamp("AvailableDtTm")})
    agree = F.lit(True)
    for c in SHARED:
        agree &= F.coalesce(F.min(c) == F.max(c), F.lit(True))
    known.groupBy("CallNumber").agg(
        *(F.max(c).alias(c) for c in SHARED), F.count_distinct("UnitID").alias("units"),
        F.min("Delay").alias("response_delay"), F.max("_available").alias("last_available"),
        agree.alias("agree")).write.parquet(f"{out_dir}/checked")
    grouped = spark.read.parquet(f"{out_dir}/checked")
    calls.join(grouped.where("not agree"), "CallNumber", "left_semi").write.parquet(f"{out_dir}/contradictory_rows")
    return grouped.where("agree").drop("agree")


def fire_call_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return call_log(read_table(spark, tables_dir, "fire_calls"), work_folder(spark, "call-log"))


# The same answer in DuckDB's dialect over the stored table.
CALL_LOG_SQL = f"""
SELECT CallNumber, CAST(MAX(day) AS DATE) AS IncidentDate, MAX(CallType) AS CallType, MAX(Address) AS Address,
       COUNT(DISTINCT UnitID) AS units, MIN(Delay) AS response_delay, MAX(available) AS last_available
FROM (SELECT *, {us_day('CallDate')} AS day, {us_clock('AvailableDtTm')} AS available FROM fire_calls) c
GROUP BY CallNumber
HAVING COUNT(DISTINCT day) <= 1 AND COUNT(DISTINCT CallType) <= 1 AND COUNT(DISTINCT Address) <= 1
"""
