"""Emergency-call analytics over unit dispatch rows.

``calls`` is the dispatch table: one row per unit sent to a call, with the
call date, watch date and availability time as received text. Most questions
run on :func:`normalize_dates`, which parses the three texts once; because it
is a projection, Catalyst prunes it down to the columns each question needs
and only the texts a question uses are parsed.

Scalar answers used as filters (the newest incident day, the largest delay,
the busiest month) stay in the plan as scalar subqueries; nothing is
collected to the driver and pasted back as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import (
    month_start_ts,
    parse_us_clock_timestamp,
    parse_us_date,
    parse_us_day_timestamp,
    year_bounds,
)
from larkspur.operators.aggregates import distinct_count_with_null, ranked_quantiles
from larkspur.operators.ordering import top_k
from larkspur.plans.sqltext import us_clock, us_day
from larkspur.session import use_utc
from larkspur.tables import read_table

DATE_TEXTS = ("CallDate", "WatchDate", "AvailableDtTm")


def normalize_dates(calls: DataFrame) -> DataFrame:
    """Replace the three date texts with IncidentDate, OnWatchDate and AvailableDtTs."""
    return calls.withColumns({
        "IncidentDate": parse_us_day_timestamp("CallDate"),
        "OnWatchDate": parse_us_date("WatchDate"),
        "AvailableDtTs": parse_us_clock_timestamp("AvailableDtTm"),
    }).drop(*DATE_TEXTS)


def call_type_count(calls: DataFrame) -> DataFrame:
    """Distinct call types, null counting as one value."""
    return calls.agg(distinct_count_with_null("CallType").alias("call_types"))


def known_call_type_count(calls: DataFrame) -> DataFrame:
    """Distinct non-null call types."""
    return calls.agg(F.count_distinct("CallType").alias("known_call_types"))


def call_types(calls: DataFrame) -> DataFrame:
    """Each non-null call type once."""
    return calls.select("CallType").where(F.col("CallType").isNotNull()).distinct()


def latest_incident(normalized: DataFrame) -> DataFrame:
    """The newest incident date."""
    return normalized.agg(F.max("IncidentDate").alias("latest_incident"))


def _recent(normalized: DataFrame, days: int) -> DataFrame:
    """Rows with ``newest - days <= IncidentDate < newest``, newest the latest incident."""
    newest = latest_incident(normalized).scalar()
    lower = F.date_sub(F.to_date(newest), days).cast("timestamp")
    return normalized.where((F.col("IncidentDate") >= lower) & (F.col("IncidentDate") < newest))


def recent_calls(normalized: DataFrame, days: int = 7) -> DataFrame:
    """Rows from the ``days`` days before the newest incident day; that day itself excluded."""
    return _recent(normalized, days).select("RowID", "CallNumber", "UnitID", "CallType", "IncidentDate")


def recent_dates(normalized: DataFrame, days: int = 7) -> DataFrame:
    """The distinct incident days of :func:`recent_calls`, newest first."""
    return (_recent(normalized, days).select("IncidentDate").distinct()
            .orderBy(F.col("IncidentDate").desc()))


def incident_years(normalized: DataFrame) -> DataFrame:
    """The incident year of every row, newest first, nulls last."""
    return (normalized.select(F.year("IncidentDate").alias("IncidentYear"))
            .orderBy(F.col("IncidentYear").desc_nulls_last()))


def distinct_years(normalized: DataFrame) -> DataFrame:
    """Each incident year once, newest first, nulls last."""
    return (normalized.select(F.year("IncidentDate").alias("IncidentYear")).distinct()
            .orderBy(F.col("IncidentYear").desc_nulls_last()))


def _counted_by(calls: DataFrame, key: str) -> DataFrame:
    return calls.groupBy(key).agg(F.count("CallNumber").alias("call_count"))


def calls_by_type(calls: DataFrame) -> DataFrame:
    """Rows with a call number per call type, largest first (null type a group)."""
    return (_counted_by(calls, "CallType")
            .orderBy(F.col("call_count").desc(), F.col("CallType").asc_nulls_first()))


def calls_by_zip(calls: DataFrame) -> DataFrame:
    """Rows with a call number per zip code, largest first (null zip a group)."""
    return (_counted_by(calls, "Zipcode")
            .orderBy(F.col("call_count").desc(), F.col("Zipcode").asc_nulls_first()))


def top_zip_codes(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` zip codes with the most rows, ranked 1..k."""
    order = [F.col("call_count").desc(), F.col("Zipcode").asc_nulls_first()]
    return top_k(_counted_by(calls, "Zipcode"), order, k)


def alarm_delay_stats(calls: DataFrame) -> DataFrame:
    """Total alarms and the mean, largest and smallest delay."""
    return calls.agg(F.sum("NumAlarms").alias("total_alarms"),
                     F.avg("Delay").alias("avg_delay"),
                     F.max("Delay").alias("max_delay"),
                     F.min("Delay").alias("min_delay"))


def _in_year(normalized: DataFrame, year: int) -> DataFrame:
    lo, hi = year_bounds(year)
    return normalized.where((F.col("IncidentDate") >= lo) & (F.col("IncidentDate") < hi))


def type_dates_in_year(normalized: DataFrame, year: int = 2018) -> DataFrame:
    """Distinct (call type, incident date) pairs within ``year``."""
    return _in_year(normalized, year).select("CallType", "IncidentDate").distinct()


def types_in_year(normalized: DataFrame, year: int = 2018) -> DataFrame:
    """Distinct call types within ``year``, null included."""
    return _in_year(normalized, year).select("CallType").distinct()


def monthly_calls(normalized: DataFrame, year: int = 2018) -> DataFrame:
    """Rows with a call number per month of ``year``."""
    return (_in_year(normalized, year)
            .groupBy(F.month("IncidentDate").alias("month"))
            .agg(F.count("CallNumber").alias("call_count")))


def peak_month_count(normalized: DataFrame, year: int = 2018) -> DataFrame:
    """The largest monthly count in ``year`` (null when the year has no calls)."""
    return monthly_calls(normalized, year).agg(F.max("call_count").alias("peak_call_count"))


def peak_months(normalized: DataFrame, year: int = 2018) -> DataFrame:
    """The month or months of ``year`` with the largest count, ties kept."""
    monthly = monthly_calls(normalized, year)
    peak = monthly.agg(F.max("call_count")).scalar()
    return monthly.where(F.col("call_count") == peak)


def worst_delay(calls: DataFrame) -> DataFrame:
    """Call type and address of every row tied at the largest delay."""
    largest = calls.agg(F.max("Delay")).scalar()
    return calls.where(F.col("Delay") == largest).select("CallType", "Address")


def delay_by_call_type(calls: DataFrame) -> DataFrame:
    """Per call type: rows and the mean, smallest and largest delay."""
    return calls.groupBy("CallType").agg(F.count(F.lit(1)).alias("calls"),
                                         F.avg("Delay").alias("avg_delay"),
                                         F.min("Delay").alias("min_delay"),
                                         F.max("Delay").alias("max_delay"))


def delay_quantiles_approx(calls: DataFrame) -> DataFrame:
    """The delays nearest to the 0.8 and 0.95 quantiles of each call type."""
    return ranked_quantiles(calls, "CallType", "Delay", {"q80": 0.8, "q95": 0.95})


def yearly_calls_by_type(normalized: DataFrame) -> DataFrame:
    """Rows with a call number per incident year and call type."""
    return (normalized.groupBy(F.year("IncidentDate").alias("IncidentYear"), "CallType")
            .agg(F.count("CallNumber").alias("call_count")))


def battalion_delay_percentiles(normalized: DataFrame) -> DataFrame:
    """Per battalion and incident month: rows, and the exact median and 90th percentile delay.

    Exact percentiles keep one counter per distinct delay value in each
    group and merge them across map tasks, so a battalion holding a third
    of all calls costs memory in proportion to its distinct delays (delays
    have two decimals), not its rows.
    """
    p = F.percentile("Delay", [0.5, 0.9])
    return (normalized.groupBy("Battalion", month_start_ts("IncidentDate").alias("month"))
            .agg(F.count(F.lit(1)).alias("calls"), p.alias("p"))
            .select("Battalion", "month", "calls",
                    F.col("p")[0].alias("p50_delay"), F.col("p")[1].alias("p90_delay")))


# --------------------------------------------------------------------------
# Entry points over a folder of stored tables (timestamps are UTC wall-clock)
# --------------------------------------------------------------------------

def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "fire_calls")


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_dates(_calls(spark, tables_dir))


def surge_days(calls: DataFrame, days: int = 28) -> DataFrame:
    """Days on which a battalion had far more calls than on average in the ``days`` before: Battalion, day, calls, baseline.

    "Far more" is three times the square root of the average above it, which is
    rare by chance alone. The first ``days`` of the table only serve as baseline.
    The window runs over one row per battalion and day.
    """
    dated = calls.select("Battalion", parse_us_date("CallDate").alias("day"), "CallNumber").where(F.col("day").isNotNull())
    daily = dated.groupBy("Battalion", "day").agg(F.count_distinct("CallNumber").alias("calls"))
    before = Window.partitionBy("Battalion").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    judged = daily.withColumn("baseline", F.coalesce(F.sum("calls").over(before), F.lit(0)) / days)
    first = F.broadcast(dated.agg(F.date_add(F.min("day"), days).alias("first")))
    return judged.crossJoin(first).where((F.col("day") >= F.col("first")) & (
        F.col("calls") > F.col("baseline") + 3 * F.sqrt("baseline"))).drop("first")


def fire_surge_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surge_days(read_table(spark, tables_dir, "fire_calls"))


def fire_call_type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_type_count(_calls(spark, tables_dir))


def fire_known_call_type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known_call_type_count(_calls(spark, tables_dir))


def fire_call_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_types(_calls(spark, tables_dir))


def fire_normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalized(spark, tables_dir)


def fire_latest_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_incident(_normalized(spark, tables_dir))


def fire_recent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_calls(_normalized(spark, tables_dir))


def fire_recent_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_dates(_normalized(spark, tables_dir))


def fire_incident_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_years(_normalized(spark, tables_dir))


def fire_distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_years(_normalized(spark, tables_dir))


def fire_calls_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_by_type(_calls(spark, tables_dir))


def fire_calls_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_by_zip(_calls(spark, tables_dir))


def fire_top_zip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_zip_codes(_calls(spark, tables_dir))


def fire_alarm_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarm_delay_stats(_calls(spark, tables_dir))


def fire_type_dates_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_dates_in_year(_normalized(spark, tables_dir))


def fire_types_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return types_in_year(_normalized(spark, tables_dir))


def fire_monthly_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_calls(_normalized(spark, tables_dir))


def fire_peak_month_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_month_count(_normalized(spark, tables_dir))


def fire_peak_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_months(_normalized(spark, tables_dir))


def fire_worst_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worst_delay(_calls(spark, tables_dir))


def fire_delay_by_call_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_by_call_type(_calls(spark, tables_dir))


def fire_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_quantiles_approx(_calls(spark, tables_dir))


def fire_yearly_calls_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_calls_by_type(_normalized(spark, tables_dir))


def fire_battalion_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return battalion_delay_percentiles(_normalized(spark, tables_dir))


# --------------------------------------------------------------------------
# The same answers in DuckDB's dialect over the stored tables
# --------------------------------------------------------------------------

_INCIDENT = us_day("CallDate")
_IN_2018 = f"{_INCIDENT} >= TIMESTAMP '2018-01-01' AND {_INCIDENT} < TIMESTAMP '2019-01-01'"

CALL_TYPE_COUNT_SQL = "SELECT COUNT(*) AS call_types FROM (SELECT DISTINCT CallType FROM fire_calls) d"

KNOWN_CALL_TYPE_COUNT_SQL = "SELECT COUNT(DISTINCT CallType) AS known_call_types FROM fire_calls"

CALL_TYPES_SQL = "SELECT DISTINCT CallType FROM fire_calls WHERE CallType IS NOT NULL"

LATEST_INCIDENT_SQL = f"SELECT MAX({_INCIDENT}) AS latest_incident FROM fire_calls"

RECENT_CALLS_SQL = f"""
WITH n AS (SELECT RowID, CallNumber, UnitID, CallType, {_INCIDENT} AS IncidentDate FROM fire_calls),
l AS (SELECT MAX(IncidentDate) AS m FROM n)
SELECT RowID, CallNumber, UnitID, CallType, IncidentDate FROM n, l
WHERE IncidentDate >= CAST(CAST(l.m AS DATE) - INTERVAL 7 DAY AS TIMESTAMP) AND IncidentDate < l.m
"""

RECENT_DATES_SQL = f"""
SELECT DISTINCT IncidentDate FROM ({RECENT_CALLS_SQL}) r ORDER BY IncidentDate DESC
"""

INCIDENT_YEARS_SQL = f"""
SELECT CAST(year({_INCIDENT}) AS INTEGER) AS IncidentYear FROM fire_calls
ORDER BY IncidentYear DESC NULLS LAST
"""

DISTINCT_YEARS_SQL = f"""
SELECT DISTINCT CAST(year({_INCIDENT}) AS INTEGER) AS IncidentYear FROM fire_calls
ORDER BY IncidentYear DESC NULLS LAST
"""

CALLS_BY_TYPE_SQL = """
SELECT CallType, COUNT(CallNumber) AS call_count FROM fire_calls GROUP BY CallType
ORDER BY call_count DESC, CallType NULLS FIRST
"""

CALLS_BY_ZIP_SQL = """
SELECT Zipcode, COUNT(CallNumber) AS call_count FROM fire_calls GROUP BY Zipcode
ORDER BY call_count DESC, Zipcode NULLS FIRST
"""

TOP_ZIP_CODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY call_count DESC, Zipcode NULLS FIRST) AS INTEGER) AS rank,
       Zipcode, call_count
FROM (SELECT Zipcode, COUNT(CallNumber) AS call_count FROM fire_calls GROUP BY Zipcode) g
ORDER BY rank LIMIT 20
"""

ALARM_DELAY_STATS_SQL = """
SELECT CAST(SUM(NumAlarms) AS BIGINT) AS total_alarms, AVG(Delay) AS avg_delay,
       MAX(Delay) AS max_delay, MIN(Delay) AS min_delay
FROM fire_calls
"""

TYPE_DATES_IN_YEAR_SQL = f"""
SELECT DISTINCT CallType, {_INCIDENT} AS IncidentDate FROM fire_calls WHERE {_IN_2018}
"""

TYPES_IN_YEAR_SQL = f"SELECT DISTINCT CallType FROM fire_calls WHERE {_IN_2018}"

MONTHLY_CALLS_SQL = f"""
SELECT CAST(month({_INCIDENT}) AS INTEGER) AS month, COUNT(CallNumber) AS call_count
FROM fire_calls WHERE {_IN_2018} GROUP BY 1
"""

PEAK_MONTH_COUNT_SQL = f"SELECT MAX(call_count) AS peak_call_count FROM ({MONTHLY_CALLS_SQL}) m"

PEAK_MONTHS_SQL = f"""
SELECT month, call_count FROM ({MONTHLY_CALLS_SQL}) m
WHERE call_count = (SELECT MAX(call_count) FROM ({MONTHLY_CALLS_SQL}) x)
"""

WORST_DELAY_SQL = """
SELECT CallType, Address FROM fire_calls WHERE Delay = (SELECT MAX(Delay) FROM fire_calls)
"""

DELAY_BY_CALL_TYPE_SQL = """
SELECT CallType, COUNT(*) AS calls, AVG(Delay) AS avg_delay, MIN(Delay) AS min_delay,
       MAX(Delay) AS max_delay
FROM fire_calls GROUP BY CallType
"""

YEARLY_CALLS_BY_TYPE_SQL = f"""
SELECT CAST(year({_INCIDENT}) AS INTEGER) AS IncidentYear, CallType, COUNT(CallNumber) AS call_count
FROM fire_calls GROUP BY 1, 2
"""

NORMALIZE_DATES_SQL = f"""
SELECT * EXCLUDE (CallDate, WatchDate, AvailableDtTm),
       {_INCIDENT} AS IncidentDate,
       CAST({us_day('WatchDate')} AS DATE) AS OnWatchDate,
       {us_clock('AvailableDtTm')} AS AvailableDtTs
FROM fire_calls
"""

BATTALION_DELAY_PERCENTILES_SQL = f"""
SELECT Battalion, CAST(date_trunc('month', {_INCIDENT}) AS DATE) AS month, COUNT(*) AS calls,
       CAST(quantile_cont(Delay, 0.5) AS DOUBLE) AS p50_delay,
       CAST(quantile_cont(Delay, 0.9) AS DOUBLE) AS p90_delay
FROM fire_calls GROUP BY 1, 2
"""

SURGE_DAYS_SQL = f"""
WITH d AS (SELECT Battalion, CAST({us_day('CallDate')} AS DATE) AS day, CallNumber FROM fire_calls),
n AS (SELECT Battalion, day, COUNT(DISTINCT CallNumber) AS calls FROM d WHERE day IS NOT NULL GROUP BY ALL),
b AS (SELECT n.Battalion, n.day, n.calls, COALESCE(SUM(m.calls), 0) / 28 AS baseline
      FROM n LEFT JOIN n m ON m.Battalion IS NOT DISTINCT FROM n.Battalion AND m.day BETWEEN n.day - 28 AND n.day - 1 GROUP BY ALL)
SELECT Battalion, day, calls, baseline FROM b
WHERE day >= (SELECT MIN(day) + 28 FROM n) AND calls > baseline + 3 * sqrt(baseline)
"""
