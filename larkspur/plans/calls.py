"""Phone call records: replays removed, per-caller statistics and hourly counts.

A replay is an exact copy of an earlier record (same ``seq``), so every
question first keeps one row per ``seq``. The deduplication and the
groupings are built-in aggregates with map-side combining; the help line
that receives a tenth of all calls is a callee, never a grouping key here,
and per-caller statistics go through (caller, callee) first so no single
reducer sees a hot caller's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.session import use_utc
from larkspur.tables import read_table

#: In microseconds.
SECOND = 1_000_000


def dedup_replays(records: DataFrame) -> DataFrame:
    """Each distinct record once (replays are exact copies)."""
    return records.distinct()


def _one_per_call(records: DataFrame) -> DataFrame:
    """One row per ``seq``: equal ``seq`` means an identical replayed row."""
    return records.dropDuplicates(["seq"])


def caller_stats(records: DataFrame) -> DataFrame:
    """Per caller: distinct calls and callees, total talk time, first and last call."""
    calls = _one_per_call(records)
    pairs = calls.groupBy("caller_id", "callee_id").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("duration"),
        F.min("ts").alias("first_call"), F.max("ts").alias("last_call"))
    return pairs.groupBy("caller_id").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.count(F.lit(1)).alias("callees"),
        F.sum("duration").cast("bigint").alias("total_duration"),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"))


def hourly_counts(records: DataFrame) -> DataFrame:
    """Calls and total duration per one-hour event-time window aligned to the hour (UTC)."""
    calls = _one_per_call(records)
    return (calls.groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("duration").cast("bigint").alias("total_duration"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "calls", "total_duration"))


def daily_top_callees(records: DataFrame, k: int = 5, salt: int = 16) -> DataFrame:
    """Per UTC day, the ``k`` callees reached by the most distinct callers, ranked 1..k.

    Ties are broken by the smaller callee id. The ranking is a two-stage
    top-k: callees are first ranked within (day, callee hash mod ``salt``)
    slices and only each slice's best ``k`` go on to the per-day ranking, so
    no task ever ranks all of a busy day's callees. Exact, because a day's
    top ``k`` are each among the top ``k`` of their own slice.
    """
    # The UTC day from epoch seconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    pairs = records.select(day.alias("day"), "callee_id", "caller_id").distinct()
    counted = pairs.groupBy("day", "callee_id").agg(F.count(F.lit(1)).alias("callers"))
    order = [F.col("callers").desc(), F.col("callee_id").asc()]
    sliced = counted.withColumn("slice", F.pmod(F.xxhash64("callee_id"), F.lit(salt)))
    in_slice = Window.partitionBy("day", "slice").orderBy(*order)
    candidates = (sliced.withColumn("r", F.row_number().over(in_slice))
                  .where(F.col("r") <= k).drop("r", "slice"))
    in_day = Window.partitionBy("day").orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(in_day).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "callee_id", "callers"))


def peak_concurrency(records: DataFrame) -> DataFrame:
    """Per hour, the most calls in progress at one moment and when that peak was first reached.

    A call adds one when it starts and takes one away when it ends. The changes
    are summed per moment, then per minute, so only minutes (few, whatever the
    number of calls) go through one running total; the moments of each minute
    start from the calls carried over into it.
    """
    unique = _one_per_call(records.where("duration > 0"))
    start = F.unix_micros("ts")
    end = start + F.col("duration").cast("long") * SECOND
    moments = (unique.select(F.inline(F.array(F.struct(start.alias("at"), F.lit(1).alias("change")),
                                              F.struct(end.alias("at"), F.lit(-1).alias("change")))))
               .groupBy("at").agg(F.sum("change").alias("change"))
               .withColumn("minute", F.floor(F.col("at") / (60 * SECOND))))
    in_order = Window.orderBy("minute")
    minutes = moments.groupBy("minute").agg(F.sum("change").alias("change")).select(
        "minute", F.sum("change").over(in_order).alias("after"), F.lead("minute").over(in_order).alias("next"))
    carried = minutes.where("next is not null").select(
        F.explode(F.sequence(F.col("minute") + 1, "next")).alias("minute"), F.col("after").alias("change"))
    changes = carried.select((F.col("minute") * 60 * SECOND).alias("at"), "change", "minute").union(
        moments.select("at", "change", "minute"))
    calls = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    peaks = changes.withColumn("calls", calls).groupBy(F.floor(F.col("minute") / 60).alias("hour")).agg(
        F.max(F.struct("calls", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.where("peak.calls > 0").select(
        F.timestamp_micros(F.col("hour") * 3600 * SECOND).alias("window_start"), F.col("peak.calls").alias("peak_calls"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_start"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "call_records")


def call_dedup_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_replays(_records(spark, tables_dir))


def call_caller_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return caller_stats(_records(spark, tables_dir))


def call_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_counts(_records(spark, tables_dir))


def call_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_concurrency(_records(spark, tables_dir))


def call_daily_top_callees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_top_callees(_records(spark, tables_dir))


DEDUP_REPLAYS_SQL = "SELECT DISTINCT caller_id, callee_id, duration, seq, ts FROM call_records"

CALLER_STATS_SQL = """
WITH c AS (SELECT DISTINCT caller_id, callee_id, duration, seq, ts FROM call_records)
SELECT caller_id, COUNT(DISTINCT seq) AS calls, COUNT(DISTINCT callee_id) AS callees,
       CAST(SUM(duration) AS BIGINT) AS total_duration, MIN(ts) AS first_call, MAX(ts) AS last_call
FROM c GROUP BY caller_id
"""

HOURLY_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT caller_id, callee_id, duration, seq, ts FROM call_records)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(DISTINCT seq) AS calls, CAST(SUM(duration) AS BIGINT) AS total_duration
FROM c GROUP BY 1, 2
"""

DAILY_TOP_CALLEES_SQL = """
WITH c AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, callee_id, COUNT(DISTINCT caller_id) AS callers
           FROM call_records GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY callers DESC, callee_id) AS INTEGER)
             AS rank, callee_id, callers FROM c)
SELECT * FROM r WHERE rank <= 5
"""

PEAK_CONCURRENCY_SQL = """
WITH calls AS (SELECT DISTINCT seq, ts AS began, ts + to_seconds(duration) AS ended FROM call_records WHERE duration > 0),
moments AS (SELECT t, SUM(change) AS change FROM
            (SELECT began AS t, 1 AS change FROM calls UNION ALL SELECT ended, -1 FROM calls) GROUP BY t),
levels AS (SELECT t, SUM(change) OVER (ORDER BY t) AS n, LEAD(t) OVER (ORDER BY t) AS until FROM moments),
pieces AS (SELECT n, h, GREATEST(t, h) AS t, until FROM (
               SELECT t, until, n, UNNEST(generate_series(date_trunc('hour', t), until, INTERVAL 1 HOUR)) AS h
               FROM levels WHERE n > 0) WHERE h < until),
peaks AS (SELECT h, MAX(n) AS n FROM pieces GROUP BY h)
SELECT h AS window_start, CAST(p.n AS BIGINT) AS peak_calls, MIN(t) AS peak_start
FROM pieces JOIN peaks p USING (h) WHERE pieces.n = p.n GROUP BY h, p.n
"""
