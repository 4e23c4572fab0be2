"""Alerts on subscribers who call unusually many different people within a day, as call records stream in.

A person counts for a caller from a call to them until 24 hours after the last
such call. Calls of one pair on the same day are less than 24 hours apart, so
their first and last moments say everything about that day. These moments are
all that is kept: they are merged by minimum and maximum, so late rows find
their place however late they are, and repeated rows or batches change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.streaming import folders, sinks, upsert

#: In microseconds.
HOUR = 3_600_000_000
DAY = 24 * HOUR

PAIR_DAY = ("caller_id", "callee_id", "day")


def first_and_last(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with its earliest ``first`` and latest ``last``."""
    return rows.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def bursts(pair_days: DataFrame, least: int = 6) -> DataFrame:
    """(caller_id, first_alert, peak_reach) of callers who reached ``least`` people or more within 24 hours.

    ``pair_days`` has one row per caller, callee and day with the ``first`` and
    ``last`` call in microseconds. The reach goes up when a person starts to
    count and down when they no longer do. These changes are added up per
    caller and hour first, and each hour goes on from the sum of those before,
    so no task sees all changes of a busy caller.
    """
    following = F.lead("first").over(Window.partitionBy("caller_id", "callee_id").orderBy("day"))
    spans = pair_days.select("caller_id", "first", F.least(F.col("last") + DAY, following).alias("until"))
    step = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    changes = (spans.select("caller_id", F.inline(F.array(step("first", 1), step("until", -1))))
               .withColumn("hour", F.floor(F.col("at") / HOUR)))
    in_hour = Window.partitionBy("caller_id", "hour").orderBy("at")  # changes of one moment count together
    highest = F.coalesce(F.max("so_far").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The moments of an hour that may be the first alert, whatever is carried over: at most ``least``.
    rise = F.when((F.col("so_far") > highest) & (highest < least), F.struct("at", "so_far"))
    hours = (changes.withColumn("so_far", F.sum("change").over(in_hour)).withColumn("rise", rise)
             .groupBy("caller_id", "hour").agg(F.sum("change").alias("change"), F.max("so_far").alias("highest"),
                                               F.collect_list("rise").alias("rises")))
    before = Window.partitionBy("caller_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("carried", F.coalesce(F.sum("change").over(before), F.lit(0)))
    enough = F.filter("rises", lambda r: F.col("carried") + r["so_far"] >= least)
    reach = carried.select("caller_id", F.array_min(enough)["at"].alias("at"), (F.col("carried") + F.col("highest")).alias("reach"))
    return reach.where(F.col("reach") >= least).groupBy("caller_id").agg(
        F.timestamp_micros(F.min("at")).alias("first_alert"), F.max("reach").alias("peak_reach"))


def start_burst_alerts(records: DataFrame, calls_dir: str, alerts_dir: str, checkpoint_dir: str, least: int = 6,
                       every: str | None = None) -> StreamingQuery:
    """Keep the table of alerts at ``alerts_dir`` up to date after every micro-batch of call records.

    Records without a caller, a callee or a time don't count.
    ``calls_dir`` holds what is remembered of the calls. Each of its versions
    has one version of the alerts; if a run stops between the two, the batch is
    offered again and only the alerts are made. Read them with
    :func:`larkspur.streaming.upsert.read_table_version`.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = F.unix_micros("ts")
        days = batch.dropna(subset=["caller_id", "callee_id", "ts"]).select(
            "caller_id", "callee_id", F.floor(at / DAY).alias("day"), at.alias("first"), at.alias("last"))
        upsert.merge_rows(days, batch_id, calls_dir, PAIR_DAY, first_and_last, checkpoint_dir)
        version = folders.latest_committed(spark, calls_dir)
        if version != folders.latest_committed(spark, alerts_dir):
            path = folders.attempt_path(alerts_dir, version)
            bursts(upsert.read_table_version(spark, calls_dir), least).write.parquet(path)
            folders.commit(spark, alerts_dir, version, path)

    return sinks.start_batch_callback(records, update, checkpoint_dir, every)
