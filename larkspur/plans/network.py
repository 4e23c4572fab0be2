"""Standing of phone subscribers in the call network."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import work_folder
from larkspur.tables import read_table


def network_rank(records: DataFrame, work_dir: str, follow: float = 0.85, error: float = 0.0005) -> DataFrame:
    """(subscriber_id, rank, callers): how much standing each subscriber gets from the people who call them.

    Every subscriber shares ``follow`` of their rank equally among the different
    people they called; those who called nobody share it among everyone. The
    rest is the same for all. Ranks add up to 1. Repeated calls, calls to
    oneself and links to a missing id don't count.

    Ranks are passed along the links until no rank changes by more than
    ``error`` of the part that all get alike. By then every rank is within
    ``error`` of its final value, relative to it: what is still missing follows
    the same links as the ranks do, starting from at most that fraction of
    where they start.

    Links and the ranks of each pass are written under ``work_dir``, so a lost
    executor repeats one pass at most. Calls to one person are added up before
    they are shuffled, however many callers that person has.
    """
    spark = records.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    pairs = kept(records.select("caller_id", "callee_id").distinct(), "pairs")
    links = pairs.where("caller_id <> callee_id")
    linked = F.coalesce(F.col("caller_id") != F.col("callee_id"), F.lit(False)).cast("int")
    end = lambda who, called, callers: F.struct(F.col(who).alias("subscriber_id"), called.alias("called"), callers.alias("callers"))
    ends = pairs.select(F.inline(F.array(end("caller_id", linked, F.lit(0)), end("callee_id", F.lit(0), linked))))
    people = kept(ends.where("subscriber_id is not null").groupBy("subscriber_id").agg(
        F.sum("called").alias("called"), F.sum("callers").alias("callers")), "subscribers")
    size = people.count()
    if not size:
        return people.select("subscriber_id", F.lit(0.0).alias("rank"), "callers")

    alike = (1 - follow) / size
    ranks = people.withColumns({"rank": F.lit(1 / size), "change": F.lit(1.0)})
    for turn in count():
        unshared, change = ranks.agg(F.sum(F.when(F.col("called") == 0, F.col("rank")).otherwise(0.0)), F.max("change")).first()
        if change <= error * alike:
            return ranks.select("subscriber_id", "rank", "callers")
        shares = ranks.where("called > 0").select(F.col("subscriber_id").alias("caller_id"), (F.col("rank") / F.col("called")).alias("share"))
        received = links.join(shares, "caller_id").groupBy(F.col("callee_id").alias("subscriber_id")).agg(F.sum("share").alias("received"))
        rank = F.lit(alike + follow * unshared / size) + follow * F.coalesce("received", F.lit(0.0))
        ranks = kept(ranks.join(received, "subscriber_id", "left").select(
            "subscriber_id", "called", "callers", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")), f"ranks-{turn}")


def call_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_rank(read_table(spark, tables_dir, "call_records"), work_folder(spark, "call-network"))
