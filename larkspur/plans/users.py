"""User records: Avro files with the Person record schema, and interests that go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.schemas import PERSON_AVRO_SCHEMA
from larkspur.session import work_folder
from larkspur.sources.avro import avro_roundtrip
from larkspur.tables import read_table


def users_avro_roundtrip(spark: SparkSession, users: DataFrame, path: str) -> DataFrame:
    """Write ``users`` as Person records to ``path`` and read them back via the embedded schema."""
    return avro_roundtrip(spark, users, path, PERSON_AVRO_SCHEMA)


def interest_rules(users: DataFrame, per_thousand: int = 5) -> DataFrame:
    """How likely users with certain interests are to have a further one: antecedent, consequent, users, confidence, lift.

    A set of interests gives one rule per interest in it, if at least
    ``per_thousand`` of 1000 users have the whole set. Lift compares the
    likelihood with that of all users.
    """
    baskets = users.select(F.array_distinct(F.filter(F.coalesce("interests", F.array()), lambda i: i.isNotNull())).alias("items"))
    total = max(1, baskets.count())
    least = max(1, -(-per_thousand * total // 1000))
    # Half a user less, so that rounding can't raise the limit.
    common = FPGrowth(minSupport=(least - 0.5) / total).fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    rules = common.where(F.size("items") > 1).select("items", F.col("freq").alias("users"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_except("items", F.array("consequent")))
    before = common.select(F.col("items").alias("antecedent"), F.col("freq").alias("had"))
    alone = common.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("have"))
    confidence = F.col("users") / F.col("had")
    return rules.join(before, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "users", confidence.alias("confidence"), (confidence / (F.col("have") / total)).alias("lift"))


def user_interest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest_rules(read_table(spark, tables_dir, "user_records"))


def user_avro_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the stored user records through Avro files in the shared folder."""
    users = read_table(spark, tables_dir, "user_records")
    return users_avro_roundtrip(spark, users, work_folder(spark, "user_records_avro"))


AVRO_ROUNDTRIP_SQL = "SELECT username, favouriteNumber, interests FROM user_records"
