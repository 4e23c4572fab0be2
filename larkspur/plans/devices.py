"""IoT device readings per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.aggregates import ranked_quantiles
from larkspur.tables import read_table

HIGH_CO2 = 1400


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading.

    Each device sends one reading, and a reading sent twice arrives as an
    identical row, so rows with the same device_id are copies: keeping one
    row per device_id is the full-row distinct, hashed on one column.
    """
    return readings.dropDuplicates(["device_id"])


def country_stats(readings: DataFrame) -> DataFrame:
    """Per country name: devices, mean temperature, largest CO2 level, devices above 1400.

    After deduplication every device appears once, so the distinct device
    counts are plain counts: two shuffles (by device, then by country), both
    partially aggregated, and no distinct-aggregate expansion. A country
    holding a third of all devices reaches its reducer as one partial row per
    map task.
    """
    unique = distinct_readings(readings)
    return unique.groupBy("cn").agg(
        F.count("device_id").alias("devices"),
        F.avg("temp").alias("avg_temp"),
        F.max("c02_level").alias("max_c02_level"),
        F.count_if(F.col("c02_level") > HIGH_CO2).alias("high_co2_devices"))


def c02_quantiles_approx(readings: DataFrame) -> DataFrame:
    """The levels nearest to the 0.8 and 0.95 CO2 quantiles of each country code, all readings included."""
    return ranked_quantiles(readings, "cca3", "c02_level", {"q80": 0.8, "q95": 0.95})


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_readings")


def device_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_stats(_readings(spark, tables_dir))


def device_c02_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c02_quantiles_approx(_readings(spark, tables_dir))


COUNTRY_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_readings)
SELECT cn, COUNT(DISTINCT device_id) AS devices, AVG(temp) AS avg_temp,
       MAX(c02_level) AS max_c02_level,
       COUNT(DISTINCT CASE WHEN c02_level > 1400 THEN device_id END) AS high_co2_devices
FROM d GROUP BY cn
"""
