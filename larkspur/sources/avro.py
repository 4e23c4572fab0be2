"""Avro files through Spark's built-in Avro data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The Avro source's class name; it resolves even where the short name is not registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def avro_scan(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    """Read Avro files using the schema embedded in them, or a reader schema if given."""
    reader = spark.read.format(AVRO)
    if avro_schema:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)


def avro_write(df: DataFrame, path: str, avro_schema: str | None = None) -> None:
    """Write ``df`` as Avro files, with the given record schema when one is named."""
    writer = df.write.format(AVRO)
    if avro_schema:
        writer = writer.option("avroSchema", avro_schema)
    writer.save(path)


def avro_roundtrip(spark: SparkSession, df: DataFrame, path: str, avro_schema: str) -> DataFrame:
    """Write ``df`` with ``avro_schema`` and read the files back through their embedded schema."""
    avro_write(df, path, avro_schema)
    return avro_scan(spark, path)
