"""Event-time window counts that are appended once a window can no longer change.

The watermark trails the largest event time seen by ``delay``. A window is
emitted (appended) when the watermark passes its end. A row is dropped as
too late when it is older than the watermark in force at the previous
micro-batch: Spark keeps that one-batch lag for late events so that chained
stateful operators (here deduplication, then the window count) agree on
what is late. Replayed records are removed within the
same watermark, so state for both operators is bounded by ``delay`` plus one
window, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def parquet_stream(spark: SparkSession, source_dir: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files in ``source_dir`` as an unbounded table."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def window_counts(records: DataFrame, time_col: str = "ts", size: str = "1 hour",
                  delay: str = "2 hours", id_col: str | None = "seq",
                  value_col: str = "duration") -> DataFrame:
    """Calls and total ``value_col`` per tumbling ``size`` window of ``time_col``.

    With ``id_col``, records repeating an id within the watermark count once.
    """
    watermarked = records.withWatermark(time_col, delay)
    if id_col:
        watermarked = watermarked.dropDuplicatesWithinWatermark([id_col])
    return (watermarked.groupBy(F.window(time_col, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum(value_col).cast("bigint").alias("total_duration"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "calls", "total_duration"))


def start_append(counts: DataFrame, output_dir: str, checkpoint_dir: str,
                 every: str | None = None) -> StreamingQuery:
    """Append closed windows to Parquet files; the file sink's log makes each window appear once.

    ``every=None`` processes what is available and stops.
    """
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start(output_dir)
