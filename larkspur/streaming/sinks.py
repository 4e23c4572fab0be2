"""Generic stream building blocks: grouped counts, a CSV append sink and a micro-batch callback."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Text comes back as it was: spaces stay and quotes are doubled.
EXACT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "emptyValue": ""}


def stream_group_count(stream: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Running count of non-null ``col`` per group; its state holds one entry per group."""
    return stream.groupBy(*keys).agg(F.count(col).alias(name))


def _trigger(writer, every: str | None):
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def start_csv_append(stream: DataFrame, path: str, checkpoint_dir: str,
                     every: str | None = None) -> StreamingQuery:
    """Append the rows of a stream without aggregation state to CSV files with a header.

    The file sink's own log records which files each batch committed, so a
    restart neither loses nor repeats rows. ``every=None`` processes what is
    available and stops.
    """
    writer = (stream.writeStream.format("csv").outputMode("append").options(**EXACT_CSV)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, every).start(path)


def read_csv_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What :func:`start_csv_append` has committed at ``path``; empty text comes back as null."""
    return spark.read.schema(schema).options(**EXACT_CSV).csv(path)


def start_batch_callback(stream: DataFrame, callback: Callable[[DataFrame, int], None],
                         checkpoint_dir: str, every: str | None = None,
                         output_mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch, with its id, to ``callback`` on the driver.

    The callback receives a DataFrame (the batch stays distributed) and should
    be idempotent per batch id: after a failure the last batch is offered again.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(callback)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, every).start()
