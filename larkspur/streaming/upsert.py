"""Merge a stream into a keyed table, by default so that the row with the highest order value wins.

Each micro-batch makes a new version of the table: the rows of the version
before and those of the batch together, grouped by key. A version is one plain
Parquet folder that any reader can open, named by a small commit marker;
nothing is overwritten or deleted, and readers never see a version that is
still being written. A batch costs work in proportion to the table, so give
large tables large batches (a longer trigger interval).

The marker also records which query (its checkpoint) and micro-batch made the
version: a micro-batch replayed after a failure finds itself in the newest
marker and is skipped. Rows that the table already holds change nothing when
the highest order value wins, so a whole stream may be replayed under another
checkpoint. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.streaming import folders

# Takes rows and their key columns and returns one row per key with the same
# columns. It is applied to the stored rows and a batch together.
Combine = Callable[[DataFrame, Sequence[str]], DataFrame]


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the largest ``order`` value (ties are identical replays)."""
    values = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values]).select(*rows.columns)


def read_table_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed table, or None before the first merge."""
    latest = folders.latest_committed(spark, table_dir)
    return None if latest is None else spark.read.parquet(folders.committed_path(spark, table_dir, latest))


def merge_rows(batch: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str], combine: Combine, source: str) -> None:
    """Merge one micro-batch of the query checkpointed at ``source`` into a new table version."""
    spark = batch.sparkSession
    latest = folders.latest_committed(spark, table_dir)
    rows = batch
    if latest is not None:
        note = folders.commit_note(spark, table_dir, latest)
        if note["source"] == source and batch_id <= note["batch"]:
            return  # this micro-batch was merged before the query last stopped
        rows = spark.read.schema(batch.schema).parquet(note["path"]).unionByName(batch)
    version = 0 if latest is None else latest + 1
    path = folders.attempt_path(table_dir, version)
    combine(rows, keys).write.parquet(path)
    folders.commit(spark, table_dir, version, path, {"source": source, "batch": batch_id})


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str], order: str, source: str) -> None:
    """:func:`merge_rows` where the row with the highest ``order`` value of each key wins."""
    merge_rows(batch, batch_id, table_dir, keys, partial(latest_per_key, order=order), source)


def start_upsert(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                 keys: Sequence[str] = ("caller_id", "callee_id"), order: str = "seq",
                 every: str | None = None) -> StreamingQuery:
    """Start merging ``stream`` into the keyed table at ``table_dir``.

    ``every=None`` merges what is available and stops.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_dir, keys, order, checkpoint_dir)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()
