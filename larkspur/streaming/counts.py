"""Running counts over CSV files as they land in a folder.

The source is Spark's file stream: the checkpoint records which files each
micro-batch read, so a restart neither loses nor repeats a file. Counts are
kept in Spark's state store, one entry per group; state grows with the
number of distinct groups, not with rows (use :mod:`larkspur.streaming.windows`
when keys are unbounded).

Two ways to publish the counts:

* complete snapshots: every trigger writes the whole result to a fresh
  attempt folder of its batch, committed afterwards; readers take the newest;
* updates only: every trigger writes just the groups it changed; readers
  keep, per group, the row of the newest trigger that wrote it. Older folders
  are brought together from time to time, so readers open a bounded number.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larkspur.plans.candy import KEYS
from larkspur.schemas import CANDY_TEXT_SCHEMA
from larkspur.streaming import folders
from larkspur.streaming.sinks import stream_group_count

DEFAULT_TRIGGER = "60 seconds"
# Folders of changed groups that a reader has to bring together at most.
MOST_FOLDERS = 20


def csv_stream(spark: SparkSession, source_dir: str, schema: StructType,
               max_files_per_trigger: int | None = None, **options: bool | str) -> DataFrame:
    """New CSV files (with a header) in ``source_dir`` as an unbounded table; ``options`` go to the CSV reader."""
    reader = spark.readStream.schema(schema).option("header", True).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir)


def candy_count_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count per (State, Color) of rows with a Count, fields read as text."""
    tallies = csv_stream(spark, source_dir, CANDY_TEXT_SCHEMA, max_files_per_trigger)
    return stream_group_count(tallies, KEYS, "Count", "agg_count")


def _trigger(writer, every: str | None):
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def start_complete_snapshots(counts: DataFrame, output_dir: str, checkpoint_dir: str,
                             every: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Write the whole result on each trigger as a committed snapshot folder.

    ``every=None`` processes what has landed and stops.
    """
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if folders.is_committed(session, output_dir, batch_id):
            return  # a replayed batch: its snapshot is already complete
        path = folders.attempt_path(output_dir, batch_id)
        batch.write.parquet(path)
        folders.commit(session, output_dir, batch_id, path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, every).start()


def read_latest_snapshot(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """The newest committed snapshot, or None before the first trigger."""
    n = folders.latest_committed(spark, output_dir)
    return None if n is None else spark.read.parquet(folders.committed_path(spark, output_dir, n))


def start_update_batches(counts: DataFrame, output_dir: str, checkpoint_dir: str,
                         every: str | None = DEFAULT_TRIGGER, keys: Sequence[str] = KEYS,
                         most_folders: int = MOST_FOLDERS) -> StreamingQuery:
    """Write only the groups each trigger changed, one committed folder per trigger.

    The marker of a trigger names all folders that hold current counts. When
    there are more than ``most_folders``, the newest row of every group in them is
    written to one folder that takes their place.
    """
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        latest = folders.latest_committed(session, output_dir)
        if latest is not None and batch_id <= latest:
            return  # a replayed batch
        path = folders.attempt_path(output_dir, batch_id)
        batch.write.parquet(path)
        current = [*(folders.commit_note(session, output_dir, latest)["current"] if latest is not None else []), path]
        if len(current) > most_folders:
            together = folders.attempt_path(output_dir, batch_id)
            _newest(session, output_dir, current, keys).write.parquet(together)
            current = [together]
        folders.commit(session, output_dir, batch_id, path, {"current": current})

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, every).start()


def _newest(spark: SparkSession, output_dir: str, paths: list[str], keys: Sequence[str]) -> DataFrame:
    """Per group, the row from the newest trigger among some committed folders."""
    # One scan over all folders; their names supply batch_id.
    rows = spark.read.option("basePath", output_dir).parquet(*paths)
    value_cols = [c for c in rows.columns if c not in keys and c not in ("batch_id", "attempt")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def read_latest_updates(spark: SparkSession, output_dir: str, keys: Sequence[str] = KEYS) -> DataFrame | None:
    """The current count of every group, or None before the first trigger; opens one marker."""
    latest = folders.latest_committed(spark, output_dir)
    return None if latest is None else _newest(spark, output_dir, folders.commit_note(spark, output_dir, latest)["current"], keys)


def _caught_up(query: StreamingQuery, one_batch_takes_all: bool) -> bool:
    status = query.status
    if status.get("isTriggerActive") or status.get("message") != "Waiting for next trigger":
        return False
    if not status.get("isDataAvailable"):
        return True  # the last trigger found nothing new
    progress = query.lastProgress
    if not progress:
        return False
    sources = progress.get("sources", [])
    known = [s.get("latestOffset") for s in sources]
    if all(k not in (None, "None") for k in known):
        return all(s.get("endOffset") == s.get("latestOffset") for s in sources)
    return one_batch_takes_all


def run_until_caught_up(query: StreamingQuery, one_batch_takes_all: bool = False,
                        poll_seconds: float = 0.2) -> None:
    """Wait until every file landed before the call is processed, then stop the query.

    For interval triggers; a run-once query ends by itself, so await its
    termination instead. By default this waits for a trigger that finds no new
    data. If the source hands every available file to one batch, because no
    per-trigger file cap is set, say so with ``one_batch_takes_all``: the query
    is then stopped as soon as a batch has finished.
    """
    try:
        while query.isActive and not _caught_up(query, one_batch_takes_all):
            time.sleep(poll_seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
