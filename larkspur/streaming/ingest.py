"""Run-once incremental ingestion of CSV files whose headers drift over time.

Files land under a source folder. Each run processes only files it has not
seen (Spark's file stream checkpoint records them), binds values by header
name rather than position, applies a stored schema and stops.

State kept apart from the output, under ``state_dir``:

* ``checkpoint/``: the stream's progress (which files were processed);
* ``schema/{version}.json``: the stored schema, one JSON line per column,
  a new version on every change. The first run infers it from the earliest
  file; later runs reuse it and never infer again.

Schema evolution modes, for a file whose header has a column the stored
schema lacks:

* ``addNewColumns``: add the column (text, or its hinted type) as a new
  schema version and fail the run; the next run succeeds with it;
* ``failOnNewColumns``: fail the run, schema unchanged, every time;
* ``rescue``: never fail; unknown columns and values that do not fit their
  type are kept as JSON in ``_rescued_data``;
* ``none``: drop unknown columns.

Type hints (``{"duration": "bigint"}``) force a column's type; a run holding a
non-empty value that does not fit fails before writing anything.

Each run is one micro-batch. A first Spark job reads the header of every new file,
and of large files no more than that; files are grouped by it, Spark's CSV reader reads each group as
text, and the groups are combined by column name. Only paths and header texts reach the
driver. Output goes to a fresh attempt folder under
``{output}/schema_version={v}/batch_id={n}/`` and is committed with a marker,
so a replayed batch is skipped and readers see only complete batches; nothing
is overwritten or deleted.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from larkspur.streaming import folders

ADD_NEW_COLUMNS = "addNewColumns"
FAIL_ON_NEW_COLUMNS = "failOnNewColumns"
RESCUE = "rescue"
IGNORE = "none"
MODES = (ADD_NEW_COLUMNS, FAIL_ON_NEW_COLUMNS, RESCUE, IGNORE)

RESCUE_COLUMN = "_rescued_data"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Larger than any file, so that a file is never cut and never shares a task.
WHOLE_FILE = str(1 << 40)
# Spark lists many files with one task each unless told otherwise.
LISTING = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
# So many headers are read without a Spark job.
FEW_FILES = 8
# Files up to this many bytes share tasks and are read whole for their header.
SMALL_FILE = 1 << 20
# The first line that isn't blank, after a byte order mark and blank lines.
HEADER = r"(?U)^\x{FEFF}?(?:\s*[\r\n])?([^\r\n]*)"


class IngestError(RuntimeError):
    """A run stopped before writing; its files will be offered again next run."""


class SchemaChanged(IngestError):
    """New columns were added to the stored schema; run again to ingest with them."""


class NewColumnsRejected(IngestError):
    """A file has columns the stored schema lacks and the mode forbids them."""


class HintViolation(IngestError):
    """A value does not fit the type its column was hinted to."""


# --------------------------------------------------------------------------
# Stored schema
# --------------------------------------------------------------------------

def _schema_dir(state_dir: str) -> str:
    return f"{state_dir}/schema"


def schema_versions(spark: SparkSession, state_dir: str) -> list[int]:
    names = folders.list_names(spark, _schema_dir(state_dir))
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def stored_schema(spark: SparkSession, state_dir: str) -> list[tuple[str, str]] | None:
    """The latest stored schema as (column, type) pairs, or None before the first run."""
    versions = schema_versions(spark, state_dir)
    if not versions:
        return None
    text = folders.read_text(spark, f"{_schema_dir(state_dir)}/{versions[-1]}.json")
    rows = [json.loads(line) for line in text.splitlines() if line.strip()]
    return [(r["column_name"], r["data_type"]) for r in sorted(rows, key=lambda r: r["position"])]


def store_schema(spark: SparkSession, state_dir: str, columns: list[tuple[str, str]]) -> int:
    """Write ``columns`` as the next schema version; returns the version number."""
    versions = schema_versions(spark, state_dir)
    version = versions[-1] + 1 if versions else 0
    lines = [json.dumps({"position": i + 1, "column_name": c, "data_type": t})
             for i, (c, t) in enumerate(columns)]
    folders.write_text(spark, f"{_schema_dir(state_dir)}/{version}.json", "\n".join(lines) + "\n")
    return version


def stored_schema_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest stored schema read by Spark: position, column_name, data_type."""
    versions = schema_versions(spark, state_dir)
    if not versions:
        raise IngestError("no schema has been stored yet")
    return (spark.read.schema("position int, column_name string, data_type string")
            .json(f"{_schema_dir(state_dir)}/{versions[-1]}.json")
            .orderBy("position"))


# --------------------------------------------------------------------------
# Reading one batch of files
# --------------------------------------------------------------------------

def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line of one file that isn't blank; stops reading there."""
    for batch in batches:
        for i, line in enumerate(batch["header"]):
            if line.as_py().strip():
                yield batch.slice(i, 1)
                return


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The header of each file that has one: its first line that isn't blank.

    Headers of a few files are read here, as a job would take longer than the
    reading. Of many files, small ones share tasks; the others are read only
    as far as this line, by one task each.
    """
    if len(paths) <= FEW_FILES:
        lines = {path: folders.first_line(spark, path) for path in paths}
        return {path: line for path, line in lines.items() if line is not None}
    session = spark.newSession()  # keeps the settings below from other queries
    session.conf.set(*LISTING)
    texts = session.read.text(paths, wholetext=True).where(F.col("_metadata.file_size") <= SMALL_FILE)
    small = texts.select(F.col("_metadata.file_path").alias("path"), F.regexp_extract("value", HEADER, 1).alias("header")).collect()
    headers = {unquote(r["path"]): r["header"] for r in small}
    large = [path for path in paths if path not in headers]
    headers = {path: header for path, header in headers.items() if header.strip()}
    return headers | _headers_of_large_files(session, large) if large else headers


def _headers_of_large_files(session: SparkSession, paths: list[str]) -> dict[str, str]:
    session.conf.set("spark.sql.files.maxPartitionBytes", WHOLE_FILE)
    session.conf.set("spark.sql.files.openCostInBytes", WHOLE_FILE)
    lines = session.read.text(paths).where(F.col("_metadata.file_size") > SMALL_FILE).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("header"))
    found = lines.mapInArrow(_first_lines, lines.schema).collect()
    return {unquote(r["path"]): r["header"] for r in found}


def _header_columns(header: str) -> list[str]:
    """Column names of a header line: plain names separated by commas."""
    return [c.strip() for c in header.split(",")]


def parsed_fields(spark: SparkSession, headers: Mapping[str, str]) -> DataFrame:
    """Data rows as ``fields``, a map from header name to text in header order, with the ``path`` of their file.

    Files with the same header are read together, so there is one scan per
    distinct header, not per file.
    """
    groups: dict[str, list[str]] = {}
    for path, header in headers.items():
        groups.setdefault(header, []).append(path)
    parts = []
    for header, paths in sorted(groups.items()):
        names = _header_columns(header)
        # Positions as names: a header may repeat a name in another case.
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        rows = spark.read.schema(schema).option("header", True).csv(paths)
        parts.append(rows.select(F.col("_metadata.file_path").alias("path"),
                                 F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*rows.columns)).alias("fields")))
    return reduce(DataFrame.union, parts)


def infer_types(spark: SparkSession, path: str, header: str) -> list[tuple[str, str]]:
    """Column types of one file: bigint if all its values are integers, double if all are numbers, else string.

    Empty fields are no values; a column without any is a string.
    """
    cols = _header_columns(header)
    # Only values are judged: a null check leaves a column without any undecided.
    value = lambda c: _empty_to_null(F.col("fields")[c])
    kinds = [F.when(F.bool_and(F.when(value(c).isNotNull(), _fits(value(c), "bigint"))), "bigint")
             .when(F.bool_and(F.when(value(c).isNotNull(), _fits(value(c), "double"))), "double")
             .otherwise("string").alias(f"c{i}") for i, c in enumerate(cols)]
    row = parsed_fields(spark, {path: header}).agg(*kinds).first()
    return [(c, row[f"c{i}"]) for i, c in enumerate(cols)]


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _typed(raw: Column, data_type: str) -> Column:
    text = _empty_to_null(raw)
    if data_type == "string":
        return text
    if data_type in ("bigint", "int", "smallint", "tinyint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))
    if data_type in ("double", "float"):
        return F.when(text.rlike(NUMBER_TEXT), text.try_cast(data_type))
    return text.try_cast(data_type)


def _fits(raw: Column, data_type: str) -> Column:
    return _empty_to_null(raw).isNull() | _typed(raw, data_type).isNotNull()


# --------------------------------------------------------------------------
# One micro-batch
# --------------------------------------------------------------------------

# The next marker's number, the micro-batch that the last marker belongs to, and how many files of it are stored.
Progress = tuple[int, int, int]


def _stored_so_far(spark: SparkSession, output_dir: str) -> Progress:
    latest = folders.latest_committed(spark, output_dir)
    if latest is None:
        return 0, -1, 0
    note = folders.commit_note(spark, output_dir, latest)
    # Markers without these stand for a whole micro-batch of the same number.
    return latest + 1, note.get("batch", latest), note.get("files", sys.maxsize)


def _first_misfit(fields: DataFrame, paths: list[str], hinted: Mapping[str, str]) -> int | None:
    """The place in ``paths`` of the first file with a value that doesn't fit its hinted type."""
    misfit = reduce(Column.__or__, [~_fits(F.col("fields")[c], t) for c, t in hinted.items()])
    bad = {unquote(r["path"]) for r in fields.where(misfit).select("path").distinct().collect()}
    return next((i for i, path in enumerate(paths) if path in bad), None)


def _ingest_batch(spark: SparkSession, files: DataFrame, batch_id: int, output_dir: str,
                  state_dir: str, mode: str, hints: Mapping[str, str], output_format: str, one_by_one: bool,
                  progress: Progress) -> Progress:
    number, last_batch, stored = progress
    if batch_id < last_batch:
        return progress
    # The batch's file list (paths and times) is small: sort it here.
    paths = [r["path"] for r in sorted(files.collect(), key=lambda r: (r["modificationTime"], r["path"]))]
    stored = stored if batch_id == last_batch else 0
    paths = paths[stored:]
    if not paths:
        return progress

    headers = file_headers(spark, paths)
    schema = stored_schema(spark, state_dir)
    if schema is None:
        if paths[0] not in headers:
            raise IngestError(f"cannot infer a schema: {paths[0]} has no header line")
        schema = infer_types(spark, paths[0], headers[paths[0]])
        store_schema(spark, state_dir, schema)
    known = {c for c, _ in schema}

    def new_columns(some: list[str]) -> list[str]:
        found = (c for path in some if path in headers for c in _header_columns(headers[path]))
        return list(dict.fromkeys(c for c in found if c not in known))

    ready, failure = paths, None
    if mode in (ADD_NEW_COLUMNS, FAIL_ON_NEW_COLUMNS):
        stop = next((i for i, path in enumerate(paths) if new_columns([path])), None)
        if stop is not None:
            ready = paths[:stop] if one_by_one else []
            new_cols = new_columns(paths[stop:stop + 1] if one_by_one else paths)
            failure = (SchemaChanged(f"new columns {new_cols} added to the stored schema; run again") if mode == ADD_NEW_COLUMNS
                       else NewColumnsRejected(f"columns {new_cols} are not in the stored schema"))

    types = [(c, hints.get(c, t)) for c, t in schema]
    hinted = {c: t for c, t in types if c in hints}
    if hinted and mode != RESCUE:  # rescuing keeps misfits and never fails
        stop = None
        for some in (ready[:1], ready[1:]):  # a file that stopped the last run comes first, so the others needn't be read
            judged = {path: headers[path] for path in some if path in headers}
            if stop is None and judged:
                stop = _first_misfit(parsed_fields(spark, judged), ready, hinted)
        if stop is not None:
            failure = HintViolation(f"{ready[stop]} has values that do not fit their hinted type: {hinted}")
            ready = ready[:stop] if one_by_one else []

    ready_headers = {path: headers[path] for path in ready if path in headers}
    if ready_headers:
        version = schema_versions(spark, state_dir)[-1]
        target = folders.attempt_path(f"{output_dir}/schema_version={version}", batch_id)
        rows = _stored_rows(parsed_fields(spark, ready_headers), types, mode)
        rows.write.format(output_format).option("header", True).save(target)
        progress = number + 1, batch_id, stored + len(ready)
        folders.commit(spark, output_dir, number, target, {"schema_version": version, "batch": batch_id, "files": progress[2]})
    if isinstance(failure, SchemaChanged):
        store_schema(spark, state_dir, schema + [(c, hints.get(c, "string")) for c in new_cols])
    if failure:
        raise failure
    return progress


def _stored_rows(fields: DataFrame, types: list[tuple[str, str]], mode: str) -> DataFrame:
    """Parsed fields as columns of the stored schema, and what doesn't fit in where ``mode`` keeps it."""
    out_cols = [_typed(F.col("fields")[c], t).alias(c) for c, t in types]
    if mode == RESCUE:
        type_of = F.create_map(*[x for c, t in types for x in (F.lit(c), F.lit(t))])

        def rescued(k: Column, v: Column) -> Column:
            t = type_of[k]
            unknown = t.isNull() & (v != "")
            misfit = F.lit(False)
            for kind in sorted({t for _, t in types} - {"string"}):
                misfit |= (t == kind) & (v != "") & ~_fits(v, kind)
            return unknown | misfit

        kept = F.map_filter(F.col("fields"), rescued)
        out_cols.append(F.when(F.size(kept) > 0, F.to_json(kept)).alias(RESCUE_COLUMN))

    return fields.select(*out_cols)


def _session_for_many_files(spark: SparkSession) -> SparkSession:
    """A session with the caller's settings that lists many files in few tasks, as its streams do then."""
    session = spark.newSession()
    fresh = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if fresh.get(name) != value:
            session.conf.set(name, value)
    session.conf.set(*LISTING)
    return session


def ingest_available(spark: SparkSession, source_dir: str, output_dir: str, state_dir: str,
                     mode: str = ADD_NEW_COLUMNS, hints: Mapping[str, str] | None = None,
                     output_format: str = "csv", max_files_per_trigger: int | None = None,
                     one_by_one: bool = False) -> None:
    """Ingest every CSV file under ``source_dir`` not seen before, then stop.

    A run is one micro-batch, so a run that fails writes nothing. With
    ``max_files_per_trigger`` it takes several, and those before a failing one
    stay written. With ``one_by_one`` the outcome is that of one run per file in
    order of arrival: the files before a failing one are stored together, and
    the failing one writes nothing and is the first to be offered again.

    Raises an :class:`IngestError` subclass when the run stops on a schema
    change, a rejected column or a hint violation; the files of that run
    stay unprocessed and are offered again next time.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    hints = dict(hints or {})
    failure: list[BaseException] = []
    progress = _stored_so_far(spark, output_dir)

    def run_batch(files: DataFrame, batch_id: int) -> None:
        nonlocal progress
        try:
            progress = _ingest_batch(files.sparkSession, files, batch_id, output_dir, state_dir, mode, hints,
                                     output_format, one_by_one, progress)
        except IngestError as err:
            failure.append(err)
            raise

    reader = (_session_for_many_files(spark).readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only path and time are selected, so file contents are never read here.
    files = reader.load(source_dir).select("path", "modificationTime")
    query: StreamingQuery = (files.writeStream.foreachBatch(run_batch)
                             .option("checkpointLocation", f"{state_dir}/checkpoint")
                             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as err:
        if failure:
            raise failure[0] from err
        raise


def read_ingested(spark: SparkSession, output_dir: str, state_dir: str,
                  output_format: str = "csv", rescue: bool = False) -> DataFrame:
    """All committed output, widened to the latest stored schema (missing columns null).

    Batches written under an older schema version are read with that
    version's columns and aligned by name; ``rescue`` adds the rescue column.
    """
    latest = stored_schema(spark, state_dir)
    if latest is None:
        raise IngestError("nothing has been ingested yet")
    by_version: dict[int, list[str]] = {}
    for n in folders.committed(spark, output_dir):
        note = folders.commit_note(spark, output_dir, n)
        by_version.setdefault(note["schema_version"], []).append(note["path"])
    extra = [StructField(RESCUE_COLUMN, StringType(), True)] if rescue else []
    parts: list[DataFrame] = []
    for version, batches in sorted(by_version.items()):
        reader = spark.read.format(output_format).option("header", True)
        if output_format == "csv":
            text = folders.read_text(spark, f"{_schema_dir(state_dir)}/{version}.json")
            cols = sorted((json.loads(x) for x in text.splitlines() if x.strip()),
                          key=lambda c: c["position"])
            fields = [StructField(c["column_name"], _spark_type(c["data_type"]), True) for c in cols]
            reader = reader.schema(StructType(fields + extra))
        parts.append(reader.load(batches))
    final = StructType([StructField(c, _spark_type(t), True) for c, t in latest] + extra)
    if not parts:
        return spark.createDataFrame([], final)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p, allowMissingColumns=True)
    return result.select(*[
        (F.col(f.name) if f.name in result.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in final.fields])


def _spark_type(name: str):
    return StructType.fromDDL(f"x {name}").fields[0].dataType
