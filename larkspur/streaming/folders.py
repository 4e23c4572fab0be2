"""Committed output folders on any Hadoop-compatible file system, without deleting anything.

A writer puts batch ``n`` into a fresh attempt folder
``{root}/batch_id={n}/attempt={token}`` and then creates the marker
``{root}/_commits/{n}``: a small JSON text naming the committed attempt (and
anything else the writer wants to record). Readers follow the markers, so
they never see an attempt that is still being written, even on object stores
where renames are not atomic. A batch that is replayed after a failure either
finds its marker and does nothing, or writes a new attempt; an abandoned
attempt is simply never read. Nothing is overwritten or removed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if the file already exists.

    The text is written under a temporary name that readers ignore and then
    renamed, so the file is never seen empty or in part, whenever a writer dies.
    """
    fs, p = _fs(spark, path)
    folder, _, name = path.rpartition("/")
    _, draft = _fs(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(draft, p):
        raise FileExistsError(f"{path} exists or can't be created")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file that isn't blank, or None; reads no further."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        if line is not None:
            line = line.removeprefix("\ufeff")  # a byte order mark is no text
        while line is not None and not line.strip():
            line = reader.readLine()
        return line
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def attempt_path(root: str, n: int) -> str:
    """A fresh folder for one attempt at batch ``n``."""
    return f"{root}/batch_id={n}/attempt={uuid.uuid4().hex}"


def commit(spark: SparkSession, root: str, n: int, path: str, note: dict | None = None) -> None:
    """Mark ``path`` as the committed output of batch ``n``."""
    write_text(spark, f"{root}/_commits/{n}", json.dumps({"path": path, **(note or {})}))


def committed(spark: SparkSession, root: str) -> list[int]:
    """Committed batch numbers under ``root``, ascending."""
    return sorted(int(name) for name in list_names(spark, f"{root}/_commits") if name.isdigit())


def is_committed(spark: SparkSession, root: str, n: int) -> bool:
    """Whether batch ``n`` has a marker; costs the same however many batches there are."""
    fs, p = _fs(spark, f"{root}/_commits/{n}")
    return fs.exists(p)


def latest_committed(spark: SparkSession, root: str) -> int | None:
    done = committed(spark, root)
    return done[-1] if done else None


def commit_note(spark: SparkSession, root: str, n: int) -> dict:
    """What the writer recorded for batch ``n``, including the committed ``path``."""
    return json.loads(read_text(spark, f"{root}/_commits/{n}"))


def committed_path(spark: SparkSession, root: str, n: int) -> str:
    return commit_note(spark, root, n)["path"]
