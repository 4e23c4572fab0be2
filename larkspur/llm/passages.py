"""Find every fixed-length run of tokens that occurs more than once in a corpus.

A token is a byte or a word; a window is ``window`` consecutive tokens of one
document. Writing down every window of a corpus would take many times its size,
so windows are first grouped by an *anchor*: of all the runs of ``gram`` tokens
inside a window, the one with the smallest hash (the leftmost if it repeats).
Equal windows have equal anchors, and neighbouring windows mostly share one, so
a document yields one row per stretch of windows with the same anchor:

1. Anchors met once in the corpus are done: none of their windows repeats.
2. If all stretches of an anchor are equal, all their windows repeat.
3. Otherwise one copy of each different stretch is fetched from its document
   and sent to the task of its anchor, which finds the repeats among them with
   the index that the caller supplies.
4. Anchors with very many occurrences do not go to one task: their windows are
   counted by hash across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.stored import stored

#: Tokens handled at once; longer documents are taken in overlapping pieces.
PIECE = 1 << 19
#: Anchors with more occurrences than this are counted across the cluster.
CROWDED = 200
#: Bytes of stretches that one index covers.
SHARD_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 20) - 1)

#: Turns a text into one 64-bit value per token.
Tokens = Callable[[bytes], np.ndarray]
#: Takes the token values of several stretches and the window length; tells for
#: every window of every stretch whether it also occurs elsewhere among them.
Index = Callable[[list[np.ndarray], int], list[np.ndarray]]


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64, for i below n."""
    up = np.full(n, BASE, np.uint64)
    down = np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _running_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of value * BASE**i up to each token, and the factors that shift a difference back to i = 0."""
    up, down = _powers(1 << max(10, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums, down


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` tokens."""
    sums, down = _running_sums(values)
    return scramble((sums[length:] - sums[:-length]) * down[: max(0, len(sums) - length)])


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits; different values stay different."""
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours: running minima from both ends of each block."""
    count = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, ~np.uint64(0))
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1: width - 1 + count])


def stretches(values: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (start, windows, anchor, content hash), one entry per stretch of windows with one anchor."""
    for at in range(0, len(values) - window + 1, PIECE):
        piece = values[at: at + PIECE + window - 1]
        sums, down = _running_sums(piece)
        grams = scramble((sums[gram:] - sums[:-gram]) * down[: len(sums) - gram])
        # The low bits hold the position, so that of equal grams the leftmost wins.
        least = _sliding_minimum(grams & ~_LOW | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        end = np.append(start[1:], len(least))
        content = scramble((sums[end + window - 1] - sums[start]) * down[start])
        yield start + at, end - start, grams[least[start] & _LOW].view(np.int64), content.view(np.int64)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array(np.concatenate(arrays) if arrays else [], kind)


def _stretch_rows(tokens: Tokens, window: int, gram: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[], [], [], []]
            origin = []
            for i, text in enumerate(batch["text"]):
                for part in stretches(tokens(text.as_py() or b""), window, gram):
                    origin.append(np.full(len(part[0]), i))
                    for column, values in zip(found, part, strict=True):
                        column.append(values)
            of = _lists(origin, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(of), batch["check"].take(of), _lists(found[0], pa.int64()), _lists(found[1], pa.int32()),
                 _lists(found[2], pa.int64()), _lists(found[3], pa.int64())],
                ["doc", "check", "start", "windows", "anchor", "content"])
    return rows


def _cut_rows(cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]], window: int):
    """Fetch the wanted stretches of each document as bytes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                wanted = wanted.as_py()
                pieces = cut(text.as_py(), [(w["start"], w["start"] + w["windows"] + window - 1) for w in wanted])
                out += [{"anchor": w["anchor"], "content": w["content"], "crowded": w["crowded"], "piece": piece}
                        for w, piece in zip(wanted, pieces, strict=True)]
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("anchor", pa.int64()), ("content", pa.int64()), ("crowded", pa.bool_()), ("piece", pa.binary())]))
    return rows


def _ranges(repeats: np.ndarray) -> list[tuple[int, int]]:
    """Runs of True as (first, last)."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], repeats.astype(np.int8), [0]])))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist(), strict=True))


def _compare_rows(tokens: Tokens, index: Index, window: int):
    """Find repeats among the stretches of each anchor; the rows come sorted by anchor."""
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        repeats = index([tokens(piece) for _, _, piece in rows], window)
        return pa.RecordBatch.from_pylist(
            [{"anchor": a, "content": c, "first": lo, "last": hi}
             for (a, c, _), hit in zip(rows, repeats, strict=True) for lo, hi in _ranges(hit)], schema=schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "piece")), strict=True):
                if size > SHARD_BYTES and held[-1][0] != row[0]:
                    yield compared(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield compared(held)
    return rows


def _window_rows(tokens: Tokens, window: int):
    """One row per window, with its hash."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [run_hashes(tokens(p.as_py()), window).view(np.int64) for p in batch["piece"]]
            of = _lists([np.full(len(h), i) for i, h in enumerate(hashes)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["anchor"].take(of), batch["content"].take(of), _lists([np.arange(len(h)) for h in hashes], pa.int32()),
                 _lists(hashes, pa.int64())], ["anchor", "content", "first", "hash"])
    return rows


def repeated_spans(docs: DataFrame, window: int, gram: int, tokens: Tokens, index: Index,
                   cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]]) -> DataFrame:
    """Per document with repeats: (doc, check, spans), spans being [start, end) in tokens, unmerged.

    ``docs`` has ``doc`` (any id), ``check`` (a checksum of the text, which tells
    apart rows that share an id) and ``text`` (bytes).
    """
    found = stored(docs.mapInArrow(
        _stretch_rows(tokens, window, gram),
        f"doc {docs.schema['doc'].dataType.simpleString()}, check long, start long, windows int, anchor long, content long"),
        "stretches")
    anchors = stored(found.groupBy("anchor")
                     .agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike"))
                     .where("n > 1").select("anchor", "alike", (F.col("n") > CROWDED).alias("crowded")), "anchors")
    shared = stored(found.join(anchors, "anchor"), "shared-stretches")

    differing = (shared.where("not alike").groupBy("anchor", "content")
                 .agg(F.count("*").alias("n"), F.first("crowded").alias("crowded"),
                      F.min(F.struct("doc", "check", "start", "windows")).alias("one")))
    wanted = (differing.groupBy("one.doc", "one.check")
              .agg(F.collect_list(F.struct("one.start", "one.windows", "anchor", "content", "crowded")).alias("wanted")))
    pieces = stored(_with_text(docs, wanted, "inner").select("text", "wanted").mapInArrow(
        _cut_rows(cut, window), "anchor long, content long, crowded boolean, piece binary"), "pieces")
    near = (pieces.where("not crowded").select("anchor", "content", "piece")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_compare_rows(tokens, index, window), "anchor long, content long, first int, last int"))
    windows = pieces.where("crowded").mapInArrow(
        _window_rows(tokens, window), "anchor long, content long, first int, hash long")
    common = windows.groupBy("anchor", "hash").count().where("count > 1").select("anchor", "hash")
    far = windows.join(common, ["anchor", "hash"]).select("anchor", "content", "first", F.col("first").alias("last"))
    copied = differing.where("n > 1").select(
        "anchor", "content", F.lit(0).alias("first"), (F.col("one.windows") - 1).alias("last"))
    ranges = stored(near.union(far).union(copied).groupBy("anchor", "content")
                    .agg(F.collect_set(F.struct("first", "last")).alias("ranges")), "ranges")

    span = F.struct(F.col("start"), (F.col("start") + F.col("windows") + (window - 1)).alias("end"))
    partly = (shared.where("not alike").join(ranges, ["anchor", "content"])
              .select("doc", "check", F.transform("ranges", lambda r: F.struct(
                  (F.col("start") + r["first"]).alias("start"),
                  (F.col("start") + r["last"] + window).alias("end"))).alias("spans")))
    wholly = shared.where("alike").select("doc", "check", F.array(span).alias("spans"))
    return (wholly.union(partly).groupBy("doc", "check")
            .agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _with_text(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found to the documents, null ids included."""
    found = found.withColumnRenamed("doc", "_doc").withColumnRenamed("check", "_check")
    return docs.join(found, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("check") == F.col("_check")), how)


def removed_tokens(count: int, spans: list[dict] | None) -> np.ndarray:
    """True for every token that a span covers."""
    edges = np.zeros(count + 1, np.int32)
    for s in spans or ():
        edges[s["start"]] += 1
        edges[s["end"]] -= 1
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, spans: DataFrame, clean, schema: str) -> DataFrame:
    """Join the spans to their documents and let ``clean`` rewrite each text."""
    return _with_text(docs, spans, "left").select("doc", "text", "spans").mapInArrow(clean, schema)
