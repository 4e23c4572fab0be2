"""Remove byte strings that also occur elsewhere in the corpus, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm import passages

GRAM = 48
#: One fixed 64-bit value per byte.
VALUES = passages.scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(passages.BASE))


def byte_values(text: bytes) -> np.ndarray:
    return VALUES[np.frombuffer(text, np.uint8)]


def cut_bytes(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    return [text[a:b] for a, b in spans]


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``s`` (integers from 1) in order, by the difference cover {1, 2} modulo 3.

    Suffixes starting at positions of the cover are sorted by their first three
    symbols; where that leaves ties, the triples are replaced by names and the
    shorter text of names is sorted in the same way. The remaining suffixes are
    ordered by one symbol and a rank already known, and merged in.
    """
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    t = np.concatenate([s, np.zeros(3, np.int64)]).astype(np.int64)
    wide = int(t.max()) + 1
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    _, pair = np.unique(t[sampled] * wide + t[sampled + 1], return_inverse=True)
    triples, name = np.unique(pair * wide + t[sampled + 2], return_inverse=True)
    if len(triples) == len(sampled):
        order = np.argsort(name)
    else:
        order = suffix_array(name + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    placed = sampled[order]
    placed = placed[placed < n]

    rest = np.arange(0, n, 3)
    span = n + 3
    rest = rest[np.argsort(t[rest] * span + rank[rest + 1], kind="stable")]
    ones, twos = placed[placed % 3 == 1], placed[placed % 3 == 2]
    by_one = np.searchsorted(t[ones] * span + rank[ones + 1], t[rest] * span + rank[rest + 1])
    two_key = (t[twos] * wide + t[twos + 1]) * span + rank[twos + 2]
    by_two = np.searchsorted(two_key, (t[rest] * wide + t[rest + 1]) * span + rank[rest + 2])
    out = np.full(n, -1, np.int64)
    out[np.arange(len(rest)) + by_one + by_two] = rest
    out[out < 0] = placed
    return out


def suffix_repeats(pieces: list[np.ndarray], window: int) -> list[np.ndarray]:
    """Sort the suffixes of all pieces; neighbours that share a prefix of ``window`` bytes repeat."""
    _, symbols = np.unique(np.concatenate(pieces), return_inverse=True)
    order = suffix_array(symbols + 1)
    lengths = np.array([len(p) for p in pieces])
    ends = np.repeat(np.cumsum(lengths), lengths)
    order = order[order + window <= ends[order]]  # windows may not run into the next piece
    prefix = passages.run_hashes(np.concatenate(pieces), window)[order]
    same = np.concatenate([[False], prefix[1:] == prefix[:-1], [False]])
    hit = np.zeros(len(ends), bool)
    hit[order] = same[1:] | same[:-1]
    starts = np.cumsum(lengths) - lengths
    return [hit[a: a + n - window + 1] for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, runs, kept = [], [], [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            gone = passages.removed_tokens(len(data), spans.as_py())
            total.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], *(pa.array(c, pa.int64()) for c in (total, removed, runs)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte that lies in a string of ``length`` bytes occurring more than once.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` with one row per input
    row; ``kept`` is binary, as a cut may fall inside a character. A null text
    counts as empty. Every occurrence of a repeated string goes, the first one
    too. Strings do not cross documents. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.crc32(F.col(text_col)), F.lit(-1)).alias("check"),
                       F.col(text_col).cast("binary").alias("text"))
    spans = passages.repeated_spans(rows, length, min(GRAM, length), byte_values, suffix_repeats, cut_bytes)
    kind = rows.schema["doc"].dataType.simpleString()
    return passages.without_repeats(rows, spans, _clean,
                                    f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
