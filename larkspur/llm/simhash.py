"""Near-duplicate documents by SimHash, with candidates found by the pigeonring principle.

A fingerprint has 64 bits. Cut it into ``max_bits + 1`` segments on a ring: if
two fingerprints differ in at most ``max_bits`` bits, some segment starts a
chain whose first 1, 2, 3, ... segments never hold more than their share of the
differing bits. The first segment of that chain is then equal and the next one
differs in one bit at most, which makes an equality join on both segments; the
other lengths of the chain are checked on the joined pair before the full
distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.components import components
from larkspur.llm.stored import stored

SEED = 42
#: Shingles whose bits are counted at once.
BATCH = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of all ``words``-word shingles, repeats included; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' hashes. A text
    of fewer words is one shingle. Letters A to Z are lower-cased.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    end = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    count = max(1, len(tokens) - words + 1)
    spans = list(zip(start[:count].tolist(), end[-count:].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BATCH):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at:at + BATCH]], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, check, fingerprint), the fingerprint as a signed 64-bit integer; a null text has fingerprint 0.

    ``check`` is a hash of the text, which tells apart documents that share an id.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["check"], pa.array(prints, pa.int64())],
                                             ["doc_id", "check", "fingerprint"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("check"), F.col(text_col).cast("binary").alias("text"))
    return picked.mapInArrow(rows, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, check long, fingerprint long")


def _turned(c: Column, bits: int) -> Column:
    """Rotate right, so that the segment starting at ``bits`` comes lowest."""
    return c if not bits else F.shiftrightunsigned(c, bits).bitwiseOR(F.shiftleft(c, 64 - bits))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one column of distinct 64-bit integers. Exact.
    """
    parts = max(2, max_bits + 1)
    edges = [round(i * 64 / parts) for i in range(parts + 1)]
    widths = [b - a for a, b in zip(edges, edges[1:], strict=False)]
    low = lambda n: -1 if n >= 64 else (1 << n) - 1
    bit = lambda b: F.shiftleft(F.lit(1).cast("long"), b)

    probes, entries = [], []
    for i in range(parts):
        first, both = widths[i], widths[i] + widths[(i + 1) % parts]
        key = _turned(F.col("p"), edges[i]).bitwiseAND(F.lit(low(both)))
        entries.append(F.struct(F.lit(i).alias("i"), key.alias("key")))
        near = [key] + [key.bitwiseXOR(bit(b)) for b in range(first, both)] * (2 * max_bits >= parts)
        probes += [F.struct(F.lit(i).alias("i"), k.alias("key")) for k in near]

    named = prints.toDF("p")
    left = named.select(F.col("p").alias("a"), F.inline(F.array(*probes)))
    right = named.select(F.col("p").alias("b"), F.inline(F.array(*entries)))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for i in range(parts):
        turned, length, fits = _turned(differ, edges[i]), 0, F.lit(True)
        for n in range(1, parts + 1):
            length += widths[(i + n - 1) % parts]
            fits &= F.bit_count(turned.bitwiseAND(F.lit(low(length)).cast("long"))) <= n * max_bits // parts
        chain |= (F.col("i") == i) & fits
    return left.join(right, ["i", "key"]).where(F.col("a") < F.col("b")).where(chain).select("a", "b").distinct()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, least, check) for every fingerprint: the smallest id of its group, and that document's ``check``.

    Documents with equal fingerprints are one node of the graph, however many they are.
    """
    def first(of: str) -> list[Column]:
        return [F.min(of).alias("least"), F.coalesce(F.min_by("check", of), F.min("check")).alias("check")]

    classes = prints.groupBy("fingerprint").agg(*first("doc_id"))
    linked = components(close_pairs(classes.select("fingerprint"), max_bits))
    groups = classes.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", "check", F.coalesce("component", "fingerprint").alias("component"))
    firsts = groups.groupBy("component").agg(*first("least"))
    return stored(groups.select("fingerprint", "component").join(firsts, "component").drop("component"), "components")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``doc_id, fingerprint, component_id`` with one row per input row.
    The component is the smallest id that can be reached, the document's own
    included (null ids come last). Null and empty texts have fingerprint 0 and
    are linked like any other. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    return prints.join(_groups(prints, max_bits), "fingerprint").select(
        "doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one document of each near-duplicate group.

    The document with the smallest id stays, and one without an id only if none
    of its group has one. Of repeated rows, one stays. Documents that share an
    id but not a group are kept apart by their texts.
    """
    prints = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    first = _groups(prints, max_bits).select(F.xxhash64("least").alias("_id"), F.col("check").alias("_check")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col).alias("_id"), F.xxhash64(text_col).alias("_check"))
    return rows.join(first, ["_id", "_check"], "left_semi").dropDuplicates(["_id", "_check"]).select("row.*")
