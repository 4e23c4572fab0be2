"""Find passages of a benchmark in documents, small changes included.

By the q-gram lemma, a text of m characters that is changed by at most e edits
keeps at least m - q + 1 - q * e of its character q-grams. They keep their
order, so all lie within a band of diagonals (position in the document minus
position in the passage). Bands with enough shared q-grams are verified by
alignment within the band.

Positions are counted in cells that are a little wider than the number of
edits. A q-gram that a passage repeats within a cell counts once, so texts
of few different q-grams need no more memory than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 10
#: Characters of the shortest passages looked for; shorter ones are too common to tell.
LEAST = 12
#: Shared q-grams that are held at once, and diagonals that are aligned at once.
SHARED, WIDEST = 1 << 20, 1 << 16
#: Bytes of passages that are sent to the tasks at once.
BLOCK = 4 << 20
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SLOTS = 22


def plain(text: str | None) -> bytes:
    """Lower-case words joined by one space, without ASCII punctuation."""
    return b" ".join((text or "").lower().encode().translate(_SPACED).split())


def _grams(text: bytes) -> np.ndarray:
    """One 64-bit value per q-gram of 10 bytes."""
    one = np.frombuffer(text, np.uint8)
    if len(one) < Q:
        return np.empty(0, np.uint64)
    two = one[:-1].astype(np.uint16) | one[1:].astype(np.uint16) << 8
    four = two[:-2].astype(np.uint32) | two[2:].astype(np.uint32) << 16
    eight = four[:-4].astype(np.uint64) | four[4:].astype(np.uint64) << np.uint64(32)
    return eight[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ two[8:].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)


def edits_within(passage: bytes, text: bytes, low: int, high: int) -> int:
    """Fewest edits that turn the passage into some part of the text, on diagonals ``low`` to ``high``."""
    width = high - low + 1
    far = len(passage) + 1
    padded = np.full(len(passage) + width, -1, np.int16)
    first, last = max(0, low), min(len(text), low + len(padded))
    padded[first - low:max(first, last) - low] = np.frombuffer(text, np.uint8)[first:max(first, last)]
    steps = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i, letter in enumerate(passage):
        costs = np.minimum(costs + (padded[i:i + width] != letter), np.append(costs[1:], far) + 1)
        costs = np.minimum.accumulate(costs - steps) + steps
    return int(costs.min())


class Passages:
    """Benchmark passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int | None, str]], rate: float) -> None:
        self.items = [(i, p) for i, text in items if len(p := plain(text)) >= LEAST]
        lengths = np.array([len(p) for _, p in self.items], np.int64)
        self.edits = np.array([int(rate * n) for n in lengths.tolist()], np.int64)
        self.enough = lengths - Q + 1 - Q * self.edits
        self.cell = self.edits + 1
        grams = [_grams(p) for _, p in self.items]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])
        values, cell = np.concatenate([np.empty(0, np.uint64), *grams]), place // self.cell[item]
        order = np.lexsort((cell, item, values))
        values, self.item, self.place = values[order], item[order], cell[order]
        fresh = np.ones(len(values), bool)
        fresh[1:] = (np.diff(values) != 0) | (np.diff(self.item) != 0) | (np.diff(self.place) != 0)
        self.item, self.place = self.item[fresh], self.place[fresh]
        self.grams, self.first, self.times = np.unique(values[fresh], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _SLOTS, bool)
        self.maybe[self.grams >> np.uint64(64 - _SLOTS)] = True

    def _shared(self, document: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Passage and diagonal, in cells and packed into one number, with the q-grams shared there."""
        grams = _grams(document)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _SLOTS)])
        known = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[known] == grams[at]
        at, known = at[real], known[real]
        keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        parts = np.flatnonzero(np.diff(np.cumsum(self.times[known]) // SHARED)) + 1
        for at, known in zip(np.split(at, parts), np.split(known, parts), strict=True):
            times = self.times[known]
            entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
            item = self.item[entry]
            found = np.unique(item << 40 | np.repeat(at, times) // self.cell[item] - self.place[entry] + (1 << 32), return_counts=True)
            keys.append(found[0])
            counts.append(found[1])
        keys, where = np.unique(np.concatenate(keys), return_inverse=True)
        return keys, np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64)

    def find(self, text: str | None) -> dict[int | None, int]:
        """Item id and number of edits of each passage that the text holds."""
        document = plain(text)
        if len(document) < Q or not self.items:
            return {}
        # The diagonals of one match differ by less than a cell, so they lie in three cells that follow each other.
        keys, shared = self._shared(document)
        total = np.concatenate([[0], np.cumsum(shared)])
        near = total[np.searchsorted(keys, keys + 3)] - total[:-1]
        likely = keys[near >= self.enough[keys >> 40]]
        found: dict[int | None, int] = {}
        for run in np.split(likely, np.flatnonzero(np.diff(likely) > 3) + 1) if len(likely) else []:
            i = int(run[0]) >> 40
            (name, passage), cell, most = self.items[i], int(self.cell[i]), int(self.edits[i])
            low, high = (((int(key) & (1 << 40) - 1) - (1 << 32) + more) * cell for key, more in ((run[0], -1), (run[-1], 3)))
            if document.find(passage, max(0, low), max(0, high + len(passage))) >= 0:
                found[name] = 0
            for start in range(low, high, WIDEST):
                if found.get(name) == 0 or not most:
                    break
                edits = edits_within(passage, document, start, min(high, start + WIDEST + 2 * cell))
                if edits <= most:
                    found[name] = min(edits, found.get(name, edits))
        return found


def _blocks(benchmark: DataFrame, rate: float, id_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark in blocks of about BLOCK bytes, however large it is."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        yield Passages([(r["id"], r["text"]) for r in part.collect()], rate)


def find_passages(docs: DataFrame, benchmark: DataFrame, rate: float = 0.05, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark passage that a document holds.

    Case, punctuation and spacing don't count. ``rate`` is the number of edits
    allowed per character of the passage. A passage found several times in a
    document is reported once, with its fewest edits; repeated rows of ``docs``
    are reported each. Passages without an id are looked for too and reported
    under a null id, together as one. Null texts hold nothing, and passages shorter
    than LEAST characters are too common to tell. Other columns are ignored.
    """
    if not 0 <= rate <= 1 / (2 * Q):
        raise ValueError(f"rate must be at most 1 / {2 * Q}, or q-grams can't find all passages")
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    out = None
    for passages in _blocks(benchmark, rate, item_col, item_text_col):
        found = picked.mapInArrow(_matches(passages), f"doc_id {kind}, item_id long, edits int")
        out = found if out is None else out.union(found)
    return out


def _matches(passages: Passages):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, item, edits) for i, text in enumerate(batch["text"])
                     for item, edits in passages.find(text.as_py()).items()]
            of, items, edits = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(of, pa.int64())), pa.array(items, pa.int64()), pa.array(edits, pa.int32())],
                ["doc_id", "item_id", "edits"])
    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rate: float = 0.05, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no benchmark passage."""
    for passages in _blocks(benchmark, rate, item_col, item_text_col):
        def clean(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not passages.find(t.as_py()) for t in batch[text_col]], pa.bool_()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
