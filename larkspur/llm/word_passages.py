"""Remove word passages that also occur elsewhere in the corpus, found with suffix automata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm import passages

GRAM = 8


def word_values(text: bytes) -> np.ndarray:
    """A 64-bit value per word; words are separated by ASCII white space."""
    words = np.array(text.split() or [b""], object)
    return pd.util.hash_array(words, categorize=False)[: len(words) if text.split() else 0]


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    """The words of each span, joined by one space."""
    words = text.split()
    return [b" ".join(words[a:b]) for a, b in spans]


class SuffixAutomaton:
    """All substrings of a sequence, each state standing for substrings with the same end positions."""

    def __init__(self, tokens: list[int]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]
        last = 0
        for token in tokens:
            last = self._extend(last, token)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def _state(self, moves: dict[int, int], length: int, count: int) -> int:
        self.next.append(moves)
        self.link.append(0)
        self.length.append(length)
        self.count.append(count)
        return len(self.next) - 1

    def _extend(self, last: int, token: int) -> int:
        moves, link, length = self.next, self.link, self.length
        new = self._state({}, length[last] + 1, 1)
        at = last
        while at >= 0 and token not in moves[at]:
            moves[at][token] = new
            at = link[at]
        if at >= 0:
            to = moves[at][token]
            if length[to] > length[at] + 1:
                copy = self._state(dict(moves[to]), length[at] + 1, 0)
                link[copy], link[to] = link[to], copy
                while at >= 0 and moves[at].get(token) == to:
                    moves[at][token] = copy
                    at = link[at]
                to = copy
            link[new] = to
        return new

    def repeats(self, tokens: list[int], window: int) -> np.ndarray:
        """For each window of a text that the automaton holds: does it occur more than once there?"""
        hit = np.zeros(max(0, len(tokens) - window + 1), bool)
        at = 0
        for end, token in enumerate(tokens, 1):
            at = self.next[at][token]
            while self.length[self.link[at]] >= window:
                at = self.link[at]
            if end >= window:
                hit[end - window] = self.count[at] > 1
        return hit


def automaton_repeats(pieces: list[np.ndarray], window: int) -> list[np.ndarray]:
    """Build one automaton over all pieces and stream each of them through it."""
    lists = [p.tolist() for p in pieces]
    joined: list[int] = []
    for i, tokens in enumerate(lists, 1):
        joined += tokens
        joined.append(-i)  # a separator that no text holds
    automaton = SuffixAutomaton(joined)
    return [automaton.repeats(tokens, window) for tokens in lists]


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            words = (text.as_py() or b"").split()
            gone = passages.removed_tokens(len(words), spans.as_py())
            total.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(words if not removed[-1] else [w for w, g in zip(words, gone.tolist(), strict=True) if not g]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that lies in a run of ``words`` words occurring more than once.

    Returns ``doc_id, n_words, n_removed, kept`` with one row per input row;
    ``kept`` is the remaining words joined by one space. A null or empty text
    has no words. Every occurrence of a repeated passage goes, the first one
    too, and so do all long enough texts of repeated rows. Runs do not cross
    documents. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.crc32(F.col(text_col)), F.lit(-1)).alias("check"),
                       F.col(text_col).cast("binary").alias("text"))
    spans = passages.repeated_spans(rows, words, min(GRAM, words), word_values, automaton_repeats, cut_words)
    kind = rows.schema["doc"].dataType.simpleString()
    cleaned = passages.without_repeats(rows, spans, _clean, f"doc_id {kind}, n_words long, n_removed long, kept binary")
    return cleaned.withColumn("kept", F.col("kept").cast("string"))
