"""Rank documents for many search items at once, adding up what items share only once.

A document's score for an item is a sum over the item's terms. Items have many
terms in common, so their sums are planned together: sets of terms that several
items hold become partial sums, partial sums that several items hold become
larger ones, and so on until each item is one sum. Every batch of documents
computes each partial sum once.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of item texts that are searched for at once.
BLOCK = 4 << 20
#: Partial sums held at a time, over all documents of a step.
SUMS = 1 << 22
#: ASCII letters in lower case, other ASCII but digits as spaces; other characters belong to terms.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and all non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


def shared_sums(items: list[list[int]], known: int) -> tuple[list[np.ndarray], list[int]]:
    """Plan the sums of all items from ``known`` terms, numbered from 0.

    Returns rounds of additions, each a list of pairs of numbers, and the number
    of each item's final sum. New sums are numbered in the order of the pairs.
    Pairs that several items hold side by side come first; items list their most
    widely held terms first, so that common sets stand together.
    """
    held = Counter(term for item in items for term in set(item))
    items = [sorted(item, key=lambda term: (-held[term], term)) for item in items]
    rounds = []
    while any(len(item) > 1 for item in items):
        pairs = Counter(pair for item in items for pair in set(zip(item, item[1:], strict=False)))
        least = min(2, max(pairs.values()))
        made: dict[tuple[int, int], int] = {}
        for n, item in enumerate(items):
            out, at = [], 0
            while at < len(item):
                pair = tuple(item[at:at + 2])
                joins = pairs[pair] >= least
                out.append(made.setdefault(pair, known + len(made)) if joins else item[at])
                at += 1 + joins
            items[n] = out
        rounds.append(np.array(list(made)))
        known += len(made)
    return rounds, [item[0] for item in items]


def _postings(texts: pa.Array, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; and text, term and occurrences for every known term of a text."""
    lengths, found, width = [], [], len(vocabulary) + 1
    for text in texts:
        words = terms(text.as_py())
        lengths.append(len(words))
        found.append(np.frombuffer(array("q", map(vocabulary.get, words, repeat(width - 1))), np.int64))
    keys, times = np.unique(np.repeat(np.arange(len(found)) * width, lengths) + np.concatenate(found), return_counts=True)
    known = keys % width < width - 1
    return np.array(lengths), keys[known] // width, keys[known] % width, times[known]


def _counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> Counter:
    """Documents that hold each term; under -1 those with any term, and under -2 the terms of all documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            if len(batch):
                lengths, _, term, _ = _postings(batch["text"], vocabulary)
                total.update(dict(zip(*(a.tolist() for a in np.unique(term, return_counts=True)), strict=True)))
                total.update({-1: int((lengths > 0).sum()), -2: int(lengths.sum())})
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (total, total.values())], ["term", "n"])

    counted = docs.select("text").mapInArrow(rows, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return Counter({r["term"]: r["n"] for r in counted.collect()})


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item, ties by the smaller document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    first = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[first], doc[first], score[first]


def _ranked(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The best documents of one block of items."""
    vocabulary: dict[bytes, int] = {}
    wanted = [[vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)] for _, text in items]
    counts = _counts(docs, vocabulary)
    n_docs, n_terms = counts[-1], max(1, counts[-2])
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * counts[t] + 1))) for t in range(len(vocabulary))], np.int64)
    rounds, finals = shared_sums(wanted, len(vocabulary))
    size = len(vocabulary) + sum(map(len, rounds))
    step = max(1, SUMS // size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.ones(len(finals), np.int64)  # a score below can't be among the best
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                lengths, doc, term, times = _postings(part["text"], vocabulary)
                norm = 75 + 25 * lengths * n_docs // n_terms
                sums = np.zeros((size, len(part)), np.int64)
                sums[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
                made = len(vocabulary)
                for pairs in rounds:
                    sums[made:made + len(pairs)] = sums[pairs[:, 0]] + sums[pairs[:, 1]]
                    made += len(pairs)
                scores = sums[finals]
                item, doc = np.nonzero(scores >= least[:, None])
                found = item, part["doc_id"].to_numpy()[doc], scores[item, doc]
                best = _best(*(np.concatenate(pair) for pair in zip(best, found, strict=True)), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(finals)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([names.take(pa.array(best[0])), *map(pa.array, best)], ["item_id", "item", "doc_id", "score"])

    names = pa.array([name for name, _ in items], pa.int64())
    found = docs.mapInArrow(rows, "item_id long, item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best.

    Scores follow BM25 in whole numbers: rare terms weigh more, repeats in a
    document count less and less, and so do terms of long documents. A term that
    an item repeats counts as often. Documents without any of the item's terms
    are left out; equal scores rank by the smaller id. Repeated rows of ``docs``
    are documents of their own, and those without an id take no part. Repeated
    rows of ``items`` count once; different texts under one id are ranked each.
    Null texts have no terms. Other columns are ignored.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        if asking := [(r["id"], r["text"]) for r in part if terms(r["text"])]:
            found = found.union(_ranked(docs, asking, k))
    return found
