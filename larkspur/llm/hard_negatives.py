"""Hard negatives for contrastive training: vectors close to an anchor that don't belong to its class.

Every vector gets a code of one bit per dimension: the signs of its components
after a fixed random rotation. Stored beside it is its alignment, the cosine
between the vector and its code. For an anchor, counting bits gives its product
with the code. What the code doesn't say about a vector is at a right angle to
it, so by Cauchy and Schwarz the true product lies within an interval that the
alignment determines. Only vectors whose interval allows them to be
among the results get an exact score, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.stored import stored

#: Anchors that are searched for at once.
ANCHORS = 10_000
#: Bits to which an anchor's rotated components are rounded before counting.
LEVELS = 8
CODED = "id long, label long, asks boolean, vector array<double>, code binary, aligned double"


@lru_cache(2)
def rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits, packed into 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code and the alignment of each row of ``vectors``."""
    turned = vectors @ rotation(vectors.shape[1])
    lengths = np.sqrt((turned * turned).sum(1) * turned.shape[1])
    return _words(turned > 0), np.abs(turned).sum(1) / np.where(lengths > 0, lengths, 1)


def bounds(anchor: np.ndarray, code: np.ndarray, aligned: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between what the inner products of an anchor with coded vectors lie."""
    turned, width = anchor @ rotation(len(anchor)), np.sqrt(len(anchor))
    low = turned.min()
    unit = max(turned.max() - low, 1e-9) / ((1 << LEVELS) - 1)
    steps = np.rint((turned - low) / unit).astype(np.int64)
    planes = _words((steps >> np.arange(LEVELS)[:, None]) & 1)
    counted = sum(np.bitwise_count(code & plane).sum(1, dtype=np.int64) << bit for bit, plane in enumerate(planes))
    plus = low * np.bitwise_count(code).sum(1, dtype=np.int64) + unit * counted
    along = (2 * plus - (low * len(anchor) + unit * steps.sum())) / width  # the product with the code
    off = unit / 2 * width  # by which rounding may have changed it
    beside = np.sqrt(np.maximum(0, anchor @ anchor - np.maximum(0, np.abs(along) - off) ** 2) * np.maximum(0, 1 - aligned ** 2))
    room = lengths * (beside + off * aligned) + 1e-6 * (1 + lengths * np.sqrt(anchor @ anchor))
    return lengths * aligned * along - room, lengths * aligned * along + room


@dataclass
class Search:
    """What to find for one anchor: for each positive, the best scores from ``low`` to ``high``.

    Looks at vectors with the anchor's label if ``same``, or else at all others.
    """

    anchor_id: int
    label: int
    vector: np.ndarray
    same: bool
    positives: list[tuple[int, int]]
    low: list[float]
    high: list[float]


def _coded(rows: DataFrame, width: int) -> DataFrame:
    """Vectors with their codes, stored for all searches."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((len(batch), width))
            for i, v in enumerate(batch["vector"]):
                vectors[i, :len(v)] = v.values.to_numpy()
            bits, aligned = codes(vectors)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(list(vectors), pa.list_(pa.float64())), pa.array([b.tobytes() for b in bits], pa.binary()),
                 pa.array(aligned)], ["id", "label", "asks", "vector", "code", "aligned"])
    return stored(rows.select("id", "label", "asks", "vector").mapInArrow(code, CODED), "codes")


def _found(coded: DataFrame, searches: list[Search], k: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, rank, vec_id, score): the ``k`` best of every search."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {(s, p): [] for s, search in enumerate(searches) for p in range(len(search.positives))}
        low = [list(search.low) for search in searches]
        for batch in batches:
            if not len(batch):
                continue
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint64).reshape(len(batch), -1)
            aligned, lengths = batch["aligned"].to_numpy(), np.sqrt((vectors * vectors).sum(1))
            of_label = {label: labels == label for label in np.unique(labels)}
            for s, search in enumerate(searches):
                fits = of_label.get(search.label, np.zeros(len(batch), bool))
                near = np.flatnonzero((fits if search.same else ~fits) & (ids != search.anchor_id))
                least, most = bounds(search.vector, code[near], aligned[near], lengths[near])
                near = near[(most >= min(low[s])) & (least <= max(search.high))]
                scores = vectors[near] @ search.vector
                for p, high in enumerate(search.high):
                    inside = (scores >= low[s][p]) & (scores <= high)
                    if inside.any():
                        both = best[s, p] + list(zip((-scores[inside]).tolist(), ids[near[inside]].tolist(), strict=True))
                        best[s, p] = sorted(both)[:k]
                        if len(both) >= k:
                            low[s][p] = -best[s, p][-1][0]
        found = [(s, searches[s].anchor_id, *searches[s].positives[p], vec_id, -score) for (s, p), b in best.items() for score, vec_id in b]
        columns = zip(*found, strict=True) if found else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(map(int, c), pa.int64()) for c in columns],
                                         ["search", "anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = coded.mapInArrow(rows, "search long, anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("search", "positive_id", "positive_score").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` says which rows are anchors. An anchor's positives are the rows of
    its label with the largest inner products. For each of them, the negatives
    are the rows of other labels that score highest with the anchor among those
    from ``least`` to ``most`` percent of the positive's score; closer ones may
    well be positives with a wrong label. Ties go to the smaller id.

    Components count as floor(scale * x), so that scores are exact integers. Rows
    without an id or label take no part, nor do vectors that are null or hold a
    null or non-finite component. Of vectors of different lengths, the shorter
    one ends in zeros. Repeated rows are found as often as they occur; a repeated
    anchor or positive counts once. Anchors are taken in blocks of about ANCHORS,
    each against all rows.
    """
    vector = F.col(vector_col)
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), anchors.alias("asks"),
                          F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))).alias("vector")
                          ).where("id is not null and label is not null and vector is not null")
    width, asking = rows.agg(F.max(F.size("vector")), F.count_if("asks")).first()
    coded = _coded(rows, max(1, width or 0))
    asked = coded.where("asks").select("id", "label", "vector").distinct()
    out = None
    blocks = -(-asking // ANCHORS) or 1
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        first = [Search(r["id"], r["label"], np.array(r["vector"]), True, [(0, 0)], [-np.inf], [np.inf]) for r in part]
        chosen: dict[int, set[tuple[int, int]]] = {}
        for r in _found(coded, first, positives).collect():
            chosen.setdefault(r["search"], set()).add((r["vec_id"], r["score"]))
        second = []
        for s, found in sorted(chosen.items()):
            pairs = sorted(found)
            second.append(Search(first[s].anchor_id, first[s].label, first[s].vector, False, pairs,
                                 [-(-least * score // 100) for _, score in pairs], [most * score // 100 for _, score in pairs]))
        found = _found(coded, second, negatives)
        out = found if out is None else out.union(found)
    return out.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                      F.col("score").alias("negative_score"))
