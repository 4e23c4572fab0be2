"""Exact nearest neighbours by inner product with M-trees.

An M-tree works in metric spaces, and the inner product is no metric. One more
component makes all stored vectors equally long (and is 0 in queries); then the
largest inner product is the smallest Euclidean distance. Every task builds
trees of the vectors it reads: pages of vectors around routing vectors, each with
its covering radius and every distance to the parent. What a query found in one
tree narrows its search in the task's next. A query takes the page
with the smallest possible distance first and stops when no page can hold a
better vector; stored distances rule out entries without computing theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a page, and pages of an inner node.
PAGE = 256
#: Queries that are sent to the tasks at once.
QUERIES = 20_000


#: Scores and ids of the best vectors so far, best first, ties by the smaller id.
Best = tuple[np.ndarray, np.ndarray]
NONE: Best = (np.empty(0), np.empty(0, np.int64))


class MTree:
    """Vectors (integers), their ids, and pages with radii and distances to their routing vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        norms = (vectors * vectors).sum(1)
        self.most = float(norms.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.most - norms)])
        self.root = self._node(np.arange(len(ids)), self.points.mean(0)) if len(ids) else None

    def _node(self, rows: np.ndarray, router: np.ndarray) -> dict:
        away = np.sqrt(((self.points[rows] - router) ** 2).sum(1))
        node = {"router": router, "radius": float(away.max())}
        if len(rows) <= PAGE or node["radius"] == 0:
            return node | {"rows": rows, "away": away}
        # Each next routing vector is the one farthest from those before.
        routers, nearest = [rows[away.argmax()]], np.full(len(rows), np.inf)
        owner = np.zeros(len(rows), np.int64)
        for i in range(min(32, -(-2 * len(rows) // PAGE))):
            distance = np.sqrt(((self.points[rows] - self.points[routers[i]]) ** 2).sum(1))
            owner[distance < nearest] = i
            nearest = np.minimum(nearest, distance)
            routers.append(rows[nearest.argmax()])
        pages = [self._node(rows[owner == i], self.points[routers[i]]) for i in np.unique(owner)]
        routing = np.array([p["router"] for p in pages])
        return node | {"pages": pages, "routing": routing, "radii": np.array([p["radius"] for p in pages]),
                       "away": np.sqrt(((routing - router) ** 2).sum(1))}

    def _limit(self, length: float, scores: np.ndarray, k: int) -> float:
        """The distance that the k-th best score stands for in this tree, with room for rounding."""
        if len(scores) < k:
            return np.inf
        return float(np.sqrt(max(0.0, length + self.most - 2 * scores[-1])) + 1e-6 * (1 + np.sqrt(length + self.most)))

    def search(self, query: np.ndarray, own: int, k: int, best: Best = NONE) -> Best:
        """The ``k`` best of this tree and ``best`` together, without the vector whose id is ``own``.

        ``best`` holds what other trees gave; the better it is, the fewer pages are read here.
        """
        best_scores, best_ids = best
        if self.root is None:
            return best
        point, length = np.append(query, 0.0), float(query @ query)
        limit = self._limit(length, best_scores, k)
        order = count()
        start = float(np.sqrt(((point - self.root["router"]) ** 2).sum()))
        heap = [(max(0.0, start - self.root["radius"]), next(order), start, self.root)]
        while heap and heap[0][0] <= limit:
            _, _, distance, node = heappop(heap)
            if "pages" in node:
                near = np.flatnonzero(np.abs(distance - node["away"]) - node["radii"] <= limit)
                exact = np.sqrt(((node["routing"][near] - point) ** 2).sum(1))
                for i, d in zip(near.tolist(), exact.tolist(), strict=True):
                    bound = max(0.0, d - node["radii"][i])
                    if bound <= limit:
                        heappush(heap, (bound, next(order), d, node["pages"][i]))
                continue
            rows = node["rows"][np.abs(distance - node["away"]) <= limit]
            rows = rows[self.ids[rows] != own]
            scores, ids = np.append(best_scores, self.vectors[rows] @ query), np.append(best_ids, self.ids[rows])
            first = np.lexsort((ids, -scores))[:k]
            best_scores, best_ids = scores[first], ids[first]
            limit = self._limit(length, best_scores, k)
        return best_scores, best_ids


def _whole(vector: Column, scale: int) -> Column:
    """Components as whole numbers; null for a vector that has a missing or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows: (query_id, rank, vec_id, score).

    ``queries`` says which rows are queries. Components count as
    floor(scale * x), so that scores are exact integers; ties go to the smaller
    id. Vectors that are null or hold a null or non-finite component take no
    part. Of vectors of different lengths, the shorter one ends in zeros. Rows
    without an id take no part; repeated rows are found as often as they occur.
    Queries are taken in blocks of about QUERIES, each against all rows.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), _whole(F.col(vector_col), scale).alias("v"), queries.alias("asks")).where("v is not null")
    asked = rows.where("asks").select("id", "v").distinct()
    out = None
    blocks = -(-asked.count() // QUERIES) or 1
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        found = rows.select("id", "v").mapInArrow(
            _searched(part["id"].to_numpy(), [np.array(v) for v in part["v"].to_pylist()], k),
            "query_id long, vec_id long, score long")
        out = found if out is None else out.union(found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return out.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searched(query_ids: np.ndarray, query_vectors: list[np.ndarray], k: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [NONE] * len(query_ids)
        for batch in batches:
            stored = [np.asarray(v) for v in batch["v"].to_pylist()]
            width = max([1, *map(len, stored), *map(len, query_vectors)])
            tree = MTree(batch["id"].to_numpy(), _matrix(stored, width))
            for i, vector in enumerate(_matrix(query_vectors, width)):
                best[i] = tree.search(vector, query_ids[i], k, best[i])
        found = np.repeat(query_ids, np.array([len(ids) for _, ids in best], np.int64))
        scores = np.concatenate([NONE[0], *(s for s, _ in best)])
        ids = np.concatenate([NONE[1], *(i for _, i in best)])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (found, ids, scores.astype(np.int64))],
                                         ["query_id", "vec_id", "score"])
    return rows
