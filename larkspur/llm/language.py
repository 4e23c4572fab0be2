"""Language identification with string kernels.

Two texts are as alike as the sets of character n-grams (of one to three bytes,
blended) that occur in them. The kernel is approximated from landmark texts
(Nystroem), and one ridge regression per language against the rest is fitted
on it. As the kernel is linear in the n-gram vector, landmarks and regression
fold into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions in the n-gram vector.
WIDTH = 1 << 14
UNKNOWN = "und"
#: ASCII letters in lower case, other ASCII as spaces, bytes of other letters as they are.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))


def ngrams(text: bytes) -> np.ndarray:
    """Which n-grams of one to three bytes the whole text holds, hashed to WIDTH positions."""
    seen = np.zeros(WIDTH, bool)
    codes = np.frombuffer(b" " + text.translate(_FOLD) + b" ", np.uint8).astype(np.uint32)
    for _ in range(3):
        seen[(codes * np.uint32(2654435761)) >> np.uint32(18)] = True
        codes = codes[:-1] * np.uint32(257) + codes[1:] + np.uint32(1 << 16)
    return seen


@dataclass(frozen=True)
class Model:
    """``weights`` has one column per language."""

    languages: list[str]
    weights: np.ndarray


def _unit(seen: np.ndarray) -> np.ndarray:
    x = seen.astype(np.float32)
    return x / np.sqrt(np.maximum(1, x.sum(1, keepdims=True)))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(ngrams(t.as_py())).tobytes() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(bits, pa.binary())], ["lang", "bits"])


def fit(labelled: DataFrame, per_language: int = 500, landmarks: int = 400, ridge: float = 0.1,
        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from about ``per_language`` rows of each language, chosen by a hash of their id.

    Rows without text or language are left out. The driver receives one n-gram
    set of 2 KB per sampled row, whatever the length of its text. Without any
    labelled row the model knows no language.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("h"), F.col(text_col).cast("binary").alias("text"),
                           F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((WIDTH, 0), np.float32))
    share = F.lit(False)
    for lang, n in counts.items():
        limit = min(2**31, int(per_language / n * 2**31))
        share |= (F.col("lang") == lang) & (F.pmod("h", F.lit(2**31)) < limit)
    sample = sorted((r["lang"], bytes(r["bits"])) for r in rows.where(share).select("lang", "text")
                    .mapInArrow(_packed, "lang string, bits binary").collect())
    languages = sorted({lang for lang, _ in sample})
    x = _unit(np.unpackbits(np.frombuffer(b"".join(b for _, b in sample), np.uint8).reshape(len(sample), -1), axis=1))
    marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (x @ marks.T) @ root
    target = np.array([[1.0 if lang == known else -1.0 for known in languages] for lang, _ in sample])
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    return Model(languages, (marks.T @ (root @ solved)).astype(np.float32))


def labelled(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all), with ``lang_pred`` and ``score`` for each row.

    Both are told from the whole text alone. The score is 0 to 1. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if the
    model knows no language. Columns of ``docs`` with these two names are replaced.
    """
    languages, weights = np.array([*model.languages, UNKNOWN]), model.weights
    keep = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["_text"]
            best = np.full(len(batch), len(languages) - 1)
            score = np.zeros(len(batch))
            known = np.flatnonzero(batch["_letters"].to_numpy(zero_copy_only=False)) if len(languages) > 1 else []
            for at in range(0, len(known), 256):
                part = known[at:at + 256]
                scores = _unit(np.stack([ngrams(texts[int(i)].as_py()) for i in part])) @ weights
                best[part] = scores.argmax(1)
                score[part] = np.clip((scores.max(1) + 1) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(languages[best].tolist(), pa.string()), pa.array(score, pa.float64())],
                [*keep, "lang_pred", "score"])

    text = F.col(text_col)
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*keep, text.cast("binary").alias("_text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_letters")
                       ).mapInArrow(rows, schema)


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) with one row per input row, as in :func:`labelled`."""
    return labelled(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), model, keep=["doc_id"])
