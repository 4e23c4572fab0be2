"""Ranked search against scoring every document for every item, one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from larkspur.llm import lexical

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _scored(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    docs = [(i, _terms(t)) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    held = Counter(t for _, terms in docs for t in set(terms))
    out = []
    for item, text in set(items):
        scores = []
        for doc, terms in docs:
            times, norm = Counter(terms), 75 + 25 * len(terms) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 12 * norm))
                        for t in _terms(text) if times[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(params=[1 << 22, 300], ids=["wide-steps", "narrow-steps"])
def sums(request, monkeypatch):
    monkeypatch.setattr(lexical, "SUMS", request.param)


def test_ranking_equals_scoring_all(spark, sums):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["the"] * 40 + ["and"] * 20 + ["Été", "ÉTÉ", "x_y", "A1", "a1"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(700)]
    docs += [(700 + i, docs[5][1]) for i in range(90)]  # ties
    docs += [(docs[3]), (None, text(9)), (800, None), (801, ""), (802, "-- !"), (803, "the " * 40_000)]
    items = [(i, text(rng.randint(1, 25))) for i in range(30)] + [(3, "the the the w1"), (40, None), (41, ""), (42, "unseen"), (None, "w1 w2")]
    items.append(items[0])
    found = lexical.top_documents(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, score int"),
                                  spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, rank int"), k=7)
    assert sorted(map(tuple, found.collect()), key=str) == _scored(docs, items, 7)


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK", 20)
    docs = [(i, f"w{i % 4} w{i % 7} common") for i in range(50)]
    items = [(i, f"w{i} common w{i + 1}") for i in range(8)]
    d, i = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical.top_documents(d, i, k=3).collect()), key=str) == _scored(docs, items, 3)
    assert lexical.top_documents(d.limit(0), i).count() == 0
    assert lexical.top_documents(d, i.limit(0)).count() == 0


def test_shared_terms_are_added_once():
    common = list(range(8))
    items = [[*common, 8 + n] for n in range(20)]
    rounds, finals = lexical.shared_sums(items, 28)
    sums = np.concatenate([np.arange(28) + 1, np.zeros(sum(map(len, rounds)), int)])
    at = 28
    for pairs in rounds:
        sums[at:at + len(pairs)] = sums[pairs[:, 0]] + sums[pairs[:, 1]]
        at += len(pairs)
    assert sums[finals].tolist() == [sum(i + 1 for i in item) for item in items]
    assert at - 28 == 7 + 20  # 7 additions for the common terms, one for each item
