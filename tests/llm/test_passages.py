"""Repeated passages are found exactly, compared with counting every window in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from larkspur.llm import byte_passages, passages, word_passages

SCHEMA = "doc_id long, text string, spans string, check int"


def expected(texts, length, split, join):
    """Per text: (tokens, removed tokens, kept text)."""
    tokens = [split(t or "") for t in texts]
    seen = Counter(tuple(t[i:i + length]) for t in tokens for i in range(len(t) - length + 1))
    out = []
    for t in tokens:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[tuple(t[i:i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((len(t), len(gone), join([x for i, x in enumerate(t) if i not in gone])))
    return out


def made_up_texts(rng):
    """Texts of few different words, with shared passages, near copies, a periodic text and odd rows."""
    word = lambda: rng.choice(["ab", "ba", "c", "dé", "x1"]) + rng.choice("pqrstuvwxyz")
    shared = [word() for _ in range(60)]
    texts = []
    for i in range(120):
        words = [word() for _ in range(rng.randrange(90))]
        if i % 3 == 0:
            at, size = rng.randrange(40), rng.randrange(5, 60)
            words[10:10] = shared[at:at + size]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    near = texts[3].split()
    for i in range(25):
        near[i % len(near)] = word()
        texts.append(" ".join(near))
    return texts + [None, "", " \t", "same same " * 80, "z" * 300, texts[0], texts[0]]


def rows(texts):
    return [(i, t, "kept", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowded", [2, 200])
def test_word_passages(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    texts = made_up_texts(random.Random(1))
    got = word_passages.remove_repeated_passages(spark.createDataFrame(rows(texts), SCHEMA), words=12)
    want = expected(texts, 12, str.split, " ".join)
    assert sum(w[1] for w in want) > 500
    assert [tuple(r)[1:] for r in sorted(got.collect())] == want


@pytest.mark.parametrize("crowded", [2, 200])
def test_byte_passages(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    texts = made_up_texts(random.Random(2))
    got = byte_passages.remove_repeated_strings(spark.createDataFrame(rows(texts), SCHEMA), length=60)
    want = expected(texts, 60, lambda t: [bytes([b]) for b in t.encode()], b"".join)
    assert sum(w[1] for w in want) > 2000
    assert [(r.n_bytes, r.n_removed, bytes(r.kept)) for r in sorted(got.collect())] == want


def test_rows_sharing_an_id_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(1, text, "", 0), (1, text, "", 0), (1, "other words", "", 0), (None, text + " end", "", 0)], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept)
                 for r in word_passages.remove_repeated_passages(df).collect())
    assert got == [(0, 41, 40, "end"), (1, 2, 0, "other words"), (1, 40, 40, ""), (1, 40, 40, "")]
    assert word_passages.remove_repeated_passages(df.limit(0)).count() == 0
    assert byte_passages.remove_repeated_strings(df.limit(0)).count() == 0


def test_long_texts_are_taken_in_pieces(monkeypatch):
    values = passages.scramble(np.random.default_rng(1).integers(0, 9, 500).astype(np.uint64))
    whole = list(passages.stretches(values, 12, 5))
    monkeypatch.setattr(passages, "PIECE", 50)
    pieces = list(passages.stretches(values, 12, 5))
    per_window = lambda parts: np.concatenate([np.repeat(p[2], p[1]) for p in parts])
    assert len(whole) == 1 and len(pieces) == 10
    assert (per_window(whole) == per_window(pieces)).all()
    assert np.concatenate([np.repeat(p[0], p[1]) for p in pieces]).max() >= 480


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(0)
    for n in range(1, 200):
        s = rng.integers(1, 4, n)
        order = byte_passages.suffix_array(s).tolist()
        assert order == sorted(range(n), key=lambda i: s[i:].tolist())
