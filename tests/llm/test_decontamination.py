"""Benchmark passages in documents, exact and changed, against plain edit distance."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from larkspur.llm import decontamination
from larkspur.llm.decontamination import Passages, drop_contaminated, edits_within, find_passages, plain


def fewest_edits(passage, text):
    """Edit distance of the passage to the closest part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def test_matches_equal_plain_edit_distance(spark):
    rng = random.Random(8)
    words = ["lorem", "ipsum", "dolor", "été", "sit", "amet", "an", "of", "zwölf", "quick"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "er", "ing", "."]) for _ in range(n))
    items = [(i, prose(rng.randrange(12, 40))) for i in range(15)] + [(98, None), (99, "short"), (None, prose(20))]
    docs = []
    for i in range(150):
        text = list(items[rng.randrange(15)][1])
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["", "x", "yz"])
        docs.append((i, prose(15) + " " + "".join(text).upper() + ", " + prose(15), "extra"))
    docs += [(150, None, ""), (151, "", ""), (152, items[0][1], ""), (152, items[0][1], "")]
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    want = []
    for d, text, _ in docs:
        for i, item in items[:15] + items[-1:]:
            edits = fewest_edits(plain(item), plain(text))
            if edits <= int(0.05 * len(plain(item))):
                want.append((d, i, edits))
    assert len(want) > 60
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_clean_rows_stay_as_they_are(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 40)  # several blocks
    items = [(1, "The quick brown fox jumps over the lazy dog."), (2, "Pack my box with five dozen liquor jugs now.")]
    rows = [(1, "So: the QUICK brown fox jumps over  the lazy dog!", 1), (2, "a clean text", 2), (None, None, None), (2, "a clean text", 2),
            (4, "pack my box with five dozen liquor jugs now", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, drop_contaminated(df, bench).collect()), key=str) == sorted((rows[1], rows[2], rows[3]), key=str)
    assert drop_contaminated(df, bench.limit(0)).count() == 5
    assert find_passages(df.limit(0), bench).count() == 0


def test_short_and_repetitive_passages_equal_plain_edit_distance():
    rng = random.Random(3)
    found = 0
    for letters in ("ab", "abcdefghijklmnop", "aaaaaaaab"):
        for _ in range(150):
            passage = "".join(rng.choice(letters) for _ in range(rng.randint(12, 45)))
            text = list(passage)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(text))
                text[at:at + rng.randrange(2)] = rng.choice(["", "z", letters[0]])
            document = "".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) + "".join(text) + letters[-1] * rng.randint(0, 30)
            edits = fewest_edits(passage, document)
            want = {None: edits} if edits <= int(0.05 * len(passage)) else {}
            assert Passages([(None, passage)], 0.05).find(document) == want, (passage, document)
            found += len(want)
    assert found > 100


def test_long_repetitive_texts_need_little_memory():
    passages = Passages([(1, "0 " * 300), (2, "0 " * 150 + "1 " + "0 " * 149)], 0.05)
    tracemalloc.start()
    assert passages.find("0 " * 500_000) == {1: 0, 2: 1}
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_edits_within_a_band():
    assert edits_within(b"abcdef", b"xxabcxdefyy", 0, 6) == 1
    assert edits_within(b"abcdef", b"xxabcxdefyy", 5, 6) > 1


def test_rate_must_fit_the_grams(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        find_passages(df, df, rate=0.2)
