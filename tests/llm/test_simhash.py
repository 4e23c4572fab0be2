"""Fingerprints, close pairs and components against plain Python."""

from __future__ import annotations

import random

import pytest
import xxhash

from larkspur.llm.components import components
from larkspur.llm.simhash import close_pairs, drop_near_duplicates, near_duplicates


def plain_fingerprint(text, words=4):
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    tokens = [w for w in __import__("re").split("[\x20\x09-\x0d]+", tokens) if w]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    base = [f"Wört{rng.randrange(500)}" for _ in range(150)]
    texts = [None, "", " \n", "ONE two", "one  TWO", "É É", "a b c d", "a b c d e", " ".join(base)]
    for _ in range(150):
        near = list(base)
        for _ in range(rng.randrange(4)):
            near[rng.randrange(150)] = f"w{rng.randrange(500)}"
        texts.append(" ".join(near))
    prints = [plain_fingerprint(t) for t in texts]
    want = groups(range(len(texts)), [(i, j) for j in range(len(texts)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 4])
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, node string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {i: (prints[i], want[i]) for i in range(len(texts))}
    assert len(set(want.values())) < len(texts) - 20
    assert near_duplicates(df.limit(0)).count() == 0


def test_null_and_repeated_ids_keep_their_rows(spark):
    df = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "z")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(df).collect())
    assert got == [(-1, -1), (-1, 7), (7, 7), (7, 7)]


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e", 0), (2, "a b c d e", 0), (3, "f g h i j", 0), (3, "k l m n o", 1), (3, "k l m n o", 1),
            (None, "a b c d e", 2), (None, "p q r s t", 3), (None, "p q r s t", 3), (4, None, 4), (5, "", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = drop_near_duplicates(df)
    assert got.columns == df.columns
    # Different documents under one id both stay.
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[6], rows[8]], key=str)
    assert drop_near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 6])
def test_close_pairs_are_exact(spark, max_bits):
    rng = random.Random(max_bits)
    numbers = set()
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(25):
            x = center
            for _ in range(rng.randrange(9)):
                x ^= 1 << rng.randrange(64)
            numbers.add(x - 2**64 if x >> 63 else x)
    got = close_pairs(spark.createDataFrame([(n,) for n in numbers], "fingerprint long"), max_bits).collect()
    want = {(a, b) for a in numbers for b in numbers if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}
    assert sorted(map(tuple, got)) == sorted(want)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(9)
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 400)] + [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(150)]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame([*links, (None, 3), (5, 5)], "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == groups(nodes, links)
