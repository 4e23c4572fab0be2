"""Token ids and decoded texts against the tokenizers library, and streaming against merging whole words."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, models, pre_tokenizers
from tokenizers.pre_tokenizers import ByteLevel

from larkspur.llm import bpe

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}


def _texts() -> list[str]:
    """Made-up texts with odd characters, runs, parts of tokens and special tokens."""
    rng = random.Random(4)
    parts = ["the", "thethe", "<|endoftext|>", "x<|endoftext|>y", "<|startoftext|", "\x1c", "\x85", " ", "　", "\r\n", "\t", "İstanbul",
             "ΣΑΣ", "é", "don't", "it'S", "12345", "…—!?", "漢字かな", "👩‍👩‍👧", "</w>", "Ġ", "\x00", "a" * 3000, "=-" * 900, "haha" * 500]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "  "]) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    return texts + ["".join(chr(rng.randint(32, 0x2fff)) for _ in range(40)) for _ in range(100)] + ["", " ", *parts]


@pytest.mark.parametrize("path", FILES.values(), ids=FILES)
def test_ids_and_texts_equal_those_of_the_library(spark, path):
    texts = _texts()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, None, None, 1)], "doc_id long, text string, ids string, word int")
    encoded = bpe.encode(docs, path)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.text)
           for r in bpe.decode(encoded.withColumn("doc_id", encoded.doc_id), path).join(encoded, "doc_id").collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text[:80]
    assert [tuple(r) for r in encoded.where("doc_id is null").collect()] == [(None, b"")]
    assert encoded.columns == ["doc_id", "ids"] and bpe.encode(docs.limit(0), path).count() == 0


def _definition(pairs: list[tuple[int, int]]) -> str:
    """A tokenizer over all bytes whose merges join tokens picked by number among "a", "b" and those made before."""
    vocab = {letter: i for i, letter in enumerate(sorted(ByteLevel.alphabet()))}
    tokens, merges = ["a", "b"], []
    for x, y in pairs:
        a, b = tokens[x % len(tokens)], tokens[y % len(tokens)]
        if a + b not in vocab:
            vocab[a + b] = len(vocab)
            tokens.append(a + b)
            merges.append((a, b))
    made = Tokenizer(models.BPE(vocab=vocab, merges=merges))
    made.pre_tokenizer, made.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    return made.to_str()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), min_size=1, max_size=25), st.text("ab", min_size=1, max_size=400))
def test_tokens_given_out_early_are_final(pairs, word):
    definition = _definition(pairs)
    encoder, library = bpe.Encoder(definition), Tokenizer.from_str(definition)
    assert np.frombuffer(encoder.encode(word), "<u4").tolist() == library.encode(word).ids
    # No text that follows changes a token that ends `reach` letters before it.
    first, other = (library.encode(word + more).tokens for more in ("ab" * 9, "ba" * 9))
    settled = 0
    for x, y in zip(first, other, strict=False):
        if settled + len(x) > len(word) - encoder.reach:
            break
        assert x == y
        settled += len(x)


def test_files_that_cannot_be_streamed():
    with pytest.raises(ValueError, match="merges"):
        bpe.reach([("ab", "c"), ("a", "b")])
    with open(FILES["byte_bpe_50k.json"], encoding="utf-8") as file:
        definition = json.load(file)
    with pytest.raises(ValueError, match="decoder"):
        bpe.Decoder(json.dumps(definition | {"decoder": {"type": "Fuse"}}))
