"""Byte-pair encoding as a stream: tokens are final once no later letter can change them.

Tokens are right if each pair of neighbours is: no merge may join them, or parts
of them, while the merges make the two. So a word can be read from left to
right without a look at the whole of it. How far a letter can reach back and
change tokens is a property of the merge list; tokens further back are given
out and forgotten, which keeps memory constant. Decoding reads token by token
and keeps the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Marks the last letter of a word where the tokenizer tells it apart; no byte's letter looks like it.
END = "\n"
#: Later than any merge.
NEVER = 1 << 31
#: Words remembered with their tokens, and the longest of them.
WORDS, LONGEST = 1 << 18, 100
#: Tokens decoded at once, and rows converted at once.
TOKENS, ROWS = 1 << 16, 500


def reach(merges: list[tuple[str, str]]) -> int:
    """How many letters before a place its text can still change tokens.

    A merge across the place moves the difference back by its left part. Only a
    later merge, whose right part starts with that left part, can move it on.
    """
    left: dict[str, str] = {}
    moved: dict[str, int] = defaultdict(int)
    for a, b in merges:
        if a + b in left or any(len(part.rstrip(END)) > 1 and part not in left for part in (a, b)):
            raise ValueError("merges must make each token once, from letters or tokens made before")
        further, part = moved[b], b
        while part in left:
            part = left[part]
            further = max(further, moved[part])
        moved[a] = max(moved[a], len(a) + further)
        left[a + b] = a
    return max(moved.values(), default=0)


@lru_cache(1)
def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it is visible, else the next free one from 256 on."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _splitter(pre_tokenizer: dict) -> regex.Pattern | None:
    """The pattern of words, if the tokenizer keeps just what a pattern matches."""
    match pre_tokenizer:
        case {"pretokenizers": [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]}:
            return regex.compile(pattern)
    return None


class Encoder:
    """The merges of a tokenizer file; its own normalizer and splitter cut a text into words."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        suffix = model.get("end_of_word_suffix") or ""
        named = lambda token: token.removesuffix(suffix) + END if suffix and token.endswith(suffix) else token
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.end = END if suffix else ""
        self.ids = {named(token): i for token, i in model["vocab"].items()}
        if model["type"] != "BPE" or any(letter + end not in self.ids for letter in _byte_letters() for end in {"", self.end}):
            raise ValueError("the tokenizer must be a byte-pair encoding that knows every byte")
        merges = [(named(a), named(b)) for a, b in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {a + b: (a, b) for a, b in merges}
        self.reach = reach(merges)
        self.inner, self.joined = lru_cache(1 << 16)(self._inner), lru_cache(1 << 17)(self._joined)
        # Some tokens never come about, as other merges of their letters come first.
        self.ids = {token: i for token, i in self.ids.items() if self._whole(token)}
        # Beginnings of tokens, and whether they are tokens themselves.
        self.starts = {token[:end]: token[:end] in self.ids for token in self.ids for end in range(1, len(token) + 1)}

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        parts = "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.cut = re.compile(f"({parts})") if parts else None
        self.splitter = _splitter(json.loads(definition)["pre_tokenizer"])
        self.letters = {b: letter for letter, b in _byte_letters().items()}
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        # Libraries may disagree on characters that are newer than Python's tables; none of these is printable.
        if self.splitter and (text.isprintable() or all(unicodedata.category(c) != "Cn" for c in set(text))):
            return self.splitter.findall(text)
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _inner(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that once stood at one end of a token, each with the rank of the merge that took it up."""
        found = [(token, NEVER)]
        while pair := self.made.get(token):
            token = pair[side]
            found.append((token, self.ranks[pair]))
        return found

    def _joined(self, before: str, token: str) -> int:
        """The rank of the first merge across the border of two neighbours, or NEVER if they stay apart."""
        return min((rank for x, left in self.inner(before, 1) for y, right in self.inner(token, 0)
                    if (rank := self.ranks.get((x, y), NEVER)) < left and rank <= right), default=NEVER)

    def _whole(self, token: str) -> bool:
        """Whether the merges turn the letters of a token into this token."""
        if pair := self.made.get(token):
            return self._joined(*pair) == self.ranks[pair] and all(map(self._whole, pair))
        return len(token.rstrip(END)) == 1

    def _starting(self, word: str, at: int, size: int) -> list[str]:
        """The tokens that start at a place of a word, the longest last."""
        starts, found = self.starts, []
        for end in range(at + 1, size):
            part = word[at:end]
            whole = starts.get(part)
            if whole:
                found.append(part)
            elif whole is None:
                return found
        if word[at:] in self.ids:
            found.append(word[at:])
        return found

    def tokens(self, word: str) -> Iterator[str]:
        """The tokens of one word, given out while it is read.

        Takes the longest token that keeps apart from the one before, and goes
        back to a shorter one where none can follow.
        """
        size, word, joined = len(word), word + self.end, self.joined
        before, tokens, steps = "", [], []
        at, options, dead = 0, self._starting(word, 0, size), set()
        while at < size:
            while options:
                token = options.pop()
                if (not before or joined(before, token) == NEVER) and at + len(token) not in dead:
                    tokens.append(token)
                    steps.append((before, at, options))
                    before, at = token, at + len(token)
                    options = self._starting(word, at, size) if at < size else []
                    break
            else:
                dead.add(at)
                tokens.pop()
                before, at, options = steps.pop()
            if len(tokens) > 2 * self.reach:  # at least half of them end far enough back
                yield from tokens[:-self.reach]
                del tokens[:-self.reach], steps[:-self.reach]
                dead.clear()
        yield from tokens

    def _ids(self, word: str) -> bytes:
        ids = array("I", map(self.ids.__getitem__, self.tokens("".join(map(self.letters.__getitem__, word.encode()))))).tobytes()
        if len(word) <= LONGEST:
            if len(self.known) >= WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text, each as four bytes, lowest first."""
        known, out = self.known, []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                out += [known.get(word) or self._ids(word) for word in self._words(part)]
        return b"".join(out)


class Decoder:
    """The bytes of every token; without a decoder of its own, a tokenizer's tokens are joined by spaces."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        kind = (tokenizer["decoder"] or {"type": None})["type"]
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"unknown decoder {kind}")
        self.gap, letters = b"" if kind else b" ", _byte_letters()
        names = {i: name for name, i in tokenizer["model"]["vocab"].items()} | {t["id"]: t["content"] for t in tokenizer["added_tokens"]}
        self.pieces = {i: self.gap + (bytes(map(letters.__getitem__, name)) if kind else name.encode()) for i, name in names.items()}

    def decode(self, ids: bytes) -> str:
        """The text of token ids as :meth:`Encoder.encode` gives them."""
        numbers, state, out = memoryview(ids).cast("I"), codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(numbers), TOKENS):
            out.append(state.decode(b"".join(map(self.pieces.__getitem__, numbers[at:at + TOKENS]))))
        out.append(state.decode(b"", True))
        return "".join(out)[len(self.gap):]


@lru_cache(2)
def _encoder(definition: str) -> Encoder:
    """One per Python worker, whatever the number of its tasks."""
    return Encoder(definition)


@lru_cache(2)
def _decoder(definition: str) -> Decoder:
    return Decoder(definition)


def _mapped(rows: DataFrame, value: str, convert: Callable[[], Callable[[str], bytes] | Callable[[bytes], str]], name: str, kind: str) -> DataFrame:
    """Replace the column ``value`` by what ``convert()`` makes of it, named ``name``."""
    keep = [c for c in rows.columns if c not in (value, name)]

    def convert_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = convert()
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                new = pa.array([made(v) for v in part[value].to_pylist()], getattr(pa, kind)())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), new], [*keep, name])
    return rows.select(*keep, value).mapInArrow(convert_all, rows.select(*keep, F.lit(None).cast(kind).alias(name)).schema)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) with one row per input row.

    ``tokenizer`` is the path of a tokenizer file, read by the driver. ``ids`` are
    the token ids of the whole text as unsigned 32-bit integers, lowest byte
    first, which is how training jobs map them into memory. Names of special
    tokens in a text become these tokens; none are added. A null text counts as
    empty and has no tokens. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return _mapped(rows, "text", lambda: _encoder(definition).encode, "ids", "binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the column ``ids``, as :func:`encode` makes it, by ``text``; other columns stay. Null ids give an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    encoded = encoded.withColumn("ids", F.coalesce("ids", F.lit(b"")))
    return _mapped(encoded, "ids", lambda: _decoder(definition).decode, "text", "string")
