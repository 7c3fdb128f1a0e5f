"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

Words are encoded many at a time.  The symbols of all words lie in one flat
array.  In each round every word merges its lowest-ranked pair, wherever the
pair stands in the word; the ranks are found by binary search over the sorted
keys of all known pairs, and only next to symbols that the last round changed.
A word's ids are kept for its next occurrence in the same task.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Scripts whose characters are letters or not in every version of Unicode that
#: knows them; other texts are split by the tokenizers library itself.
SETTLED = regex.compile(r"[\u0000-՗‐-⁯₠-₿　-ㄯ一-龥가-힣]*+")
NEVER = np.int64(1 << 40)
CACHED_WORDS = 1 << 17


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBPE:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model, letters = content["model"], byte_letters()
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.pieces = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.pieces[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, NEVER)
        self.merged = np.array([ids[a + b] for a, b in merges] + [0], np.int64)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), sizes)
        done: list[bytes] = [b""] * len(raw)
        last = np.append(owner[1:] != owner[:-1], True)
        rank = np.where(last, NEVER, self._rank(symbols, np.append(symbols[1:], 0)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            still = np.repeat(lowest < NEVER, lengths)
            if (lowest == NEVER).any():
                ended = symbols[~still].astype("<u4").tobytes()
                at = 0
                for word, length in zip(owner[starts[lowest == NEVER]].tolist(), (4 * lengths[lowest == NEVER]).tolist()):
                    done[word] = ended[at:at + length]
                    at += length
                symbols, owner, rank = symbols[still], owner[still], rank[still]
                lowest, lengths = lowest[lowest < NEVER], lengths[lowest < NEVER]
                if not len(symbols):
                    break
            first = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # Of pairs that overlap, as in "aaa", every second one merges, from the left.
            fresh = np.append(True, np.diff(first) != 1)
            run = np.arange(len(first)) - np.maximum.accumulate(np.where(fresh, np.arange(len(first)), 0))
            first = first[run % 2 == 0]
            symbols[first] = self.merged[rank[first]]
            stay = np.ones(len(symbols), bool)
            stay[first + 1] = False
            symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
            changed = first - np.arange(len(first))
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            joined = (after > changed) & (owner[after] == owner[changed])
            rank[changed] = np.where(joined, self._rank(symbols[changed], symbols[after]), NEVER)
        return done

    def _words(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in _splitter().pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts; the strings of special tokens become those tokens."""
        parts = [self.split.split(text) if self.special and any(s in text for s in self.special) else [text] for text in texts]
        found = [[part if k % 2 else self._words(part) for k, part in enumerate(of_text)] for of_text in parts]
        wanted = set().union(*(words for of_text in found for words in of_text[::2]))
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known = self._known
        new = list(wanted - known.keys())
        known.update(zip(new, self.encode_words(new)))
        return [b"".join(self.special[part].to_bytes(4, "little") if k % 2 else b"".join(map(known.__getitem__, part))
                         for k, part in enumerate(of_text)) for of_text in found]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def _splitter():
    return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)


@lru_cache(2)
def _vocabulary(definition: str) -> ByteBPE:
    return ByteBPE(definition)


def _groups(texts: pa.Array, size: int = 1 << 19):
    """Lists of texts of about ``size`` characters each."""
    group, length = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        length += len(group[-1])
        if length >= size:
            yield group
            group, length = [], 0
    yield group


def encode_text(text: Column, definition: str) -> Column:
    """Token ids as a binary of little-endian unsigned 32-bit integers.

    ``definition`` is the content of a byte-level BPE file.  Null and empty
    texts have no ids; texts of any length are encoded whole.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _vocabulary(definition)
        return pa.concat_arrays([pa.array(bpe.encode(group), pa.binary()) for group in _groups(texts)])

    return encode(text.cast("string"))


def decode_ids(ids: Column, definition: str) -> Column:
    """The text of a binary made by ``encode_text``; null stays null."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        bpe = _vocabulary(definition)
        return pa.array([None if x is None else bpe.decode(x) for x in (v.as_py() for v in column)], pa.string())

    return decode(ids)
