"""Exact BPE encoding of whole text columns by forced-boundary splitting.

A merge can never cross a place where a token cannot reach: the end of a word
of the tokenizer's split pattern, or a pair of neighbouring bytes that occurs
inside no token of the vocabulary. Texts are cut at all such places at once with
NumPy. The fragments repeat a lot, so each is encoded once per worker and kept
in a table of bounded size; a text's ids are its fragments' ids in order.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from graphwright.llm.arrays import BASE, BASE_INVERSE, PIECE_BYTES, _power, mix

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Fragments that a worker remembers (about 100 bytes each) before it starts anew.
REMEMBERED = 1 << 20
#: Endings that the split patterns keep together with the apostrophe before them.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The split patterns' class of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            kinds[code] = LETTER
        elif kind == "N":
            kinds[code] = NUMBER
    spaces = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[spaces] = SPACE
    return kinds


def byte_letters() -> dict[str, int]:
    """The visible characters that byte-level vocabularies write for the 256 bytes."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Remembered:
    """Maps the hashes of known fragments to their numbers 0, 1, 2, ... (open addressing, all lookups at once)."""

    def __init__(self) -> None:
        self.keys = np.zeros(REMEMBERED * 2, np.uint64)
        self.numbers = np.zeros(REMEMBERED * 2, np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where it is new."""
        out = np.full(len(keys), -1, np.int64)
        left, mask = np.arange(len(keys)), np.uint64(len(self.keys) - 1)
        slot = keys & mask
        while len(left):
            there = self.keys[slot]
            same = there == keys[left]
            out[left[same]] = self.numbers[slot[same]]
            on = ~same & (there != 0)
            left, slot = left[on], (slot[on] + np.uint64(1)) & mask
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys in their order."""
        left, mask = np.arange(len(keys)), np.uint64(len(self.keys) - 1)
        slot = keys & mask
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            own = free & (self.keys[slot] == keys[left])
            self.numbers[slot[own]] = self.size + left[own]
            left, slot = left[~own], (slot[~own] + np.uint64(1)) & mask
        self.size += len(keys)


class Splitter:
    """Cuts texts into fragments and encodes each fragment with the tokenizer's own merges."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = json.loads(definition)
        self.joins_space = parts["pre_tokenizer"]["type"] == "ByteLevel"
        self.lower = parts["normalizer"] is not None
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in parts["added_tokens"]) + ")")
        letters, vocab = byte_letters(), parts["model"]["vocab"]
        special = {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        self.token_bytes: dict[int, bytes] = {}
        self.inside = np.zeros((256, 256), bool)
        end = parts["model"]["end_of_word_suffix"] or ""
        for token, i in vocab.items():
            if i in special:
                continue
            token = token.removesuffix(end) if end else token
            self.token_bytes[i] = raw = bytes(letters[c] for c in token)
            self.inside[list(raw[:-1]), list(raw[1:])] = True
        self.token_bytes |= special
        self.whole_words = bool(end)
        parts |= {"normalizer": None, "pre_tokenizer": None}
        self.model = Tokenizer.from_str(json.dumps(parts))
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.kinds = character_classes()
        if self.lower:
            self.kinds = self._library_classes(self.kinds.copy())
            self.normalizer = Tokenizer.from_str(definition).normalizer
        self._forget()

    def _library_classes(self, kinds: np.ndarray) -> np.ndarray:
        """Adds letters and numbers that the library knows and this Python's Unicode tables don't."""
        from tokenizers import Regex, pre_tokenizers

        code = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]
        #: Code points whose lower case and composition only the library may know.
        self.unknown = np.zeros(0x110000, bool)
        self.unknown[code] = True
        text = "".join(map(chr, code))
        for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
            split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            for _, (a, b) in split.pre_tokenize_str(text):
                kinds[code[a:b]] = kind
        return kinds

    def _normal(self, text: str) -> str:
        """NFC, then each character in lower case by itself."""
        if text.isascii():
            return text.lower()
        if self.unknown[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].any():
            return self.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _forget(self) -> None:
        self.known = Remembered()
        self.ids = np.zeros(1 << 20, np.int32)
        self.begin = np.zeros(REMEMBERED * 2 + 1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin."""
        segments, owner = [], []
        for k, text in enumerate(texts):
            parts = [x for x in self.special.split(text) if x] if "<|" in text else [text]
            segments += parts
            owner += [k] * len(parts)
        special = [k for k, x in enumerate(segments) if x[:2] == "<|" and self.special.fullmatch(x)]
        if self.lower:
            fixed = set(special)
            segments = [x if k in fixed else self._normal(x) for k, x in enumerate(segments)]
        whole = "".join(segments)
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in segments], dtype=np.int64)))
        code = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, ends = self._cut(code, offsets, special)
        keys = _hashes(code, starts, ends)
        ids, sizes = [], []
        for k in range(0, len(keys), REMEMBERED // 2):
            part = slice(k, k + REMEMBERED // 2)
            numbers = self._numbers(keys[part], whole, starts[part], ends[part])
            size = self.begin[numbers + 1] - self.begin[numbers]
            shift = self.begin[numbers] - np.cumsum(size) + size
            ids.append(self.ids[np.repeat(shift, size) + np.arange(size.sum())])
            sizes.append(size)
        total = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))) if sizes else np.zeros(1, np.int64)
        first = np.searchsorted(starts, offsets)[np.searchsorted(np.asarray(owner, np.int64), np.arange(len(texts) + 1))]
        return np.concatenate(ids) if ids else np.zeros(0, np.int32), total[first]

    def _cut(self, code: np.ndarray, offsets: np.ndarray, special: list[int]) -> tuple[np.ndarray, np.ndarray]:
        size = len(code)
        if not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        kind = self.kinds[code]
        edge = np.zeros(size + 1, bool)
        edge[offsets] = True
        space = kind == SPACE
        turn = edge.copy()
        turn[1:-1] |= kind[1:] != kind[:-1]
        start = turn[:-1].copy()
        if self.joins_space:
            before = start & ~space & ~edge[:-1]
            before[1:] &= code[:-1] == 32
            before[0] = False
            start &= ~before
            start[:-1] |= space[:-1] & ~space[1:] & ~edge[1:-1]
        else:
            start |= kind == NUMBER
        quotes = np.flatnonzero((code == 39) & start & turn[1:] & ~edge[1:])
        quotes = quotes[kind[quotes + 1] == LETTER]
        for ending in CONTRACTIONS:
            at = quotes[quotes + len(ending) < size]
            for k, c in enumerate(ending, 1):
                at = at[(code[at + k] == ord(c)) & ~edge[at + k]]
            start[at + 1] = False
            after = at + 1 + len(ending)
            start[after[after < size]] = True
        if not self.whole_words:
            last, lead = code & 255, code & 255
            if (wide := code > 127).any():
                last = np.where(wide, 128 | (code & 63), code)
                lead = np.where(wide, np.where(code < 0x800, 0xC0 | (code >> 6), np.where(code < 0x10000, 0xE0 | (code >> 12), 0xF0 | (code >> 18))), code)
            start[1:] |= ~self.inside[last[:-1], lead[1:]]
        for k in special:
            start[offsets[k] + 1 : offsets[k + 1]] = False
        if self.joins_space:
            starts = np.flatnonzero(start)
            return starts, np.append(starts[1:], size)
        start &= ~space
        stop = np.append(start[1:] | space[1:], True) & ~space
        stop |= edge[1:] & ~space
        return np.flatnonzero(start), np.flatnonzero(stop) + 1

    def _numbers(self, keys: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The numbers of the fragments, after encoding those that are new."""
        if self.known.size + len(keys) > REMEMBERED:
            self._forget()
        numbers = self.known.find(keys)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            distinct, at = np.unique(keys[new], return_index=True)
            at = new[at]
            coded = self.model.encode_batch_fast(
                [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], add_special_tokens=False
            )
            ids = [x.ids for x in coded]
            size = self.known.size
            stop = self.begin[size] + np.cumsum([len(x) for x in ids])
            while stop[-1] > len(self.ids):
                self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
            self.ids[self.begin[size] : stop[-1]] = [i for x in ids for i in x]
            self.begin[size + 1 : size + 1 + len(stop)] = stop
            self.known.add(distinct)
            numbers[new] = self.known.find(keys[new])
        return numbers


def _hashes(code: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    values = (code + np.uint64(0x1F123BB5)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= _power("up", BASE, len(code))
    sums = np.zeros(len(code) + 1, np.uint64)
    np.add.accumulate(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", BASE_INVERSE, len(code) + 1)[starts])


@lru_cache(2)
def splitter(definition: str) -> Splitter:
    """The worker's splitter for a tokenizer file's content."""
    return Splitter(definition)


def text_runs(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in runs of about PIECE_BYTES characters."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= PIECE_BYTES:
            yield run
            run, held = [], 0
    if run:
        yield run
