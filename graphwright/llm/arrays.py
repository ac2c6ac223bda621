"""Whole text columns as NumPy arrays, inside Spark tasks.

A text column arrives in Arrow as one byte buffer with offsets. The functions
here cut it into words and hash the words without making a Python string for
each, so one pass costs a few nanoseconds a byte. Texts are handled in pieces
of about ``PIECE_BYTES``, which bounds memory; one longer text is one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
#: Odd multiplier of the polynomial hash, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_spread = np.random.default_rng(20240607)
#: A random 64-bit value for each byte, with A-Z as a-z.
BYTE_VALUES = _spread.integers(1, 1 << 64, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

#: Space, tab, LF, VT, FF, CR separate words.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Everything ASCII but letters and digits separates words.
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[128:] = False
for _first, _last in ("09", "AZ", "az"):
    NOT_ALNUM[ord(_first) : ord(_last) + 1] = False

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(name: str, base: int, size: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < size:
        have = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[name] = have = np.multiply.accumulate(have)
    return have[:size]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"") if column.null_count else column
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def pieces(data: np.ndarray, offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: (first, last + 1, bytes, offsets)."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the place of each text's first word among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, letter case of A-Z ignored."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(BYTE_VALUES[data], _power("up", BASE, len(data)), out=sums[1:])
    np.add.accumulate(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * _power("down", BASE_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and where each text's runs begin.

    A text of fewer words, but not none, has its whole sequence as its one run.
    """
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = np.concatenate(([0], np.cumsum(runs)))
    if not begin[-1]:
        return np.zeros(0, np.uint64), begin
    owner = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(begin[-1]) - begin[owner] + first[:-1][owner]
    out = np.zeros(begin[-1], np.uint64)
    short = counts[owner] < size
    any_short = short.any()
    for k in range(size):
        step = out * np.uint64(BASE) + words[np.minimum(at + k, len(words) - 1)]
        out = np.where(short & (k >= counts[owner]), out, step) if any_short else step
    return mix(out), begin


def distinct_by_text(values: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and where each text's values begin."""
    values = values.copy()
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[begin[:-1][np.diff(begin) > 0]] = True
    kept = np.concatenate(([0], np.cumsum(new)))
    return values[new], kept[begin]


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Where the suffixes of a sequence begin, in their order; each round doubles the length they are compared by."""
    rank = np.unique(values, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        pairs = rank * (len(rank) + 1)
        pairs[:-step] += rank[step:] + 1
        order = np.argsort(pairs, kind="stable")
        new = np.ones(len(rank), bool)
        new[1:] = np.diff(pairs[order]) != 0
        if new.all():
            return order
        rank[order] = np.cumsum(new) - 1
        step *= 2
