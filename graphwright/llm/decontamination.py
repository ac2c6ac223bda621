"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Patterns are windows of 13 consecutive words of a benchmark item; an item of
fewer words is one window. A table gives for each block of words how far the
search may jump ahead, since no window ends sooner. Where the jump is zero, the
windows that end in the same block are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm import arrays
from graphwright.llm.columns import keep_rows, with_text_columns

WINDOW = 13
#: Words in the block that the jump table and the buckets are keyed by.
BLOCK = 3
#: Benchmark words searched for at once, which bounds what a task holds (16 bytes a word).
WORDS_AT_ONCE = 1 << 20
#: Words of a document that one cursor walks over.
STRIDE = 128


@dataclass
class Patterns:
    """Windows of one length over the words of some benchmark items."""

    length: int
    words: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    jump: np.ndarray
    buckets: np.ndarray

    @classmethod
    def build(cls, length: int, sequences: list[tuple[int, np.ndarray]]) -> Patterns:
        """Index all windows of ``length`` words of the given (item, words) sequences."""
        words = np.concatenate([w for _, w in sequences])
        sizes = np.array([len(w) for _, w in sequences])
        begin = np.cumsum(sizes) - sizes
        ends = np.concatenate([np.arange(b + length - 1, b + n) for b, n in zip(begin, sizes)])
        items = np.repeat([i for i, _ in sequences], sizes - length + 1)
        width = min(BLOCK, length)
        keys = block_keys(words, width)
        jump = np.full(1 << max(16, int(len(words)).bit_length() + 3), length - width + 1, np.int64)
        for back in range(length - width, -1, -1):
            jump[_slot(keys[ends - back], len(jump))] = back
        order = np.argsort(keys[ends], kind="stable")
        return cls(length, words, ends[order], items[order], jump, keys[ends][order])

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the last word of each occurrence, and the item it belongs to."""
        keys = block_keys(words, min(BLOCK, self.length))
        at, stop = _cursors(first, self.length)
        found = []
        slots = _slot(keys, len(self.jump))
        while len(at):
            jump = self.jump[slots[at]]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(found) if found else np.zeros(0, np.int64)
        low = np.searchsorted(self.buckets, keys[at], "left")
        sizes = np.searchsorted(self.buckets, keys[at], "right") - low
        at, pattern = np.repeat(at, sizes), np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        for back in range(self.length):
            same = words[at - back] == self.words[self.ends[pattern] - back]
            at, pattern = at[same], pattern[same]
        return at, self.items[pattern]


def block_keys(words: np.ndarray, width: int) -> np.ndarray:
    """For each place a key of the ``width`` words that end there (meaningless before the first such place)."""
    keys = words.copy()
    for back in range(1, width):
        keys[back:] += words[:-back] * np.uint64(pow(arrays.BASE, back, 1 << 64))
    return arrays.mix(keys)


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys & np.uint64(size - 1)).astype(np.int64)


def _cursors(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Several walks over each text: where the first window ends, and where the next walk begins."""
    low, high = first[:-1] + length - 1, first[1:]
    walks = np.maximum(-(-(high - low) // STRIDE), 0)
    text = np.repeat(np.arange(len(low)), walks)
    at = low[text] + STRIDE * (np.arange(walks.sum()) - np.repeat(np.cumsum(walks) - walks, walks))
    return at, np.minimum(at + STRIDE, high[text])


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of letters and digits, and each text's first."""
    starts, ends, first = arrays.word_bounds(data, offsets, arrays.NOT_ALNUM)
    return arrays.range_hashes(data, starts, ends), first


def pattern_sets(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list[str], list[Patterns]]]:
    """Item ids and their windows, at most about WORDS_AT_ONCE words at a time."""
    names: list[str] = []
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    held = 0
    rows = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item).cast("string"), F.lit("null")), F.col(text).cast("string")
    )
    for name, value in rows.toLocalIterator():
        data, offsets = arrays.text_buffer(pa.array([value]))
        words, _ = text_words(data, offsets)
        if not len(words):
            continue
        by_length.setdefault(min(len(words), WINDOW), []).append((len(names), words))
        names.append(name)
        held += len(words)
        if held >= WORDS_AT_ONCE:
            yield names, [Patterns.build(n, s) for n, s in by_length.items()]
            names, by_length, held = [], {}, 0
    yield names, [Patterns.build(n, s) for n, s in by_length.items()]


def overlap(texts: pa.Array, searches: list) -> dict[str, list]:
    """Words, words inside occurrences, and the items found, for each text."""
    data, offsets = arrays.text_buffer(texts)
    n_words, n_hit, items = [], [], []
    for _, _, part, at in arrays.pieces(data, offsets):
        words, first = text_words(part, at)
        cover = np.zeros(len(words) + 1, np.int64)
        found: list[set[str]] = [set() for _ in range(len(at) - 1)]
        for search in searches:
            names, patterns = search.value
            for p in patterns:
                ends, which = p.search(words, first)
                np.add.at(cover, ends - p.length + 1, 1)
                np.add.at(cover, ends + 1, -1)
                texts_hit = np.searchsorted(first, ends, "right") - 1
                for t, i in np.unique(np.stack([texts_hit, which]), axis=1).T.tolist():
                    found[t].add(names[i])
        hit = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
        n_words += np.diff(first).tolist()
        n_hit += (hit[first[1:]] - hit[first[:-1]]).tolist()
        items += [sorted(x) for x in found]
    return {"n_words": n_words, "n_hit": n_hit, "items": items}


def _searches(spark: SparkSession, benchmark: DataFrame, item: str, text: str) -> list:
    return [spark.sparkContext.broadcast(x) for x in pattern_sets(benchmark, item, text)]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For each document its number of words, the words inside benchmark windows, and the items found.

    A document is ``contaminated`` when at least one word in twenty is inside an
    occurrence. Null and empty texts have no words and are clean; so are all
    documents when the benchmark is empty. Repeated rows each give a row.
    """
    searches = _searches(docs.sparkSession, benchmark, item, item_text)
    out = with_text_columns(
        docs, text, "n_words long, n_hit long, items array<string>", lambda x: overlap(x, searches), (doc_id,)
    )
    return out.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that ``benchmark_overlap`` finds clean, with all their columns."""
    searches = _searches(docs.sparkSession, benchmark, item, item_text)

    def clean(texts: pa.Array) -> np.ndarray:
        found = overlap(texts, searches)
        words, hit = np.array(found["n_words"], np.int64), np.array(found["n_hit"], np.int64)
        return ~((hit > 0) & (20 * hit >= words))

    return keep_rows(docs, text, clean)


def decontamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every row of ``documents``, with one digest for the items found."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
