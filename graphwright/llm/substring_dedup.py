"""Find and remove passages that repeat across documents, by content-defined chunking.

A rolling hash over the last bytes decides where a chunk ends: at its smallest
values, so that the same passage is cut in the same way wherever it stands, and
every passage of PASSAGE bytes has a cut that all its copies share. The bytes before
a cut, counted over all documents, show where repeats may be. There, all runs of
PASSAGE bytes that begin or end with a word are compared, which finds each repeated
passage up to its first and last word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm import arrays
from graphwright.llm.key_counts import count_holders, first_holders, in_blocks, totals_of, with_totals

#: Repeated text counts as a passage from this many bytes on (about 25 words).
PASSAGE = 160
#: Bytes that the rolling hash sees, and the bytes before a cut that are compared, which is also the longest chunk.
SIGHT, REACH = 16, PASSAGE // 2
#: Words longer than this, such as text written without spaces, may be parted at each character.
LONG_WORD = 32
GEAR = (arrays.BYTE_VALUES >> np.uint64(32)).astype(np.uint32)
KIND = np.where(arrays.SPACE, 0, np.where(arrays.NOT_ALNUM, 1, 2)).astype(np.uint8)


def _slide(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of each REACH values side by side."""
    width = 1
    while 2 * width <= REACH:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = REACH - width
    return pick(values[:-rest], values[rest:]) if rest else values


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end inside some texts: after the smallest hash of any REACH in a row."""
    if len(data) < REACH:
        return np.zeros(0, np.int64)
    seen = GEAR[data]
    width = 1
    while width < SIGHT:
        seen[width:] = seen[width:] + (seen[:-width] << np.uint32(width))
        width *= 2
    np.maximum(seen, 1, out=seen)
    for begin in offsets[:-1].tolist():
        seen[begin : begin + SIGHT - 1] = 0xFFFFFFFF
    least = np.zeros(len(data) + REACH - 1, np.uint32)
    least[REACH - 1 : len(data)] = _slide(np.minimum, seen)
    for begin in offsets[1:-1].tolist():
        least[begin : begin + REACH - 1] = 0
    return np.flatnonzero(_slide(np.maximum, least) == seen) + 1


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words and punctuation begin, and where they end; each character of long words does both."""
    kind = KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    sizes = np.diff(np.flatnonzero(edge))
    edge[:-1] |= np.repeat(sizes > LONG_WORD, sizes) & (data & 0xC0 != 0x80)
    at = np.flatnonzero(edge)
    seen = kind[at[:-1]] > 0
    return at[:-1][seen], at[1:][seen]


class Chunked:
    """The texts of a block with their chunk ends, and a key for the REACH bytes before each."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        self.data, self.offsets = arrays.text_buffer(texts)
        ends, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, _, part, at in arrays.pieces(self.data, self.offsets):
            own = chunk_ends(part, at)
            own = own[own - REACH >= at[np.searchsorted(at, own, "left") - 1]]
            ends.append(own + self.offsets[first])
            keys.append(arrays.range_hashes(part, own - REACH, own))
        self.ends, self.keys = np.concatenate(ends), np.concatenate(keys)

    def runs(self, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and keys of the runs of PASSAGE bytes that may repeat, as other texts have a cut of theirs."""
        known = np.unique(self.keys)
        again = self.ends[totals_of(known, answers, buckets)[np.searchsorted(known, self.keys)] > 1]
        starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, last, part, at in arrays.pieces(self.data, self.offsets):
            low, high = np.searchsorted(again, [self.offsets[first], self.offsets[last]], "right")
            if low == high:
                continue
            cuts = again[low:high] - self.offsets[first]
            begins, ends = word_edges(part, at)
            own = np.union1d(begins, ends - PASSAGE)
            own = own[(own >= 0) & (own + PASSAGE <= len(part))]
            own = own[own + PASSAGE <= at[np.searchsorted(at, own, "right")]]
            own = own[np.searchsorted(cuts, own + REACH) < np.searchsorted(cuts, own + PASSAGE, "right")]
            starts.append(own + self.offsets[first])
            keys.append(arrays.range_hashes(part, own, own + PASSAGE))
        return np.concatenate(starts), np.concatenate(keys)

    def owner(self, places: np.ndarray) -> np.ndarray:
        """The text that each place belongs to."""
        return np.searchsorted(self.offsets, places, "right") - 1

    def joined(self, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """Text, start and end of what runs from these starts cover together, without parts of words."""
        if not len(starts):
            return []
        text = self.owner(starts)
        new = np.flatnonzero(np.concatenate(([True], (np.diff(starts) > PASSAGE) | (np.diff(text) != 0))))
        begins, ends, text = starts[new], starts[np.append(new[1:], len(starts)) - 1] + PASSAGE, text[new]
        out, last = [], -1
        for k, a, b in zip(text.tolist(), begins.tolist(), ends.tolist()):
            at = int(self.offsets[k])
            if k != last:
                first, final = word_edges(self.data[at : self.offsets[k + 1]], np.array([0, self.offsets[k + 1] - at]))
                last = k
            a, b = np.searchsorted(first, a - at), np.searchsorted(final, b - at, "right") - 1
            if a <= b:
                out.append((k, int(first[a]), int(final[b])))
        return out


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its repeated passages, and its text without those that an earlier document holds.

    Returns doc_id, n_chunks, n_repeated (chunks wholly inside passages),
    repeated_bytes, passages (their texts) and kept_text. Earlier means a smaller id,
    which must be an integer; rows without an id come last. A passage that stands in
    one document only, however often, and repeats shorter than PASSAGE bytes are left
    alone. Null and empty texts have no chunks. Letter case of A-Z makes no difference.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    blocked, _, buckets = in_blocks(rows)

    def holders(table: pa.Table) -> np.ndarray:
        return table["doc_id"].fill_null((1 << 61) - 1).to_numpy()

    def cuts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(Chunked(table["text"]).keys, return_counts=True)

    def runs_of(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunked = Chunked(table["text"])
        starts, keys = chunked.runs(answers, buckets)
        ids = holders(table)[chunked.owner(starts)]
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.flatnonzero(np.concatenate(([True], np.diff(keys) != 0))[: len(keys)])
        return keys[new], ids[new], ids[np.append(new[1:], len(ids))[: len(new)] - 1]

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunked, ids = Chunked(table["text"]), holders(table)
        of_cuts = pc.less(answers["bucket"], buckets)
        starts, keys = chunked.runs(answers.filter(of_cuts), buckets)
        of_runs = answers.filter(pc.invert(of_cuts))
        of_runs = of_runs.set_column(of_runs.column_names.index("bucket"), "bucket", pc.subtract(of_runs["bucket"], buckets))
        known = np.unique(keys)
        found = totals_of(known, of_runs, buckets)[np.searchsorted(known, keys)]
        shared = found & 1 == 1
        count = len(table)
        sizes = np.diff(chunked.offsets)
        limits = np.union1d(chunked.ends, chunked.offsets)
        passages: list[list[str]] = [[] for _ in range(count)]
        n_repeated, size = np.zeros(count, np.int64), np.zeros(count, np.int64)
        whole = lambda k: chunked.data[chunked.offsets[k] : chunked.offsets[k + 1]].tobytes()
        for k, a, b in chunked.joined(starts[shared]):
            at = int(chunked.offsets[k])
            passages[k].append(chunked.data[at + a : at + b].tobytes().decode())
            n_repeated[k] += max(np.searchsorted(limits, at + b, "right") - np.searchsorted(limits, at + a) - 1, 0)
            size[k] += b - a
        cut: dict[int, list[int]] = {}
        for k, a, b in chunked.joined(starts[shared & (found >> 1 < ids[chunked.owner(starts)])]):
            cut.setdefault(k, [0]).extend((a, b))
        kept = table["text"].to_pylist()
        for k, edges in cut.items():
            text, edges = whole(k), [*edges, int(sizes[k])]
            kept[k] = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_chunks": pa.array(np.diff(np.searchsorted(limits, chunked.offsets)), pa.int64()),
                "n_repeated": n_repeated,
                "repeated_bytes": size,
                "passages": pa.array(passages, pa.list_(pa.string())),
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    cuts = count_holders(blocked, buckets, cuts_of)
    runs = first_holders(blocked, buckets, runs_of, cuts).withColumn("bucket", F.col("bucket") + F.lit(buckets))
    schema = "doc_id long, n_chunks long, n_repeated long, repeated_bytes long, passages array<string>, kept_text string"
    return with_totals(blocked, cuts.unionByName(runs), finish, schema)


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of every row of ``documents``."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
