"""Count 64-bit keys over a whole corpus without a row for each key.

Documents are dealt into blocks of a few megabytes of text. A block sends its
distinct keys, packed and split by their leading bits into buckets; a bucket
adds up what all blocks sent and answers each with the totals of its own keys, in
the same order. A key therefore travels once for each block that holds it, a hot
key is never more than one entry of a block, and blocks and buckets keep their
size when the corpus grows, since their number grows instead.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwright.session import cut_lineage

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20


def in_blocks(docs: DataFrame, text: str = "text") -> tuple[DataFrame, int, int]:
    """The rows with a column ``block``, the number of blocks, and of buckets for their keys."""
    size = docs.agg(F.sum(F.octet_length(text) + F.lit(16))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    buckets = 1 << int(size // BUCKET_BYTES).bit_length()
    return docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int")), blocks, buckets


def split_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin among sorted keys."""
    width = buckets.bit_length() - 1
    limits = np.arange(1, buckets, dtype=np.uint64) << np.uint64(64 - width) if width else np.zeros(0, np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, limits), [len(keys)]))


def count_keys(
    blocked: DataFrame, buckets: int, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], groups: int = 1
) -> DataFrame:
    """For every block and bucket the totals of the block's keys: (block, bucket, totals, n, v).

    ``keys_of`` gives a block's sorted distinct keys and their weights. ``n`` and
    ``v`` stand in one row of each bucket: the sum of all weights, and how many
    keys have any, for each value of a key's last bits (``groups``, a power of 2).
    The result is written to the checkpoint folder.
    """

    def send(table: pa.Table) -> pa.Table:
        keys, weights = keys_of(table)
        at = split_keys(keys, buckets)
        weights = weights.astype(np.uint32)
        rows = [(b, keys[i:j].tobytes(), weights[i:j].tobytes()) for b, (i, j) in enumerate(zip(at[:-1], at[1:])) if j > i]
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()),
                "bucket": pa.array([r[0] for r in rows], pa.int32()),
                "keys": pa.array([r[1] for r in rows], pa.binary()),
                "weights": pa.array([r[2] for r in rows], pa.binary()),
            }
        )

    def add(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]])
        weights = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["weights"]])
        sizes = [len(x.as_py()) // 8 for x in table["keys"]]
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        total = np.add.reduceat(weights[order].astype(np.uint64), np.flatnonzero(new))
        group = (ordered[new] & np.uint64(groups - 1)).astype(np.int64)
        n = np.bincount(group, total, groups).astype(np.int64)
        v = np.bincount(group, total > 0, groups).astype(np.int64)
        each = np.empty(len(keys), np.uint64 if total.max() >> np.uint64(32) else np.uint32)
        each[order] = total[np.cumsum(new) - 1]
        stops = np.cumsum(sizes)
        return pa.table(
            {
                "block": table["block"],
                "bucket": table["bucket"],
                "totals": pa.array([each[b - s : b].tobytes() for s, b in zip(sizes, stops)], pa.binary()),
                "n": pa.array([n.tolist()] + [None] * (len(sizes) - 1), pa.list_(pa.int64())),
                "v": pa.array([v.tolist()] + [None] * (len(sizes) - 1), pa.list_(pa.int64())),
            }
        )

    sent = blocked.groupBy("block").applyInArrow(send, "block int, bucket int, keys binary, weights binary")
    return cut_lineage(
        sent.groupBy("bucket").applyInArrow(add, "block int, bucket int, totals binary, n array<long>, v array<long>")
    )


def sums(totals: DataFrame, groups: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The sums of ``n`` and ``v`` over all buckets."""
    rows = totals.where("n is not null").select(F.posexplode(F.arrays_zip("n", "v")).alias("g", "x"))
    out = np.zeros((2, groups), np.int64)
    for r in rows.groupBy("g").agg(F.sum("x.n").alias("n"), F.sum("x.v").alias("v")).collect():
        out[:, r.g] = r.n, r.v
    return out[0], out[1]


def totals_of(keys: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """The totals of a block's sorted distinct keys, put together from the buckets' answers."""
    at, out = split_keys(keys, buckets), np.zeros(len(keys), np.int64)
    for bucket, raw in zip(answers["bucket"].to_pylist(), answers["totals"]):
        i, j = at[bucket], at[bucket + 1]
        data = raw.as_py()
        out[i:j] = np.frombuffer(data, f"u{len(data) // (j - i)}")
    return out


def with_totals(
    blocked: DataFrame, totals: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Give each block's rows together with the totals of the block's keys to ``finish``."""
    answers = totals.select("block", "bucket", "totals")
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def count_holders(blocked: DataFrame, buckets: int, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Like ``count_keys``, in a tenth of the space: (block, bucket, totals), each total one byte, 255 for more.

    Keys travel as the 32 bits that follow their bucket's, so two keys may rarely
    share a total. Totals are thus never too low, which suits filters.
    """
    width = np.uint64(buckets.bit_length() - 1)

    def send(table: pa.Table) -> pa.Table:
        keys, weights = keys_of(table)
        at = split_keys(keys, buckets)
        short = (keys << width >> np.uint64(32)).astype(np.uint32)
        weights = np.minimum(weights, 255).astype(np.uint8)
        rows = [(b, short[i:j].tobytes(), weights[i:j].tobytes()) for b, (i, j) in enumerate(zip(at[:-1], at[1:])) if j > i]
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()),
                "bucket": pa.array([r[0] for r in rows], pa.int32()),
                "keys": pa.array([r[1] for r in rows], pa.binary()),
                "weights": pa.array([r[2] for r in rows], pa.binary()),
            }
        )

    def add(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["keys"]])
        weights = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in table["weights"]])
        stops = np.cumsum([len(x.as_py()) for x in table["weights"]])
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        total = np.minimum(np.add.reduceat(weights[order].astype(np.int64), np.flatnonzero(new)), 255).astype(np.uint8)
        each = np.empty(len(keys), np.uint8)
        each[order] = total[np.cumsum(new) - 1]
        totals = [each[a:b].tobytes() for a, b in zip([0, *stops[:-1]], stops)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": pa.array(totals, pa.binary())})

    sent = blocked.groupBy("block").applyInArrow(send, "block int, bucket int, keys binary, weights binary")
    return sent.groupBy("bucket").applyInArrow(add, "block int, bucket int, totals binary")


def first_holders(
    blocked: DataFrame, buckets: int, keys_of: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]], totals: DataFrame
) -> DataFrame:
    """Who holds each key: (block, bucket, totals), each total twice the smallest holder, plus 1 if there is another.

    ``keys_of`` gives a block's sorted distinct keys with the smallest and the
    largest of their holders (integers below 2^62), and may choose them by ``totals``
    of other keys counted before.
    """

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, low, high = keys_of(table, answers)
        at = split_keys(keys, buckets)
        spans = [(b, slice(i, j)) for b, (i, j) in enumerate(zip(at[:-1], at[1:])) if j > i]
        columns = {n: pa.array([x[s].tobytes() for _, s in spans], pa.binary()) for n, x in (("keys", keys), ("low", low), ("high", high))}
        block = pa.array([table["block"][0].as_py()] * len(spans), pa.int32())
        return pa.table({"block": block, "bucket": pa.array([b for b, _ in spans], pa.int32())} | columns)

    def add(table: pa.Table) -> pa.Table:
        keys, low, high = (np.frombuffer(b"".join(x.as_py() for x in table[c]), t) for c, t in (("keys", "u8"), ("low", "i8"), ("high", "i8")))
        stops = np.cumsum([len(x.as_py()) // 8 for x in table["keys"]])
        order = np.argsort(keys)
        new = np.concatenate(([True], np.diff(keys[order]) != 0))
        at = np.flatnonzero(new)
        least, most = np.minimum.reduceat(low[order], at), np.maximum.reduceat(high[order], at)
        each = np.empty(len(keys), np.int64)
        each[order] = (2 * least + (least != most))[np.cumsum(new) - 1]
        totals = [each[a:b].tobytes() for a, b in zip([0, *stops[:-1]], stops)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": pa.array(totals, pa.binary())})

    sent = with_totals(blocked, totals, send, "block int, bucket int, keys binary, low binary, high binary")
    return sent.groupBy("bucket").applyInArrow(add, "block int, bucket int, totals binary")
