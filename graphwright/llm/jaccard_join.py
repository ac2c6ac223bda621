"""Group documents whose sets of five-word shingles overlap by three quarters.

1. Shingles are counted over the corpus. A document that has too many shingles
   to itself can't reach the overlap with any other and is settled. Equal sets
   become one set, and the rest is counted and filtered again.
2. Two sets that reach the overlap share one of their rarest shingles. Linking
   each such shingle's sets to one of them splits the sets into candidate groups.
3. Inside a group a T-occurrence search finds all partners of each set: short
   inverted lists are merged, long ones are only probed for sets that are still
   in reach (DivideSkip), and the exact overlap decides. Groups of more than
   CHUNK sets are searched in pairs of chunks by as many tasks as that takes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm import arrays
from graphwright.llm.key_counts import count_holders, in_blocks, totals_of, with_totals
from graphwright.operators.components import connected_components
from graphwright.session import cut_lineage

SHINGLE = 5
#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
CHUNK = 1500
#: Edges that one task may finish (16 bytes each).
LOCAL_EDGES = 1 << 18


def shingle_sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, and where each text's begin."""
    data, offsets = arrays.text_buffer(texts)
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, part, at in arrays.pieces(data, offsets):
        starts, ends, first = arrays.word_bounds(part, at, arrays.SPACE)
        own, begin = arrays.distinct_by_text(*arrays.shingle_hashes(arrays.range_hashes(part, starts, ends), first, SHINGLE))
        values.append(own)
        sizes.append(np.diff(begin))
    return np.concatenate(values), np.cumsum(np.concatenate(sizes))


def stored_sets(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sets that were packed into a binary column."""
    data, offsets = arrays.text_buffer(column)
    return np.frombuffer(data.tobytes(), np.uint64), offsets // 8


def least_overlap(sizes: np.ndarray) -> np.ndarray:
    """The fewest elements that a set of each size must share to link with any other."""
    return -(-PERCENT * sizes // 100)


def _holders(sets) -> object:
    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(sets(table)[0], return_counts=True)

    return keys_of


def _shared_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n, set_id, elements): null sets for documents that can't link; else the shared shingles."""
    blocked, _, buckets = in_blocks(docs)
    sets = lambda table: shingle_sets(table["text"])

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        values, begin = sets(table)
        keys = np.unique(values)
        shared = totals_of(keys, answers, buckets)[np.searchsorted(keys, values)] > 1
        n = np.diff(begin)
        upto = np.concatenate(([0], np.cumsum(shared)))[begin]
        open_ = (np.diff(upto) >= least_overlap(n)) & (n > 0)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(arrays.mix(values ^ np.uint64(0xA5A5A5A5)))))[begin]
        ids = arrays.mix(total[1:] - total[:-1]).astype(np.int64)
        kept = values[shared]
        elements = [kept[a:b].tobytes() if o else None for a, b, o in zip(upto[:-1].tolist(), upto[1:].tolist(), open_.tolist())]
        return pa.table(
            {"doc_id": table["doc_id"], "n": pa.array(n, pa.int64()), "set_id": pa.array(ids, pa.int64(), mask=~open_), "elements": pa.array(elements, pa.binary())}
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_totals(blocked, count_holders(blocked, buckets, _holders(sets)), finish, f"doc_id {kind}, n long, set_id long, elements binary")


def _rare_first(sets: DataFrame) -> DataFrame:
    """Drop sets that share too little with other sets; add the rarest shared shingles that partners must meet in."""
    blocked, _, buckets = in_blocks(sets, "elements")
    own = lambda table: stored_sets(table["elements"])

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        values, begin = own(table)
        keys = np.unique(values)
        counts = totals_of(keys, answers, buckets)[np.searchsorted(keys, values)]
        n = table["n"].to_numpy()
        rows = []
        for k, need in enumerate(least_overlap(n).tolist()):
            held, count = values[begin[k] : begin[k + 1]], counts[begin[k] : begin[k + 1]]
            held, count = held[count > 1], count[count > 1]
            if len(held) >= need:
                rare = np.lexsort((held, count))[: len(held) - need + 1]
                rows.append((k, held.tobytes(), held[rare].astype(np.int64)))
        which = pa.array([r[0] for r in rows], pa.int64())
        return pa.table(
            {
                "set_id": table["set_id"].take(which),
                "n": table["n"].take(which),
                "elements": pa.array([r[1] for r in rows], pa.binary()),
                "rare": pa.array([r[2] for r in rows], pa.list_(pa.int64())),
            }
        )

    return with_totals(
        blocked, count_holders(blocked, buckets, _holders(own)), finish, "set_id long, n long, elements binary, rare array<long>"
    )


class InvertedIndex:
    """Inverted lists of some sets, searched for sets that share enough elements."""

    def __init__(self, values: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> None:
        owner = np.repeat(np.arange(len(sizes)), np.diff(begin))
        order = np.lexsort((owner, values))
        self.owner = owner[order]
        self.keys, self.at = np.unique(values[order], return_index=True)
        self.at = np.append(self.at, len(values))
        self.sizes = sizes

    def partners(self, elements: np.ndarray, size: int) -> np.ndarray:
        """The sets that link with a set of ``size`` elements, of which ``elements`` are shared with some set."""
        where = np.searchsorted(self.keys, elements)
        where = where[(where < len(self.keys)) & (self.keys[np.minimum(where, len(self.keys) - 1)] == elements)]
        low, high = self.at[where], self.at[where + 1]
        need = int(least_overlap(np.int64(size)))
        if len(where) < need:
            return np.zeros(0, np.int64)
        order = np.argsort(high - low, kind="stable")
        low, high = low[order], high[order]
        long = min(need // 2, int((high - low > 16).sum()))
        short = len(low) - long
        length = high[:short] - low[:short]
        merged = self.owner[np.repeat(low[:short] - np.cumsum(length) + length, length) + np.arange(length.sum())]
        count = np.bincount(merged, minlength=len(self.sizes))
        near = np.flatnonzero(count >= need - long)
        count = count[near]
        for k, (a, b) in enumerate(zip(low[short:].tolist(), high[short:].tolist())):
            found = self.owner[a:b]
            place = np.searchsorted(found, near)
            count += found[np.minimum(place, len(found) - 1)] == near
            if k % 16 == 15:
                reach = count + (long - k - 1) >= need
                near, count = near[reach], count[reach]
        return near[(100 + PERCENT) * count >= PERCENT * (size + self.sizes[near])]


def _search(table: pa.Table) -> pa.Table:
    """Links that connect the sets of one chunk, or of two, as their partners do."""
    values, begin = stored_sets(table["elements"])
    ids, n, side = (table[c].to_numpy() for c in ("set_id", "n", "side"))
    left = np.flatnonzero(side == 0) if (side == 1).any() else np.arange(len(ids))
    right = np.flatnonzero(side == 1) if (side == 1).any() else left
    if (table["first"][0].as_py() != table["second"][0].as_py()) and not (side == 1).any():
        left = right = left[:0]
    if not len(left) or not len(right):
        return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
    parts = [values[begin[k] : begin[k + 1]] for k in left]
    index = InvertedIndex(np.concatenate(parts), np.concatenate(([0], np.cumsum([len(x) for x in parts]))), n[left])
    group = np.arange(len(ids))
    links = []
    for q in right.tolist():
        found = left[index.partners(values[begin[q] : begin[q + 1]], int(n[q]))]
        others, one = np.unique(group[found], return_index=True)
        new = others != group[q]
        if new.any():
            links += [(int(ids[q]), int(ids[x])) for x in found[one[new]]]
            group[np.isin(group, others[new])] = group[q]
    return pa.table({"src": pa.array([x[0] for x in links], pa.int64()), "dst": pa.array([x[1] for x in links], pa.int64())})


def finish_components(edges: DataFrame) -> DataFrame:
    """Roots of a graph small enough for one task."""

    def run(table: pa.Table) -> pa.Table:
        ids, ends = np.unique(np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()]), return_inverse=True)
        a, b = ends[: len(table)], ends[len(table) :]
        root = np.arange(len(ids))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
            a, b = a[a != b], b[a != b]
        return pa.table({"id": ids, "root": ids[root]})

    return edges.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(run, "id long, root long")


def _components(edges: DataFrame) -> DataFrame:
    return cut_lineage(connected_components(edges, finish_components, LOCAL_EDGES))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer
    than five words is one shingle; a null, empty or blank text has none and
    links with nothing. ``component_id`` is the smallest id that can be reached
    over links, the document's own included. Equal texts and repeated rows link.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    found = cut_lineage(_shared_sets(rows))
    linked = found.where("set_id is not null")
    sets = linked.groupBy("set_id").agg(F.first("n").alias("n"), F.first("elements").alias("elements"))
    sets = cut_lineage(_rare_first(cut_lineage(sets)))
    rare = sets.select("set_id", F.explode("rare").alias("element"))
    pivots = cut_lineage(rare.groupBy("element").agg(F.min("set_id").alias("pivot"), F.count("*").alias("size")).where("size > 1"))
    meets = rare.join(pivots, "element").where("set_id != pivot").select(F.col("set_id").alias("src"), F.col("pivot").alias("dst"))
    groups = _components(meets.distinct())
    chunks = cut_lineage(groups.groupBy("component").agg(F.expr(f"cast(count(*) div {CHUNK} + 1 as int)").alias("chunks")))
    members = (
        sets.drop("rare")
        .join(groups.withColumnRenamed("id", "set_id"), "set_id")
        .join(chunks, "component")
        .withColumn("own", F.expr("cast(pmod(xxhash64(set_id), chunks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
        .select(
            "component", "set_id", "n", "elements",
            F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
            F.expr("cast(own > other as int)").alias("side"),
        )
    )
    links = members.groupBy("component", "first", "second").applyInArrow(_search, "src long, dst long")
    classes = _components(cut_lineage(links)).withColumnRenamed("id", "set_id")
    least = linked.groupBy("set_id").agg(F.min("doc_id").alias("least")).join(classes, "set_id", "left")
    least = cut_lineage(least.select("set_id", "least", F.coalesce("component", "set_id").alias("component")))
    reach = cut_lineage(least.groupBy("component").agg(F.min("least").alias("component_id")))
    reach = cut_lineage(least.join(reach, "component").select("set_id", "component_id"))
    alone = found.where("set_id is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.join(reach, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group that ``near_copies`` finds, all columns unchanged.

    Rows are told apart by a hash of id and text, so documents that share an id
    are judged each by its own text; which of a group stays is fixed by that hash.
    Of rows that repeat both, one stays. Texts without words are in no group, and all stay.
    """
    rows = docs.withColumn("__row", F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")))
    dropped = near_copies(rows, "__row", text).where("doc_id != component_id").select(F.col("doc_id").alias("__row")).distinct()
    kept = rows.join(cut_lineage(dropped), "__row", "left_anti")
    worded = rows.where(F.col(f"`{text}`").cast("string").rlike(r"[^\x09-\x0D\x20]"))
    repeated = cut_lineage(worded.groupBy("__row").count().where("count > 1").select("__row"))
    once = kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return kept.join(repeated, "__row", "left_anti").unionByName(once).select(*docs.columns)


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every row of ``documents``."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
