"""Nearest neighbours by largest inner product, through a hierarchical k-means tree.

The tree is fitted on a sample of vectors; every vector is then filed under a leaf.
A query walks the tree best bin first: a priority queue always opens the node whose
centre has the largest inner product with the query, so leaves come up in order of
promise. How many leaves each query visits is calibrated: some queries are answered
exactly, over all vectors, and the visits are widened until the leaves visited hold
the wanted share of their true neighbours.

Leaves lie side by side in blocks of equal size. A crowded leaf spans many blocks,
and a query travels once to each block that holds a leaf it visits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphwright.llm.arrays import BASE, mix

#: Most vectors that the tree is fitted on, and most queries that the visits are calibrated on.
SAMPLE = 20_000
PROBES = 256
#: Share of the true neighbours that the calibrated visits must find.
RECALL = 0.96
BRANCHES = 8
#: Vectors aimed at for each leaf, while the sample allows leaves that small.
LEAF = 1024
BLOCK_BYTES = 16 << 20
#: Blocks that a small table is still split into.
FEWEST_BLOCKS = 8
QUERIES_AT_ONCE = 1 << 18
SCORES_AT_ONCE = 1 << 22
#: Queries whose way through the tree is held at once, and rows sent to blocks in one batch.
WAYS_AT_ONCE = 1 << 10
SENT_AT_ONCE = 1 << 15
#: Queries that a block answers at once.
ANSWERED_AT_ONCE = 1 << 14


@dataclass
class Tree:
    """Centres of all nodes; the children of inner nodes; leaves numbered from left to right."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    #: Where each leaf begins when the sample's vectors are laid side by side, as shares of all, and the end.
    place: list[float] = field(default_factory=lambda: [0.0])

    @classmethod
    def fit(cls, sample: np.ndarray, leaves: int) -> Tree:
        """Split the sample by k-means, again and again, down to its ``leaves``-th part."""
        tree, rng = cls(), np.random.default_rng(7)

        def grow(own: np.ndarray) -> int:
            node = len(tree.centres)
            tree.centres.append(own.mean(0) if len(own) else np.zeros(sample.shape[1], np.float32))
            tree.children.append([])
            tree.leaf.append(-1)
            parts = _k_means(own, rng) if len(own) * leaves > len(sample) else []
            if len(parts) > 1:
                tree.children[node] = [grow(part) for part in parts]
            else:
                tree.leaf[node] = len(tree.place) - 1
                tree.place.append(tree.place[-1] + len(own) / max(len(sample), 1))
            return node

        grow(sample)
        tree.place[-1] = 1.0
        return tree

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node it follows the nearest centre."""
        out = np.zeros(len(vectors), np.int32)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, own = open_nodes.pop()
            if not self.children[node]:
                out[own] = self.leaf[node]
                continue
            way = _nearest(vectors[own], np.stack([self.centres[c] for c in self.children[node]]))
            open_nodes += [(c, own[way == k]) for k, c in enumerate(self.children[node]) if (way == k).any()]
        return out

    def visits(self, queries: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` leaves of each query, best bin first."""
        centres = np.stack(self.centres).T
        out = np.zeros((len(queries), count), np.int32)
        for a in range(0, len(queries), WAYS_AT_ONCE):
            promise = -(queries[a : a + WAYS_AT_ONCE] @ centres)
            for row, value in zip(out[a:], promise.tolist()):
                queue, found = [(value[0], 0)], 0
                while found < count:
                    _, node = heappop(queue)
                    if self.children[node]:
                        for c in self.children[node]:
                            heappush(queue, (value[c], c))
                    else:
                        row[found] = self.leaf[node]
                        found += 1
        return out


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres * centres).sum(1) / 2, axis=1)


def _k_means(own: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    centres = own[rng.choice(len(own), min(BRANCHES, len(own)), replace=False)]
    for _ in range(8):
        way = _nearest(own, centres)
        centres = np.stack([own[way == k].mean(0) for k in np.unique(way)])
    way = _nearest(own, centres)
    return [own[way == k] for k in np.unique(way)]


def _matrix(column: pa.Array, size: int, kind: type = np.float32) -> np.ndarray:
    """A column of lists as the rows of a matrix; shorter lists end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(column), size), kind)
    out[np.arange(size) < lengths[:, None]] = values
    return out


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(id, v)`` of the rows with an id and a finite vector other than zero."""
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("v"))
    if rows.schema["v"].dataType.simpleString() != "array<float>":
        rows = rows.withColumn("v", F.col("v").cast("array<double>"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def _some(rows: DataFrame, total: int, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of the id; twice as many at the utmost."""
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(total // most + 1)) == 0).limit(2 * most)



def _best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k largest inner products, ties to smaller ids: (query's place, vector's place, score).

    Products are summed anew for those near the k-th place, always in the same
    order, so equal vectors get equal scores.
    """
    found = []
    step = max(SCORES_AT_ONCE // max(len(vectors), 1), 1)
    for a in range(0, len(queries), step):
        scores = queries[a : a + step] @ vectors.T
        scores[own[a : a + step][:, None] == ids] = -np.inf
        limit = np.partition(scores, -k, axis=1)[:, -k] if len(vectors) > k else np.full(len(scores), -np.inf)
        near = scores >= (limit - 1e-9 * (1 + np.abs(limit)))[:, None] if len(vectors) > k else scores > -np.inf
        q, x = np.nonzero(near & (scores > -np.inf))
        found.append((q + a, x, (queries[q + a] * vectors[x]).sum(1)))
    q, x, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return _first(q, x, score, ids, k)


def _first(q: np.ndarray, x: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids[x], -score, q))
    q, x, score = q[order], x[order], score[order]
    kept = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[kept], x[kept], score[kept]


def _few_of_equal(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The rows without those that k + 1 equal vectors with smaller ids always come before."""
    code = (vectors + 0.0).view(np.uint64)
    key = np.zeros(len(code), np.uint64)
    for column in code.T:
        key = mix(key * np.uint64(BASE) + column)
    order = np.lexsort((ids, key))
    key, number = key[order], ids[order]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (number[1:] != number[:-1])))
    order, key = order[new], key[new]
    return order[np.arange(len(key)) - np.searchsorted(key, key) <= k]


def true_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, tree: Tree) -> DataFrame:
    """``(query, leaf)`` of the k nearest of all vectors for a bounded set of queries, by comparing with every one."""

    def compare(batches):
        for batch in batches:
            own, all_vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), queries.shape[1], np.float64)
            few = _few_of_equal(all_vectors, own, k) if len(own) else np.zeros(0, int)
            q, x, score = _best(queries, ids, all_vectors[few], own[few], k)
            leaf = tree.leaf_of(all_vectors[few].astype(np.float32))
            yield pa.RecordBatch.from_pydict({"query": q.astype(np.int32), "id": own[few][x], "score": score, "leaf": leaf[x]})

    near = vectors.mapInArrow(compare, "query int, id long, score double, leaf int")
    near = near.groupBy("query", "id").agg(F.max(F.struct("score", "leaf")).alias("at"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("at.score"), "id"))
    return near.withColumn("place", place).where(F.col("place") <= k).select("query", "at.leaf")


def needed_visits(tree: Tree, queries: np.ndarray, near: list[tuple[int, int]], recall: float) -> int:
    """The fewest leaves to visit, best bin first, that hold the share ``recall`` of the neighbours ``near``."""
    leaves = len(tree.place) - 1
    if not near:
        return leaves
    order = tree.visits(queries, leaves)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(leaves, dtype=np.int32)[None], axis=1)
    query, leaf = np.array(near).T
    ranks = np.sort(rank[query, leaf])
    return int(ranks[int(np.ceil(recall * len(ranks))) - 1]) + 1


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k vectors found nearest to each query: (query_id, rank from 1, vec_id, score), score the inner product.

    Both tables hold ids and vectors; a vector is no neighbour of a query with its
    own id. Rows without an id and vectors that are null, zero, or hold a null or
    non-finite component take no part. Of repeated ids among the queries the
    least vector asks; among the neighbours the best one counts. Vectors shorter
    than others end in zeros. Ties go to the smaller id. A query with fewer than k
    candidates gets those it has, an empty table no rows.
    """
    rows = usable(vectors, vec_id, vector)
    asked = usable(queries, vec_id, vector).groupBy("id").agg(F.min("v").alias("v"))
    total, size = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    questions, longest = asked.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    size = max(size or 1, longest or 1)

    def fetch(some: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = some.toArrow().combine_chunks()
        return table["id"].to_numpy(), _matrix(pa.concat_arrays([pa.array([], table["v"].type), *table["v"].chunks]), size, np.float64)

    tree = Tree.fit(fetch(_some(rows, total, SAMPLE))[1].astype(np.float32), min(total // LEAF + 1, SAMPLE // 32))
    leaves, visits = len(tree.place) - 1, 0
    if total > k:
        ids, probes = fetch(_some(asked, questions, PROBES))
        near = [tuple(r) for r in true_neighbours(rows, ids, probes, k, tree).collect()]
        visits = needed_visits(tree, probes, near, recall)
    visits = visits or leaves
    blocks = max(total * size * 8 // BLOCK_BYTES + 1, FEWEST_BLOCKS)
    turns = questions // QUERIES_AT_ONCE + 1
    begin = np.array(tree.place)
    low, high = (begin[:-1] * blocks).astype(int), np.minimum((begin[1:] * blocks).astype(int), blocks - 1)

    def file(batches):
        for batch in batches:
            leaf = tree.leaf_of(_matrix(batch.column(1), size))
            share = (mix(batch.column(0).to_numpy().astype(np.uint64)) >> np.uint64(11)) / 2.0**53
            block = ((begin[leaf] + share * (begin[leaf + 1] - begin[leaf])) * blocks).astype(np.int32)
            columns = [pa.array(np.clip(block, low[leaf], high[leaf]).astype(np.int32)), pa.array(leaf), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "leaf", "id", "v"])

    def send(batches):
        for batch in batches:
            seen = tree.visits(_matrix(batch.column(1), size), visits) if len(batch) else np.zeros((0, visits), int)
            wanted = np.zeros((len(batch), blocks), bool)
            for leaf in range(leaves):
                wanted[(seen == leaf).any(1), low[leaf] : high[leaf] + 1] = True
            query, block = np.nonzero(wanted)
            for a in range(0, len(query), SENT_AT_ONCE):
                some = slice(a, a + SENT_AT_ONCE)
                columns = [pa.array(block[some].astype(np.int32)), *batch.take(pa.array(query[some])).columns]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "id", "v"])

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        flat = lambda t: _matrix(pa.concat_arrays(t["v"].chunks), size, np.float64) if len(t) else np.zeros((0, size))
        ids, x, leaf = others["id"].to_numpy(), flat(others), others["leaf"].to_numpy()
        few = _few_of_equal(x, ids, k) if len(ids) else np.zeros(0, int)
        leaves_here = [(number, few[leaf[few] == number]) for number in np.unique(leaf)]

        def answer(some: pa.Table) -> pa.Table:
            asking, q = some["id"].to_numpy(), flat(some)
            seen = tree.visits(q.astype(np.float32), visits)
            found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
            for number, here in leaves_here:
                who = np.flatnonzero((seen == number).any(1))
                a, b, score = _best(q[who], asking[who], x[here], ids[here], k)
                found.append((who[a], here[b], score))
            a, b, score = _first(*(np.concatenate(c) for c in zip(*found)), ids, k)
            return pa.table({"query_id": asking[a], "vec_id": ids[b], "score": score})

        return pa.concat_tables([answer(own.slice(a, ANSWERED_AT_ONCE)) for a in range(0, max(len(own), 1), ANSWERED_AT_ONCE)])

    kind = lambda table: table.schema["v"].dataType.simpleString()
    filed = rows.mapInArrow(file, f"block int, leaf int, id long, v {kind(rows)}")
    sent = asked.mapInArrow(send, f"block int, id long, v {kind(asked)}")
    filed = filed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    sent = sent.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"))
    found = sent.groupBy("block", "turn").cogroup(filed.groupBy("block", "turn")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth id of ``embeddings`` among all its rows."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
