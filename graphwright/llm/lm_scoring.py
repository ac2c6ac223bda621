"""Score texts with a language model learnt from the corpus.

A word's probability is that of its subword class, given the text so far, times
the word's share of its class. A causal self-attention model gives the first
factor; the second comes from word counts over all training documents. The
probabilities of all words and one unknown word a class add up to one.

The attention model learns from every training text. Its tasks start from common
weights, each learns from its own texts, and the mean of their weights is where the
next round starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm import arrays
from graphwright.llm.attention import CLASSES, WINDOW, AttentionModel, windows
from graphwright.llm.key_counts import count_keys, in_blocks, sums, totals_of, with_totals

#: Rounds of learning: the share of the training texts that each learns from, in sixteenths, and its first step size.
#: Together they cover every text once; the first ones only bring the weights near, so they take little.
ROUNDS = ((1, 0.01), (3, 0.006), (12, 0.003))
#: Steps that a task takes in a round even if its texts are few.
LEAST_STEPS = 100
#: Text that a task learns from; smaller partitions are brought together, so that their steps are worth while.
TASK_BYTES = 32 << 20
#: Class and key of the end of a text; the last bits of every key are its class.
END = 0
END_KEY = np.uint64((0x5DEECE66D1234567 & ~(CLASSES - 1)) | END)


def words_of(texts: pa.Array, classes: np.ndarray):
    """For pieces of the texts: keys of their words and ends, tail and head classes, each text's first."""
    data, offsets = arrays.text_buffer(texts)
    for _, _, part, at in arrays.pieces(data, offsets):
        starts, ends, first = arrays.word_bounds(part, at, arrays.SPACE)
        keys = arrays.range_hashes(part, starts, ends)
        lower = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.int64) if len(part) else np.zeros(1, np.int64)
        tail = classes[0][lower[ends - 1] | np.where(ends - starts > 1, lower[ends - 2], 0) << 8]
        head = classes[1][lower[starts] << 8 | np.where(ends - starts > 1, lower[np.minimum(starts + 1, len(lower) - 1)], 0)]
        keys = keys & ~np.uint64(CLASSES - 1) | tail.astype(np.uint64)
        stop = first[1:]
        yield np.insert(keys, stop, END_KEY), np.insert(tail, stop, END), np.insert(head, stop, END), first + np.arange(len(first))


def subword_classes(texts: DataFrame) -> np.ndarray:
    """A class for each pair of bytes that ends (row 0) or begins (row 1) a word; the most frequent pairs have their own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << 16), np.int64)
        pairs = np.tile(np.arange(1 << 16), (2, 1))
        for batch in batches:
            for keys, tail, head, begin in words_of(batch.column(0), pairs):
                word = np.ones(len(keys), bool)
                word[begin[1:] - 1] = False
                seen += [np.bincount(x[word], minlength=1 << 16) for x in (tail, head)]
        end, pair = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (end, pair, seen[end, pair])], names=["end", "pair", "n"])

    totals = texts.mapInArrow(count, "end long, pair long, n long").groupBy("end", "pair").agg(F.sum("n").alias("n"))
    classes = np.ones((2, 1 << 16), np.int64)
    for end, row in enumerate(classes):
        for k, r in enumerate(totals.where(F.col("end") == end).orderBy(F.desc("n"), "pair").limit(CLASSES - 2).collect()):
            row[r.pair] = k + 2
    return classes


def fit_model(texts: DataFrame) -> tuple[np.ndarray, AttentionModel]:
    """Subword classes and an attention model, learnt from all rows of the one column of ``texts``."""
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    texts = texts.coalesce(size // TASK_BYTES + 1)
    classes = subword_classes(texts)
    weights = AttentionModel.new().weights
    share = F.pmod(F.xxhash64(texts.columns[0]), F.lit(16))
    low = 0
    for part, rate in ROUNDS:

        def learn(batches: Iterator[pa.RecordBatch], weights=weights, rate=rate) -> Iterator[pa.RecordBatch]:
            model = AttentionModel({k: v.copy() for k, v in weights.items()})
            words = (w for batch in batches for w in words_of(batch.column(0), classes))
            learnt = model.fit((x[:3] for _, tail, head, at in words for x in windows(tail, head, at, WINDOW)), rate, LEAST_STEPS)
            if learnt:
                values = np.concatenate([v.ravel() for v in model.weights.values()]).astype(float)
                columns = [pa.array(np.arange(len(values))), pa.array(values * learnt), pa.array(np.full(len(values), float(learnt)))]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "value", "learnt"])

        some = texts.where((share >= low) & (share < low + part))
        low += part
        means = some.mapInArrow(learn, "place long, value double, learnt double").groupBy("place")
        found = means.agg((F.sum("value") / F.sum("learnt")).alias("mean")).orderBy("place").collect()
        if found:
            stops = np.cumsum([v.size for v in weights.values()])[:-1]
            values = np.split(np.array([r["mean"] for r in found], np.float32), stops)
            weights = {k: x.reshape(v.shape) for (k, v), x in zip(weights.items(), values)}
    return classes, AttentionModel(weights)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model learnt from the rows where ``training`` holds.

    Words are runs without ASCII white space, with A-Z in lower case; each text
    ends with one end token. Returns id, training, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (add-one word frequencies, log10)
    and score (log10 probability of the text). Null counts as empty: one end
    token. Repeated rows are scored each; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )
    classes, model = fit_model(rows.where("training").select("text"))
    blocked, _, buckets = in_blocks(rows)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        seen, learnt = [], []
        chosen = table["training"].to_numpy()
        done = 0
        for keys, _, _, begin in words_of(table["text"], classes):
            own = chosen[done : done + len(begin) - 1]
            seen.append(keys)
            learnt.append(np.repeat(own, np.diff(begin)))
            done += len(own)
        keys, where = np.unique(np.concatenate(seen), return_inverse=True)
        return keys, np.bincount(where, np.concatenate(learnt), len(keys))

    totals = count_keys(blocked, buckets, keys_of, CLASSES)
    in_class, distinct = sums(totals, CLASSES)
    size, vocabulary = int(in_class.sum()), int(distinct.sum())
    base = np.log10(size + vocabulary + 1)
    share = np.log10(in_class + distinct + 1.0)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = list(words_of(table["text"], classes))
        if not parts:
            return pa.table({f.name: pa.array([], f.type) for f in out_schema})
        known = np.unique(np.concatenate([p[0] for p in parts]))
        counts = totals_of(known, answers, buckets)
        columns = []
        for keys, tail, head, begin in parts:
            count = counts[np.searchsorted(known, keys)]
            seen = np.log10(count + 1.0)
            score = seen - share[tail] + model.score(tail, head, begin) / np.log(10)
            each = lambda x, at=begin[:-1]: np.add.reduceat(x, at)
            columns.append((np.diff(begin), each((count > 0).astype(np.int64)), each(seen - base), each(score)))
        n_tokens, n_known, base_score, scores = (np.concatenate(x) for x in zip(*columns))
        values = [table["doc_id"], table["training"], n_tokens, n_known, np.full(len(n_tokens), size), base_score, scores]
        return pa.table([v if isinstance(v, pa.ChunkedArray) else pa.array(v, f.type) for v, f in zip(values, out_schema)], schema=out_schema)

    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ("n_tokens", "n_known", "train_tokens")
    schema = f"doc_id {kind}, training boolean, {', '.join(f'{n} long' for n in names)}, base_score double, score double"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out_schema = to_arrow_schema(StructType.fromDDL(schema))
    return with_totals(blocked, totals, finish, schema)


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a fixed split into folds (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all rows of ``documents``; one seventh of them is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_texts(docs, id_remainder("doc_id", 7) != 2)
    return scores.withColumn("held_out", ~F.col("training")).drop("training")
