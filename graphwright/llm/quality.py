"""Score text quality with positive-unlabelled learning.

Good web text can be vouched for, while bad text comes in more kinds than anyone
labels. So the classifier learns from trusted positives and from unlabelled text,
of which an estimated share is positive too. It minimises the non-negative
unbiased risk: the loss on unlabelled text as negatives, less the positives' part
in it, never below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm import arrays
from graphwright.llm.columns import keep_rows, with_text_columns
from graphwright.llm.lm_scoring import id_remainder

#: Most texts of each kind that the classifier is fitted on; every text is scored.
SAMPLE = 3000
STEPS = 600
#: A score from which a text counts as good.
THRESHOLD = 0.3
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!?", "|", "#$%&*", "\n", "<>{}[]\\/=_~^`@", ".,;:")


def features(texts: pa.Array) -> np.ndarray:
    """Shares of character kinds, word lengths and repetition of each text."""
    data, offsets = arrays.text_buffer(texts)
    kind_of = np.zeros(256, np.uint8)
    for k, kind in enumerate(KINDS, 1):
        kind_of[list(kind.encode())] = k
    rows = [np.zeros((0, len(KINDS) + 5))]
    for _, _, part, at in arrays.pieces(data, offsets):
        size = np.maximum(np.diff(at), 1)
        starts, ends, first = arrays.word_bounds(part, at, arrays.SPACE)
        words = arrays.range_hashes(part, starts, ends)
        count = np.diff(first)
        some = np.maximum(count, 1)
        owner = np.repeat(np.arange(len(count)), count)
        text = np.repeat(np.arange(len(size)), np.diff(at))
        kinds = np.bincount(text * (len(KINDS) + 1) + kind_of[part], minlength=len(size) * (len(KINDS) + 1))
        kinds = kinds.reshape(len(size), -1)[:, 1:] / size[:, None]
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        symbol_ends = (kind_of[part[ends - 1]] == 5) | (kind_of[part[ends - 1]] == 3) if len(ends) else np.zeros(0, bool)
        _, distinct = arrays.distinct_by_text(words, first)
        rows.append(
            np.column_stack(
                [
                    np.sqrt(kinds),
                    np.bincount(owner, again, len(count)) / some,
                    np.bincount(owner, symbol_ends, len(count)) / some,
                    np.diff(distinct) / some,
                    np.log1p(count) / 10,
                    np.bincount(owner, ends - starts, len(count)) / some / 20,
                ]
            )
        )
    return np.concatenate(rows)


def _layer(x: np.ndarray) -> np.ndarray:
    """Features with their squares and a constant."""
    return np.column_stack([x, x * x, np.ones(len(x))])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a logistic classifier with the least non-negative unbiased risk (Adam, all rows each step)."""
    p, u = _layer(positive), _layer(unlabelled)
    w = np.zeros(p.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, STEPS + 1):
        zp, zu = p @ w, u @ w
        as_positive = -prior * (sigmoid(-zp) @ p) / len(p)
        as_negative = (sigmoid(zu) @ u) / len(u) - prior * (sigmoid(zp) @ p) / len(p)
        risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        g = as_positive + as_negative if risk >= 0 else -as_negative
        g = g + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.05 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Estimated probability that each text is good."""
    return 1 / (1 + np.exp(-np.clip(_layer(features(texts)) @ weights, -30, 30)))


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> np.ndarray:
    """Weights learnt from positives of ``labels`` and unlabelled rows of ``docs``.

    The class prior is the share of positives among the labels. Without
    positives or texts, all weights are zero and every text scores 0.5.
    """
    own = labels.where(f"`{label}` is not null").select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").alias("label"))
    share = own.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    order = lambda rows: rows.orderBy(F.xxhash64("id"), "id").select("id").limit(SAMPLE).distinct()
    trusted, others = order(own.where("label = 1")), order(texts)
    read = lambda ids: features(pa.array([r.text for r in texts.join(F.broadcast(ids), "id", "left_semi").select("text").limit(2 * SAMPLE).collect()], pa.string()))
    positive, unlabelled = read(trusted), read(others)
    if not len(positive) or not len(unlabelled):
        return np.zeros(2 * (len(KINDS) + 5) + 1)
    return fit(positive, unlabelled, float(share))


def score_quality(docs: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and quality score of every document, from its whole text alone; null counts as empty."""
    return with_text_columns(docs, text, "score double", lambda x: {"score": score(x, weights)}, (doc_id,))


def only_good(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least THRESHOLD, all columns unchanged."""
    return keep_rows(docs, text, lambda x: score(x, weights) >= THRESHOLD)


def trained_on(spark: SparkSession, folder: str, docs: DataFrame) -> np.ndarray:
    """Weights learnt from the training folds of the ``labels`` table and the texts of ``docs``."""
    training = id_remainder("doc_id", 5) != 0
    return learn(docs.where(training), spark.read.parquet(f"{folder}/labels.parquet").where(training))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_quality(docs, trained_on(spark, folder, docs))
    return scores.select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", F.expr(f"cast(score >= {THRESHOLD} as int)").alias("predicted")
    )
