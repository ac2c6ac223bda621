"""The string kernel against a plain sum over letter sequences, and toxicity scores on held-out texts."""

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphwright.llm import toxicity


def sequences(word):
    """Weight of every sequence of ORDER letters in a word: GAP to the power of the length it spans."""
    out = defaultdict(float)
    for at in combinations(range(len(word)), toxicity.ORDER):
        out[bytes(word[i] for i in at)] += toxicity.GAP ** (at[-1] - at[0] + 1)
    return out


def test_kernel_equals_a_sum_over_letter_sequences():
    rng = random.Random(1)
    for _ in range(60):
        left, right = (bytes(rng.choice(b"abcd") for _ in range(rng.randint(3, 9))) for _ in range(2))
        a, b = sequences(left), sequences(right)
        found = toxicity.kernel(np.frombuffer(left, np.uint8)[None], np.frombuffer(right, np.uint8)[None])[0]
        assert found == pytest.approx(sum(a[u] * b[u] for u in a), rel=1e-4, abs=1e-6)


def test_landmarks_are_telling_and_unlike_each_other():
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeinrst") for _ in range(6)) for _ in range(40)]
    text = lambda *more: " ".join([*rng.choices(plain, k=30), *more])
    toxic = [text(rng.choice(["zuffel", "zuffels", "kwomp"])) for _ in range(60)]
    assert set(toxicity.choose_landmarks(toxic, [text() for _ in range(200)])) == {b"zuffel", b"kwomp"}


def test_held_out_precision_and_recall(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels, docs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("labels", "documents"))
    found = toxicity.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    count = lambda wanted: F.count(F.when(F.expr(wanted), 1))
    rows = found.groupBy("lang").agg(
        count("toxic = 1 and predicted = 1").alias("hits"), count("predicted = 1").alias("alarms"), count("toxic = 1").alias("toxic")
    ).collect()
    hits, alarms, toxic = (sum(r[c] for r in rows) for c in ("hits", "alarms", "toxic"))
    assert hits >= 0.85 * alarms and hits >= 0.85 * toxic
    assert all(r.hits >= 0.75 * r.toxic and r.hits >= 0.6 * r.alarms for r in rows), rows
