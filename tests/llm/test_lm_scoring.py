"""The language model: scores against a plain reading word by word, and learning from every text. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from graphwright.llm import lm_scoring
from graphwright.llm.attention import BEGIN, CLASSES, HELD, STEP, WIDTH, WINDOW, AttentionModel, windows


def one_by_one(model, tail, head):
    """Log probability of each class of one text, its context read anew for every place."""
    w = {k: v.astype(float) for k, v in model.weights.items()}
    read = [w["tail"][a] + w["head"][b] for a, b in zip([BEGIN, *tail[:-1]], [BEGIN, *head[:-1]])]
    out = []
    for k, want in enumerate(tail):
        x = np.array(read[STEP * max(k // STEP - 1, 0) : k + 1])
        near = np.exp(x[-1] @ w["query"] @ (x @ w["key"]).T / WIDTH**0.5)
        y = (near / near.sum() @ (x @ w["value"]) + x[-1] @ w["own"]) @ w["out"] + w["bias"]
        out.append(y[want] - np.log(np.exp(y).sum()))
    return out


def test_overlapping_windows_score_like_one_word_at_a_time():
    rng = np.random.default_rng(4)
    model = AttentionModel.new()
    sizes = [1, 2, STEP, STEP + 1, WINDOW - 1, WINDOW, WINDOW + 1, 3 * WINDOW + 5]
    begin = np.concatenate(([0], np.cumsum(sizes)))
    tail, head = rng.integers(0, CLASSES, (2, begin[-1]))
    want = np.concatenate([one_by_one(model, tail[a:b], head[a:b]) for a, b in zip(begin[:-1], begin[1:])])
    assert np.allclose(model.score(tail, head, begin), want, atol=1e-3)


def test_windows_side_by_side_hold_every_word_once():
    begin = np.concatenate(([0], np.cumsum([0, 1, WINDOW - 1, WINDOW, WINDOW + 1, 0, 2 * WINDOW, 5])))
    tail = np.arange(begin[-1])
    ((_, _, target, own),) = windows(tail, tail, begin, WINDOW)
    assert sorted(target[target >= 0]) == sorted(own[own >= 0]) == tail.tolist()


def test_all_stacks_are_learnt_from():
    tail = np.zeros((HELD, WINDOW), np.int64)
    parts = [(tail, tail, np.where(np.arange(WINDOW) == 0, k, -1) + 0 * tail) for k in (3, 9)]
    model = AttentionModel.new()
    assert model.fit(iter(parts), 0.01, 1) == 2 * HELD
    assert AttentionModel.new().fit(iter([]), 0.01, 5) == 0


def test_pairs_of_bytes_are_ranked_over_all_texts(spark):
    rows = [("Bxy cxy",), (None,), ("",), ("axy q q",)] + [("by",)] * 9
    classes = lm_scoring.subword_classes(spark.createDataFrame(rows, "text string").repartition(3))
    key = lambda a, b: ord(b) | (ord(a) << 8 if a else 0)
    assert classes[0][key("b", "y")] == 2 and classes[0][key("x", "y")] == 3 and classes[0][key("", "q")] == 4
    assert classes[1][key("b", "y")] == 2 and classes[0][key("z", "z")] == 1


def test_context_helps_on_held_out_texts(spark):
    rng = random.Random(6)
    pairs = [("ka", "lo"), ("mi", "re"), ("tu", "se"), ("pa", "no")]
    texts = [(k, " ".join(w for _ in range(40) for w in rng.choice(pairs))) for k in range(240)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    held = lm_scoring.score_texts(docs, F.col("doc_id") >= 40).where("not training")
    base, score = held.agg(F.sum("base_score"), F.sum("score")).first()
    # every second word follows from the one before it, so nearly half of the surprise goes
    assert score > 0.7 * base


def test_scores_are_class_times_share_of_the_class(spark, monkeypatch):
    classes = np.ones((2, 1 << 16), np.int64)
    classes[:, :: 3] = 2
    model = AttentionModel.new()
    monkeypatch.setattr(lm_scoring, "fit_model", lambda texts: (classes, model))
    texts = ["one two three two", "two", "", None, "four one " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    count, in_class, kinds = {}, np.zeros(CLASSES), np.zeros(CLASSES)
    read = [list(lm_scoring.words_of(pa.array([t], pa.string()), classes))[0] for t in texts]
    for keys, tail, _, _ in read[:4]:
        for key, kind in zip(keys, tail):
            kinds[kind] += key not in count
            count[key] = count.get(key, 0) + 1
            in_class[kind] += 1
    found = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") < 4).collect()}
    for k, (keys, tail, head, _) in enumerate(read):
        share = [(count.get(key, 0) + 1) / (in_class[kind] + kinds[kind] + 1) for key, kind in zip(keys, tail)]
        assert np.isclose(found[k], np.log10(share).sum() + sum(one_by_one(model, tail, head)) / np.log(10), atol=1e-3)
