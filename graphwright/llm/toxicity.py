"""Score toxicity with a subsequence string kernel and a support vector machine.

The kernel compares words by the letter sequences of length ORDER that they share,
gaps allowed at a price, so an insult with inserted, dropped or replaced characters
stays close to the plain one. Letters that only spaces or punctuation part are also
compared joined. A text's closeness to a
landmark word adds up over its words. Nyström landmarks, chosen from labelled
sentences, turn the kernel into a few features for a linear support vector machine.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm import arrays
from graphwright.llm.columns import with_text_columns
from graphwright.llm.lm_scoring import id_remainder

ORDER = 3
GAP = 0.6
LANDMARKS = 24
#: How many times as often toxic texts have to use a word as clean ones do.
TELLING = 3
#: Most telling words that landmarks are chosen from, the least share of the first one's weight, and how alike two may be.
CANDIDATES = 400
WORTH = 0.05
APART = 0.3
#: Most labelled texts of each class that the machine is fitted on; every text is scored.
SAMPLE = 4000
#: Closeness up to which two words count as unrelated, unless one holds all the other's letters with a stranger between each two.
RELATED = 0.3
#: The same for words that begin with different letters, which chance makes alike more often, unless only the first letter differs.
ELSEWHERE = 0.8
#: Longer words are compared in parts of this many bytes, each half covered by the next.
PART = 64
#: Distinct words compared at once.
WORDS_AT_ONCE = 8192
#: Words whose values a worker remembers, and bytes of text handled at once.
WORDS_REMEMBERED = 1 << 20
TEXT_AT_ONCE = 2 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gap-weighted subsequence kernel of each row's two words (bytes, padded with 0 and 1)."""
    pairs, m = right.shape
    before = np.ones((m + 1, pairs), np.float32)
    prime = [before] + [np.zeros((m + 1, pairs), np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(pairs, np.float32)
    for x in left.T:
        same = [x == right[:, j] for j in range(m)]
        for j in range(m):
            total += same[j] * prime[ORDER - 1][j]
        for i in range(ORDER - 1, 0, -1):
            run = np.zeros(pairs, np.float32)
            for j in range(m):
                run = GAP * run + same[j] * prime[i - 1][j] * np.float32(GAP * GAP)
                prime[i][j + 1] = GAP * prime[i][j + 1] + run
    return total * np.float32(GAP * GAP)


def holds(words: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Whether each word has all letters of ``mark`` in their order."""
    at, letters = np.zeros(len(words), np.int64), np.append(mark, 255)
    for x in words.T:
        at += x == letters[at]
    return at == len(mark)


def _plain_marks(part: np.ndarray) -> np.ndarray:
    """The bytes with dots for quotes, dashes, bullets and spaces beyond ASCII (U+00A0 to U+00BF, U+2000 to U+207F)."""
    part = np.append(part, np.zeros(2, np.uint8))
    two = np.flatnonzero((part[:-2] == 0xC2) & (part[1:-1] < 0xC0))
    three = np.flatnonzero((part[:-2] == 0xE2) & (part[1:-1] & 0xFE == 0x80))
    part[np.concatenate([two, two + 1, three, three + 1, three + 2])] = ord(".")
    return part[:-2]


@dataclass
class Units:
    """Ranges of a text's letters and digits, all else dropped, that are compared with landmarks."""

    letters: np.ndarray
    #: Starts and ends of runs of letters and digits, then of words between spaces, then of spelt-out words.
    starts: np.ndarray
    ends: np.ndarray
    #: The first run of each word, and the texts of words and of spelt-out words.
    first: np.ndarray
    word_text: np.ndarray
    spelt_text: np.ndarray

    @classmethod
    def of(cls, part: np.ndarray, at: np.ndarray) -> Units:
        part = _plain_marks(part)
        real = ~arrays.NOT_ALNUM[part]
        place = np.concatenate(([0], np.cumsum(real)))
        starts, ends, _ = arrays.word_bounds(part, at, arrays.NOT_ALNUM)
        low, high, begin = arrays.word_bounds(part, at, arrays.SPACE)
        text = np.repeat(np.arange(len(at) - 1), np.diff(begin))
        used = place[low] < place[high]
        low, high, text = low[used], high[used], text[used]
        word = np.searchsorted(low, starts, "right") - 1
        single = np.concatenate(([False], ends - starts == 1, [False]))
        owner = text[word]
        turn = np.flatnonzero((single[1:] != single[:-1]) | np.concatenate(([False], owner[1:] != owner[:-1], [False])))
        a, b = turn[:-1], turn[1:] - 1
        spelt = single[a + 1] & (b - a + 1 >= ORDER) & (word[a] != word[b]) if len(a) else np.zeros(0, bool)
        a, b = a[spelt], b[spelt]
        starts, ends = (np.concatenate(x) for x in ((starts, low, starts[a]), (ends, high, ends[b])))
        return cls(part[real], place[starts], place[ends], np.searchsorted(word, np.arange(len(low))), text, owner[a])


class WordMemory:
    """Values of words that a worker has met, by the words' hashes; bounded, as it starts anew when full."""

    def __init__(self, landmarks: int):
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros((0, landmarks), np.float16)

    def look_up(self, keys: np.ndarray, work_out: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The values of sorted distinct keys; ``work_out`` gives those of the places that are new."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        out = self.values[at].astype(np.float32) if len(self.keys) else np.zeros((len(keys), self.values.shape[1]), np.float32)
        if len(new):
            found = work_out(new).astype(np.float16)
            out[new] = found
            if len(self.keys) > WORDS_REMEMBERED:
                self.keys, self.values = self.keys[:0], self.values[:0]
            place = np.searchsorted(self.keys, keys[new])
            self.keys, self.values = np.insert(self.keys, place, keys[new]), np.insert(self.values, place, found, axis=0)
        return out


@lru_cache(1)
def word_memory(landmarks: tuple[bytes, ...]) -> WordMemory:
    """The worker's memory for one choice of landmarks."""
    return WordMemory(len(landmarks))


@dataclass
class ToxicityModel:
    """Landmark words, the Nyström map, and the machine's weights with the slope of its scores."""

    landmarks: list[bytes]
    project: np.ndarray
    weights: np.ndarray
    slope: tuple[float, float]

    def sums(self, texts: pa.Array) -> np.ndarray:
        """Summed kernel of each text's words with each landmark, and the number of its words."""
        data, offsets = arrays.text_buffer(texts)
        out = np.zeros((len(offsets) - 1, len(self.landmarks) + 1))
        for begin, end, part, at in arrays.pieces(data, offsets, TEXT_AT_ONCE):
            units = Units.of(part, at)
            if not len(units.first):
                continue
            keys, one, where = np.unique(arrays.range_hashes(units.letters, units.starts, units.ends), return_index=True, return_inverse=True)
            known = word_memory(tuple(self.landmarks))
            value = known.look_up(keys, lambda new: self.word_values(units.letters, units.starts[one[new]], units.ends[one[new]]))[where]
            runs = len(where) - len(units.word_text) - len(units.spelt_text)
            words = np.maximum(np.add.reduceat(value[:runs], units.first), value[runs : runs + len(units.word_text)])
            words = np.concatenate([words, value[runs + len(units.word_text) :]])
            text = np.append(units.word_text, units.spelt_text)
            for k in range(len(self.landmarks)):
                out[begin:end, k] = np.bincount(text, words[:, k], end - begin)
            out[begin:end, -1] = np.bincount(units.word_text, minlength=end - begin)
        return out

    def closeness(self, texts: pa.Array) -> np.ndarray:
        """The sums on a logarithmic scale."""
        return np.log1p(self.sums(texts))

    def word_values(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Closeness of each word, over its whole length, with each landmark; 0 if they are unrelated."""
        out = np.zeros((len(starts), len(self.landmarks)), np.float32)
        marks = [np.frombuffer(x, np.uint8) for x in self.landmarks]
        whole = [kernel(m[None], m[None])[0] for m in marks]
        gapped = [kernel(np.insert(m, np.arange(1, len(m)), 0)[None], m[None])[0] for m in marks]
        longest = max(map(len, marks), default=0)
        parts = np.maximum(-(-(ends - starts - PART) // (PART // 2)), 0) + 1
        word = np.repeat(np.arange(len(starts)), parts)
        begins = starts[word] + PART // 2 * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
        stops = np.minimum(begins + PART, ends[word])
        order = np.argsort(stops - begins)
        order = order[(stops - begins)[order] >= ORDER]
        for k in range(0, len(order), WORDS_AT_ONCE):
            some = order[k : k + WORDS_AT_ONCE]
            place = begins[some][:, None] + np.arange(max((stops - begins)[some[-1]], longest))
            words = np.where(place < stops[some][:, None], LOWER[letters[np.minimum(place, len(letters) - 1)]], 0)
            used = np.bitwise_or.reduce(np.uint64(1) << (words & 63).astype(np.uint64), axis=1)
            for j, mark in enumerate(marks):
                own = np.bitwise_or.reduce(np.uint64(1) << (mark & 63).astype(np.uint64))
                least = max(ORDER + 1 - np.unique(mark, return_counts=True)[1].max(), 1)
                near = np.flatnonzero(np.bitwise_count(used & own) >= least)
                value = np.minimum(kernel(words[near], np.broadcast_to(mark, (len(near), len(mark)))) / whole[j], 1)
                alike = (words[near, 0] == mark[0]) | (words[near, 1 : len(mark)] == mark[1:]).all(1)
                low = np.flatnonzero(value <= np.where(alike, RELATED, ELSEWHERE))
                spread = low[value[low] >= 0.99 * gapped[j] / whole[j]]
                value[np.setdiff1d(low, spread[holds(words[near[spread]], mark)])] = 0
                np.maximum.at(out[:, j], word[some[near]], value)
        return out

    def features(self, texts: pa.Array) -> np.ndarray:
        """The Nyström features of each text, its length, and a constant."""
        found = self.sums(texts)
        rates = np.log1p(found[:, :-1] * 100 / (found[:, -1:] + 60))
        return np.column_stack([rates @ self.project, np.log1p(found[:, -1]) / 5, np.ones(len(found))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Estimated probability that each text is toxic."""
        margin = self.features(texts) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope[0] * margin + self.slope[1], -30, 30)))


def alike(words: list[bytes]) -> np.ndarray:
    """The kernel between each two words, 1 for a word with itself."""
    width = max(map(len, words))
    full = np.array([np.frombuffer(w.ljust(width, b"\0"), np.uint8) for w in words])
    value = np.stack([kernel(full, np.broadcast_to(np.frombuffer(w, np.uint8), (len(words), len(w)))) for w in words])
    return value / np.sqrt(np.outer(value.diagonal(), value.diagonal()))


def choose_landmarks(toxic: list[str], clean: list[str]) -> list[bytes]:
    """Words and beginnings of words that toxic texts use far more often than clean ones; of those the kernel finds alike, one."""

    def uses(texts: list[str]) -> tuple[Counter, Counter, int]:
        found, holders, size = Counter(), Counter(), 1
        for text in texts:
            words = re.findall(r"[^\W\d_]+", text.lower())
            parts = [w[:n] for w in words for n in range(4, min(len(w), 10) + 1)]
            found.update(parts)
            holders.update(set(parts))
            size += len(words)
        return found, holders, size

    (bad, holders, many), (good, _, more) = uses(toxic), uses(clean)
    ratio = {w: n / many * more / (good[w] + 0.5) for w, n in bad.items() if holders[w] > 1}
    weight = {w: holders[w] * np.log(r) for w, r in ratio.items() if r > TELLING}
    best = sorted(weight, key=lambda w: (-weight[w], -len(w), w))[:CANDIDATES]
    best = [w.encode() for w in best if weight[w] > WORTH * weight[best[0]]]
    near, chosen = alike(best) if best else None, []
    for k in range(len(best)):
        if len(chosen) < LANDMARKS and all(near[k, c] < APART for c in chosen):
            chosen.append(k)
    return [best[k] for k in chosen]


def fit(toxic: list[str], clean: list[str], share: float | None = None) -> ToxicityModel:
    """Train on two lists of texts; with either empty, every text scores the share of toxic ones.

    ``share`` is how many of all texts are toxic, if the lists don't show it.
    """
    share = (len(toxic) + 0.5) / (len(toxic) + len(clean) + 1) if share is None else share
    marks = choose_landmarks(toxic, clean) if toxic and clean else []
    model = ToxicityModel(marks, np.eye(len(marks)), np.zeros(len(marks) + 2), (0.0, float(np.log(share / (1 - share)))))
    if not marks:
        return model
    between = model.closeness(pa.array([m.decode() for m in marks]))[:, :-1]
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    model.project = vectors / np.sqrt(np.maximum(values, 0.1))
    x = model.features(pa.array(toxic + clean))
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.where(y > 0, 0.5 / len(toxic), 0.5 / len(clean))
    w = np.zeros(x.shape[1])
    for step in range(1, 2001):
        short = 1 - y * (x @ w) > 0
        w -= 2 / (1 + 0.02 * step) * (1e-3 * w - (cost * y * short) @ x)
    margin, target = x @ w, (y > 0).astype(float)
    cost = np.where(y > 0, share / len(toxic), (1 - share) / len(clean))
    a, b = 1.0, 0.0
    for _ in range(2000):
        error = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30))) - target
        a, b = a - 2 * (error * margin * cost).sum(), b - 2 * (error * cost).sum()
    model.weights, model.slope = w, (a, b)
    return model


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model trained on the texts of ``docs`` that ``labels`` marks 1 (toxic) or 0."""
    own = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").alias("label"))
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).where("text is not null")

    def read(value: int) -> list[str]:
        ids = own.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").select("id").limit(SAMPLE).distinct()
        return [r.text for r in texts.join(F.broadcast(ids), "id", "left_semi").select("text").limit(SAMPLE).collect()]

    toxic, clean = (own.where(F.col("label") == value).count() for value in (1, 0))
    return fit(read(1), read(0), (toxic + 0.5) / (toxic + clean + 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and toxicity score of every document, from its whole text alone; null counts as empty."""
    return with_text_columns(docs, text, "score double", lambda x: {"score": model.score(x)}, (doc_id,))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a fifth of the labels is held out from learning."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    training = id_remainder("doc_id", 5) != 0
    scores = score_toxicity(docs, learn(docs.where(training), labels.where(training)))
    return scores.select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", F.expr("cast(score >= 0.5 as int)").alias("predicted")
    )
