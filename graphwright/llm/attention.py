"""A small causal self-attention model over subword ids, trained in NumPy.

It reads a text's words as subword ids and gives for each place the
probabilities of the next word's subword class. Windows overlap: every class is
scored once, by the window in which it has the longest context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

CLASSES = 64
#: Class that stands for the beginning of a text, only ever read.
BEGIN = CLASSES
WINDOW, STEP = 32, 16
WIDTH = 16
#: Windows held and shuffled at once while learning.
HELD = 1 << 14
FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


@dataclass
class AttentionModel:
    """Weights: embeddings of word ends and heads, attention, and output classes."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 7) -> AttentionModel:
        r = np.random.default_rng(seed)
        shape = {
            "tail": (CLASSES + 1, WIDTH), "head": (CLASSES + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
            "value": (WIDTH, WIDTH), "own": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,),
        }
        return cls({k: (r.normal(size=s) * 0.3).astype(np.float32) for k, s in shape.items()})

    def forward(self, tail: np.ndarray, head: np.ndarray, places: slice = slice(None)) -> tuple[np.ndarray, tuple]:
        """Log probabilities of the next class at ``places`` of each window, and what the gradient needs."""
        w = self.weights
        x = w["tail"][tail] + w["head"][head]
        q, k, v = x[:, places] @ w["query"], x @ w["key"], x @ w["value"]
        a = q @ k.transpose(0, 2, 1)
        a *= np.float32(WIDTH**-0.5)
        a += FUTURE[places]
        np.exp(np.minimum(a, 60, out=a), out=a)
        a /= a.sum(2, keepdims=True)
        h = a @ v + x[:, places] @ w["own"]
        y = h @ w["out"] + w["bias"]
        y -= y.max(2, keepdims=True)
        return y, (x, q, k, v, a, h)

    def gradient(self, tail: np.ndarray, head: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of predicting ``target`` (-1: not counted), and its gradient."""
        w = self.weights
        y, (x, q, k, v, a, h) = self.forward(tail, head)
        p = np.exp(y)
        p /= p.sum(2, keepdims=True)
        real = target >= 0
        at = (*np.nonzero(real), target[real])
        loss, count = -np.log(p[at] + 1e-30).mean(), real.sum()
        p[at] -= 1
        dy = p * (real / count).astype(np.float32)[..., None]
        dh = dy @ w["out"].T
        da, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
        ds = a * (da - (da * a).sum(2, keepdims=True)) * np.float32(WIDTH**-0.5)
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        outer = lambda left, right: left.reshape(-1, left.shape[2]).T @ right.reshape(-1, right.shape[2])
        dx = dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T + dh @ w["own"].T
        g = {"query": outer(x, dq), "key": outer(x, dk), "value": outer(x, dv), "own": outer(x, dh), "out": outer(h, dy)}
        g["bias"] = dy.sum((0, 1))
        for name, ids in (("tail", tail), ("head", head)):
            one = (ids.ravel() == np.arange(CLASSES + 1)[:, None]).astype(np.float32)
            g[name] = one @ dx.reshape(-1, WIDTH)
        return float(loss), g

    def fit(self, parts: Iterable[tuple[np.ndarray, ...]], rate: float, least_steps: int, batch: int = 128) -> int:
        """Adam over the windows of all ``parts``, HELD at a time in random order; returns how many classes it learnt from.

        Fewer windows than ``least_steps`` batches are gone over again until that many steps are done.
        """
        r = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = learnt = 0
        held = None
        for held in _in_stacks(parts):
            step = self._descend(held, first, second, rate, step, batch, r)
            learnt += int((held[2] >= 0).sum())
        while held is not None and step < least_steps:
            step = self._descend(held, first, second, rate, step, batch, r)
        return learnt

    def _descend(self, held: tuple, first: dict, second: dict, rate: float, step: int, batch: int, r: np.random.Generator) -> int:
        order = r.permutation(len(held[0]))
        for k in range(0, len(order), batch):
            step += 1
            _, g = self.gradient(*(x[order[k : k + batch]] for x in held))
            for name, v in g.items():
                first[name] = 0.9 * first[name] + 0.1 * v
                second[name] = 0.99 * second[name] + 0.01 * v * v
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate / (1 + step / 100) ** 0.5 * change).astype(np.float32)
        return step

    def score(self, tail: np.ndarray, head: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Natural log probability of each class ``tail``, given those before it in the same text."""
        out = np.empty(len(tail), np.float32)
        for ids, heads, target, at in windows(tail, head, begin):
            for places, rows in ((slice(0, STEP), at[:, 0] >= 0), (slice(STEP, WINDOW), at[:, STEP] >= 0)):
                rows = np.flatnonzero(rows)
                for k in range(0, len(rows), 128):
                    some = rows[k : k + 128]
                    y, _ = self.forward(ids[some], heads[some], places)
                    own, to = at[some, places], target[some, places]
                    real = own >= 0
                    chosen = np.take_along_axis(y, np.maximum(to, 0)[..., None], 2)[..., 0]
                    np.exp(y, out=y)
                    out[own[real]] = (chosen - np.log(y.sum(2)))[real]
        return out


def _in_stacks(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same windows in stacks of at least HELD, except for the last."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size >= HELD:
            yield tuple(np.concatenate(x) for x in zip(*waiting))
            waiting, size = [], 0
    if size:
        yield tuple(np.concatenate(x) for x in zip(*waiting))


def windows(tail: np.ndarray, head: np.ndarray, begin: np.ndarray, step: int = STEP):
    """Windows of all texts, ``step`` apart: read tails and heads, the classes that follow, and their places (-1: not scored here)."""
    again = WINDOW - step
    sizes = np.diff(begin)
    count = np.where(sizes > 0, np.maximum(-(-(sizes - again) // step), 1), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    if not len(text):
        return
    place = begin[:-1][text][:, None] + step * nth[:, None] + np.arange(WINDOW)
    inside = place < begin[1:][text][:, None]
    place = np.where(inside, place, 0)
    before = np.maximum(place - 1, 0)
    first = place == begin[:-1][text][:, None]
    ids, heads = (np.where(first | ~inside, BEGIN, x[before]) for x in (tail, head))
    target = np.where(inside, tail[place], -1)
    own = inside.copy()
    own[nth > 0, :again] = False
    yield ids, heads, target, np.where(own, place, -1)
