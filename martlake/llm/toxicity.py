"""Toxicity scores from a small bidirectional gated recurrent network.

A text is read in overlapping windows of words. Each word enters as the sum of
a hashed word vector and the mean of its hashed four-character vectors, so a
stem is recognised under endings never seen before. Two gated recurrent passes
(left to right, right to left) read the window, attention pools their states
and a logistic output gives the window's score; a text scores as its worst
window. Only documents carry labels, so training alternates between fitting
and choosing which windows of a toxic document the label speaks of.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.sampling import labelled_rows
from martlake.llm.scoring import add_scores
from martlake.llm.texts import Words, slices, text_lengths

WORD_ROWS, GRAM_ROWS = 1 << 15, 1 << 16
SIZE, HIDDEN = 16, 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-x, -30, 30)))


class Vocabulary:
    """The distinct words of some texts, with the rows of their vectors."""

    def __init__(self, words: Words) -> None:
        self.code, keys = pd.factorize(words.key)
        first = np.zeros(len(keys), dtype=np.int64)
        first[self.code[::-1]] = np.arange(len(self.code))[::-1]
        self.word_row = (keys % np.uint64(WORD_ROWS)).astype(np.int64)
        start = words.start[first]
        self.grams = np.maximum(words.end[first] - start - 3, 0)
        inside = np.arange(self.grams.sum()) - np.repeat(np.cumsum(self.grams) - self.grams, self.grams)
        at = np.repeat(start, self.grams) + inside
        four = sum(words.data[at + k].astype(np.uint64) << np.uint64(8 * k) for k in range(4)) if len(at) else at.astype(np.uint64)
        self.gram_row = ((four * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
        self.gram_word = np.repeat(np.arange(len(keys)), self.grams)


def windows(words: Words, code: np.ndarray, width: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of every window, -1 beyond a short text's end, and the text of each window.

    Windows start every ``step`` words; the last one ends with the text, so all words are read.
    """
    n = np.diff(words.bounds)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - width) // step)), 0)
    text = np.repeat(np.arange(words.count), count)
    order = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first = np.minimum(order * step, np.maximum(n[text] - width, 0))
    place = first[:, None] + np.arange(width)
    inside = place < n[text][:, None]
    return np.where(inside, code[np.where(inside, words.bounds[text][:, None] + place, 0)], -1), text


class Network:
    """The weights and both passes of the network."""

    def __init__(self, width: int, step: int, seed: int) -> None:
        r = np.random.default_rng(seed)
        self.width, self.step = width, step
        shapes = {"word": (WORD_ROWS, SIZE), "gram": (GRAM_ROWS, SIZE), "into": (2, SIZE, 3 * HIDDEN), "bias": (2, 1, 3 * HIDDEN),
                  "state": (2, HIDDEN, 3 * HIDDEN), "attend": (2, HIDDEN), "out": (2, HIDDEN), "shift": (1,)}
        self.w = {k: (r.normal(size=s) * (0.1 if k in ("word", "gram") else 1 / np.sqrt(s[-2] if len(s) > 1 else 1) if k not in ("bias", "shift") else 0)).astype(np.float32)
                  for k, s in shapes.items()}

    def inputs(self, v: Vocabulary) -> np.ndarray:
        """One vector for each distinct word, and zeros at the end for places past a text."""
        x = np.zeros((len(v.word_row) + 1, SIZE), dtype=np.float32)
        if len(v.gram_row):
            some = np.flatnonzero(v.grams)
            x[some] = np.add.reduceat(self.w["gram"][v.gram_row], (np.cumsum(v.grams) - v.grams)[some]) / v.grams[some, None]
        x[:-1] += self.w["word"][v.word_row]
        return x

    def read(self, x: np.ndarray, at: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of the windows ``at``, attention weights and states; ``keep`` collects what training needs."""
        n, width = at.shape
        ready = np.matmul(x, self.w["into"]) + self.w["bias"]
        states = np.empty((width, 2, n, HIDDEN), dtype=np.float32)
        h = np.zeros((2, n, HIDDEN), dtype=np.float32)
        for t in range(width):
            a = np.stack([ready[0].take(at[:, t], axis=0, mode="wrap"), ready[1].take(at[:, width - 1 - t], axis=0, mode="wrap")])
            b = np.matmul(h, self.w["state"])
            gates = sigmoid(a[..., : 2 * HIDDEN] + b[..., : 2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(a[..., 2 * HIDDEN :] + r * b[..., 2 * HIDDEN :])
            if keep is not None:
                keep.append((h, z, r, new, b[..., 2 * HIDDEN :]))
            h = new + z * (h - new)
            states[t, 0], states[width - 1 - t, 1] = h[0], h[1]
        score = np.einsum("tdnh,dh->nt", states, self.w["attend"], optimize=True)
        score = np.where(at >= 0, score, -1e9)
        weight = np.exp(score - score.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        value = np.einsum("tdnh,dh->nt", states, self.w["out"], optimize=True)
        return (weight * value).sum(axis=1) + self.w["shift"][0], weight, states

    def gradients(self, x: np.ndarray, at: np.ndarray, label: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss for the weights past the word vectors, and for the word vectors."""
        keep: list = []
        logit, weight, states = self.read(x, at, keep)
        n, width = at.shape
        error = ((sigmoid(logit) - label) / n).astype(np.float32)
        value = np.einsum("tdnh,dh->nt", states, self.w["out"], optimize=True)
        pooled = (weight * value).sum(axis=1, keepdims=True)
        by_value, by_score = error[:, None] * weight, error[:, None] * weight * (value - pooled)
        g = {"out": np.einsum("tdnh,nt->dh", states, by_value, optimize=True), "attend": np.einsum("tdnh,nt->dh", states, by_score, optimize=True),
             "shift": error.sum(keepdims=True), "state": np.zeros_like(self.w["state"])}
        outer = by_value.T[:, None, :, None] * self.w["out"][:, None, :] + by_score.T[:, None, :, None] * self.w["attend"][:, None, :]
        ready = np.zeros((2, len(x), 3 * HIDDEN), dtype=np.float32)
        back = np.zeros((2, n, HIDDEN), dtype=np.float32)
        into = np.empty((width, 2, n, 3 * HIDDEN), dtype=np.float32)
        for t in reversed(range(width)):
            h, z, r, new, b = keep[t]
            back = back + np.stack([outer[t, 0], outer[width - 1 - t, 1]])
            d_new = back * (1 - z) * (1 - new * new)
            gates = np.concatenate([back * (h - new) * z * (1 - z), d_new * b * r * (1 - r)], axis=-1)
            from_state = np.concatenate([gates, d_new * r], axis=-1)
            into[t] = np.concatenate([gates, d_new], axis=-1)
            g["state"] += np.matmul(h.transpose(0, 2, 1), from_state)
            back = back * z + np.matmul(from_state, self.w["state"].transpose(0, 2, 1))
        for d in (0, 1):
            places = at.T if d == 0 else at.T[::-1]
            np.add.at(ready[d], places.ravel(), into[:, d].reshape(-1, 3 * HIDDEN))
        g["into"], g["bias"] = np.matmul(x.T, ready), ready.sum(axis=1, keepdims=True)
        by_word = np.matmul(ready, self.w["into"].transpose(0, 2, 1)).sum(axis=0)
        by_word[-1] = 0
        return g, by_word

    def scores(self, texts, most: int = 4096) -> np.ndarray:
        """Between 0 and 1 for each text: its highest window; 0 for a text without words."""
        out = np.zeros(len(texts))
        for part in slices(text_lengths(texts), 1_500_000):
            words = Words(texts[part])
            if not len(words.key):
                continue
            v = Vocabulary(words)
            x = self.inputs(v)
            at, text = windows(words, v.code, self.width, self.step)
            for k in range(0, len(at), most):
                logit = self.read(x, at[k : k + most])[0]
                np.maximum.at(out, part.start + text[k : k + most], sigmoid(logit.astype(np.float64)))
        return out

    def judge(self, texts: list) -> dict[str, np.ndarray]:
        return {"score": self.scores(texts)}


def highest(score: np.ndarray, text: np.ndarray, window: np.ndarray) -> np.ndarray:
    """The highest-scoring window of each text."""
    order = np.lexsort((-score, text))
    return window[order[np.flatnonzero(np.diff(text[order], prepend=-1))]]


def telling(words: Words, v: Vocabulary, labels: np.ndarray) -> np.ndarray:
    """For each distinct word, how much likelier toxic documents hold it, or a part of it, than others."""
    def lift(text: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        pairs = np.unique(text * rows + row)
        toxic = labels[pairs // rows] == 1
        there = [np.bincount(pairs[side] % rows, minlength=rows) for side in (toxic, ~toxic)]
        return np.log((there[0] + 0.5) / (labels.sum() + 1)) - np.log((there[1] + 0.5) / (len(labels) - labels.sum() + 1))

    out = lift(words.text, v.code, len(v.word_row))
    if len(v.gram_row):
        each = v.grams[v.code]
        inside = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        spots = np.repeat((np.cumsum(v.grams) - v.grams)[v.code], each) + inside
        np.maximum.at(out, v.gram_word, lift(np.repeat(words.text, each), v.gram_row[spots], GRAM_ROWS)[v.gram_row])
    return out


def fit(texts: list[str], labels: np.ndarray, width: int = 32, step: int = 24, rounds: int = 3, batches: int = 120, batch: int = 256, rate: float = 0.03, seed: int = 11) -> Network:
    """Train on labelled whole texts.

    One window stands for each toxic document: at first that with the word whose
    parts most set toxic documents apart, later that which the network scores
    highest. Half of each batch comes from those windows, a quarter from all windows
    of the other documents and a quarter from those of them that score highest.
    """
    net, r = Network(width, step, seed), np.random.default_rng(seed)
    words = Words(texts)
    labels = np.asarray(labels, dtype=np.float32)
    if not len(words.key) or labels.min() == labels.max():
        net.w["out"][:] = 0
        net.w["shift"][:] = 5.0 if len(labels) and labels.min() == 1 else -5.0
        return net
    v = Vocabulary(words)
    at, text = windows(words, v.code, width, step)
    bad, good = np.flatnonzero(labels[text] == 1), np.flatnonzero(labels[text] == 0)
    if not len(bad) or not len(good):
        return net
    lift = np.append(telling(words, v, labels), -np.inf)
    hard = good
    chosen = highest(lift[at[bad]].max(axis=1), text[bad], bad)
    mean = {k: np.zeros_like(w) for k, w in net.w.items()}
    spread: dict = dict.fromkeys(net.w, 0.0)
    scale = np.repeat(1 / np.maximum(v.grams, 1), v.grams).astype(np.float32)
    offset = np.cumsum(v.grams) - v.grams
    for k in range(rounds * batches):
        if k and k % batches == 0:
            x = net.inputs(v)
            logit = np.concatenate([net.read(x, at[i : i + 4096])[0] for i in range(0, len(at), 4096)])
            chosen = highest(logit[bad], text[bad], bad)
            hard = good[np.argsort(-logit[good])[: len(good) // 50 + 1]]
        rows = np.concatenate([r.choice(chosen, batch // 2), r.choice(good, batch // 4), r.choice(hard, batch // 4)])
        used, places = np.unique(at[rows], return_inverse=True)
        places = places.reshape(len(rows), width)
        pad = int(used[0] == -1)
        own = used[pad:]
        places = places - pad
        counts = v.grams[own]
        spots = np.repeat(offset[own], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        x = np.zeros((len(own) + 1, SIZE), dtype=np.float32)
        of = np.repeat(np.arange(len(own)), counts)
        np.add.at(x, of, net.w["gram"][v.gram_row[spots]] * scale[spots, None])
        x[:-1] += net.w["word"][v.word_row[own]]
        g, by_word = net.gradients(x, places, labels[text[rows]])
        g["word"], g["gram"] = np.zeros_like(net.w["word"]), np.zeros_like(net.w["gram"])
        np.add.at(g["word"], v.word_row[own], by_word[:-1])
        np.add.at(g["gram"], v.gram_row[spots], by_word[of] * scale[spots, None])
        now = rate * (1 - 0.9 * k / (rounds * batches))
        for name, w in net.w.items():
            # one scale for a whole table of word vectors: rare words, which only say which document it is, then learn slowly
            size = np.max(g[name] ** 2) if name in ("word", "gram") else g[name] ** 2
            mean[name] += 0.1 * (g[name] - mean[name])
            spread[name] = spread[name] + 0.01 * (size - spread[name])
            w -= now * (mean[name] / (1 - 0.9 ** (k + 1))) / (np.sqrt(spread[name] / (1 - 0.99 ** (k + 1))) + 1e-7)
    return net


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> Network:
    """Fit on about ``per_class`` toxic and as many other documents (see ``labelled_rows``).

    The sample, whose size is bounded, is fitted in one task, so the driver only ever holds the weights.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *batches]).sort_values("doc_id")
        yield pd.DataFrame({"weights": [pickle.dumps(fit(rows["text"].tolist(), rows["toxic"].to_numpy()).w)]})

    found = labelled_rows(docs, labels, "toxic", per_class).repartition(1).mapInPandas(run, "weights binary").first()
    net = fit([], np.zeros(0))
    if found:
        net.w = pickle.loads(found["weights"])
    return net


def score(docs: DataFrame, net: Network, into: str = "score", text: str = "text") -> DataFrame:
    """Add a toxicity score between 0 and 1 to every row, from its whole text.

    NULL texts and texts without letters or digits score 0. All columns of
    ``docs`` are kept; one named like ``into`` is replaced.
    """
    return add_scores(docs, net, "judge", "score double", into, text).withColumn(into, F.col(into)["score"])
