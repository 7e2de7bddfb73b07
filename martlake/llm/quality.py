"""Text quality by ordinal regression on graded ratings.

A text's score is the mean weight of its features: hashed triples of bytes and,
for each word, whether it repeats one of the words before it. One set of
weights serves all grades; ordered thresholds cut the score into grades, so
P(grade > j) = sigmoid(score - threshold j).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from martlake.llm.sampling import labelled_texts
from martlake.llm.scoring import add_scores
from martlake.llm.texts import Words, slices, text_lengths

ROWS = 1 << 16
#: How far back a word is compared; the last rows of the weights are for these repeats.
BACK = 2


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-x, -30, 30)))


def features(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and the text of each."""
    parts = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    data = np.frombuffer(b"".join(parts) + b"\0\0", dtype=np.uint8).astype(np.uint32)
    three = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
    text = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    words = Words(texts)
    rows, of = [(three >> np.uint32(16)).astype(np.int64)], [text]
    for k in range(1, BACK + 1):
        same = np.flatnonzero((words.key[k:] == words.key[:-k]) & (words.text[k:] == words.text[:-k])) + k
        rows.append(np.full(len(same), ROWS + k - 1))
        of.append(words.text[same])
    return np.concatenate(rows), np.concatenate(of)


class OrdinalModel:
    """Shared weights and ordered thresholds; ``grades`` are the grades' values, lowest first."""

    def __init__(self, grades: np.ndarray, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.grades, self.weights, self.thresholds = grades, weights, thresholds

    def rate(self, texts: list) -> dict[str, np.ndarray]:
        """Expected grade and the probability of more than the lowest grade."""
        score = np.zeros(len(texts))
        for part in slices(text_lengths(texts)):
            rows, of = features(texts[part])
            n = len(texts[part])
            size = np.bincount(of[rows < ROWS], minlength=n)
            score[part] = np.bincount(of, self.weights[rows], minlength=n) / np.maximum(size, 1)
        above = sigmoid(score[:, None] - self.thresholds)
        empty = np.array([not isinstance(t, str) or not t.strip() for t in texts], dtype=bool)
        above[empty] = 0
        return {"expected_grade": self.grades[0] + above @ np.diff(self.grades), "above_lowest": above[:, 0] if above.shape[1] else np.where(empty, 0.0, 1.0)}


def fit(texts: list[str], ratings: np.ndarray, passes: int = 300, rate: float = 3.0) -> OrdinalModel:
    """Maximise the likelihood of the ratings by full-batch steps with momentum; grades weigh alike."""
    grades, grade = np.unique(np.asarray(ratings, dtype=float), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades if len(grades) else np.zeros(1), np.zeros(ROWS + BACK), np.zeros(0))
    at, of, value = [], [], []
    for part in slices(text_lengths(texts)):
        rows, text = features(texts[part])
        pairs, count = np.unique(text * (ROWS + BACK) + rows, return_counts=True)
        at.append(pairs % (ROWS + BACK))
        of.append(pairs // (ROWS + BACK) + part.start)
        value.append(count)
    rows, of, value = np.concatenate(at), np.concatenate(of), np.concatenate(value).astype(float)
    value /= np.maximum(np.bincount(of, np.where(rows < ROWS, value, 0), minlength=len(texts)), 1)[of]
    share = 1 / (np.bincount(grade)[grade] * len(grades))
    w, first, gaps = np.zeros(ROWS + BACK), 0.0, np.zeros(len(grades) - 2)
    cut = lambda: first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
    speed, size = [0.0] * 3, [0.0] * 3
    for k in range(passes):
        score = np.bincount(of, w[rows] * value, minlength=len(texts))
        above = sigmoid(score[:, None] - cut())
        edge = np.concatenate([np.ones((len(score), 1)), above, np.zeros((len(score), 1))], axis=1)
        slope = edge * (1 - edge)
        own = np.arange(len(score))
        p = np.maximum(edge[own, grade] - edge[own, grade + 1], 1e-9)
        upper, lower = slope[own, grade] / p * share, slope[own, grade + 1] / p * share
        by_cut = np.array([upper[grade == j + 1].sum() - lower[grade == j].sum() for j in range(len(grades) - 1)])
        steps = [np.bincount(rows, (lower - upper)[of] * value, minlength=len(w)), by_cut.sum(), np.cumsum(by_cut[:0:-1])[::-1] * np.exp(gaps)]
        for i, g in enumerate(steps):
            speed[i] = 0.9 * speed[i] + 0.1 * g
            size[i] = 0.99 * size[i] + 0.01 * (np.max(g * g) if np.size(g) else 0.0)
        pace = (1 - 0.9 * k / passes) / (1 - 0.9 ** (k + 1)) * np.sqrt(1 - 0.99 ** (k + 1))
        w -= rate * pace * speed[0] / (np.sqrt(size[0]) + 1e-12)
        first -= 0.1 * pace * speed[1] / (np.sqrt(size[1]) + 1e-12)
        gaps = np.clip(gaps - 0.1 * pace * speed[2] / (np.sqrt(size[2]) + 1e-12), -5, 5)
    return OrdinalModel(grades, w, cut())


def train(docs: DataFrame, ratings: DataFrame, grade: str = "grade", per_grade: int = 1000) -> OrdinalModel:
    """Fit on at most ``per_grade`` texts of each grade (see ``labelled_texts``)."""
    rows = labelled_texts(docs, ratings, grade, per_grade)
    return fit(rows["text"].tolist(), rows[grade].to_numpy())


def rate(docs: DataFrame, model: OrdinalModel, into: str = "rating") -> DataFrame:
    """Add the struct ``into`` (expected_grade, above_lowest) for the whole text of every row.

    NULL and blank texts get the lowest grade with certainty. A model that saw
    only one grade gives that grade to all other texts.
    """
    return add_scores(docs, model, "rate", "expected_grade double, above_lowest double", into)
