"""Text quality by gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics, level by level, and kept as flat
arrays, so that whole batches walk down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents used to fit, at most; their statistics are gathered in one place.
FIT_ROWS = 20_000
BINS, DEPTH, TREES, RATE, RIDGE = 64, 4, 80, 0.15, 5.0
MARKS = b".,!?:;|%&*#$@/<>()[]{}=_-\"'"


def statistics(text: str | None) -> list[float]:
    """Lengths, and shares of kinds of bytes, marks and repetitions; null counts as empty."""
    text = text or ""
    raw = np.frombuffer(text.encode(), np.uint8)
    seen = np.bincount(raw, minlength=256)
    size, words, lines = max(1, len(raw)), text.split(), text.split("\n")
    n, counts = max(1, len(words)), Counter(words)
    kinds = (seen[65:91], seen[97:123], seen[48:58], seen[128:], seen[:33])
    return [
        np.log1p(len(raw)), np.log1p(len(words)), len(raw) / n, len(text) / size,
        *(k.sum() / size for k in kinds), *(seen[m] / n for m in MARKS),
        len(counts) / n, max(counts.values(), default=0) / n, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines), n / len(lines), max(map(len, counts), default=0),
    ]


@dataclass
class Trees:
    """Complete binary trees in arrays: node ``i`` leads to ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # tree, inner node
    limit: np.ndarray
    value: np.ndarray  # tree, leaf
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit trees to statistics and labels 0 or 1.  Without both labels, all scores equal the only one, or 1."""
    rate = y.mean() if len(y) else 1.0
    start = float(np.log((rate + 1e-6) / (1 - rate + 1e-6)))
    inner = 2**DEPTH - 1
    trees = TREES if 0 < rate < 1 else 0
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not trees:
        return Trees(feature, limit, value, start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, n = 2**depth - 1, 2**depth
            best, where = np.full(n, 1e-3), np.zeros((n, 2), np.int64)
            for f, b in enumerate(binned):
                cell = (node - first) * BINS + b
                g, h = (np.bincount(cell, w, n * BINS).reshape(n, BINS).cumsum(axis=1) for w in (slope, bend))
                gain = g**2 / (h + RIDGE) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + RIDGE) - g[:, -1:] ** 2 / (h[:, -1:] + RIDGE)
                gain[:, len(edges[f]) :] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(n), at] > best
                best[better], where[better] = gain[np.arange(n), at][better], np.stack([np.full(n, f), at], 1)[better]
            for k in np.flatnonzero(best > 1e-3):
                f, b = where[k]
                feature[t, first + k], limit[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > limit[t, node])
        leaf = node - inner
        value[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + RIDGE)
        total += value[t, leaf]
    return Trees(feature, limit, value, start)


def fit(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees from the texts of labelled documents.

    ``labels`` holds ``doc_id`` and ``label``, 0 or 1; null labels are left out.  At most
    ``FIT_ROWS`` labelled ids are used, chosen by a hash of the id.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("double"))
    # the smallest hashes; a bound that twice as many keep leaves few rows for one task to sort
    bound = 2**64 * min(1.0, 2 * FIT_ROWS / max(1, known.count())) - 2**63
    chosen = known.where(F.xxhash64("doc_id") <= bound).orderBy(F.xxhash64("doc_id"), "label").limit(FIT_ROWS)
    numbers = F.pandas_udf(lambda texts: pd.Series([statistics(t) for t in texts]), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id")).limit(2 * FIT_ROWS)
    table = rows.select("label", numbers("text").alias("x")).toArrow()
    x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), len(statistics("")))
    return grow(x, table.column("label").to_numpy())


def score(text: Column | str, trees: Trees) -> Column:
    """Quality of a text column from 0 to 1; null counts as empty."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return F.pandas_udf(run, "double")(text)
