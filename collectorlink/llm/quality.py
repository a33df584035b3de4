"""Document quality by a small convolutional network over bytes, in numpy.

The bytes of a whole text are cut into overlapping chunks.  Learned filters
slide over every byte position; each filter keeps its strongest response in a
chunk (max-pooling), a linear layer turns the responses into the chunk's
evidence, and the mean evidence of all chunks gives the document's one
probability.  Filters see only bytes, so any language and script is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectorlink.llm.common import labelled_sample

WIDTH = 6  # bytes a filter sees
FILTERS = 16
STEP = 256  # chunks start every STEP bytes and are twice as long, so each byte lies in two
PIECE = 1 << 18  # bytes convolved at once; bounds memory whatever a text's length


@dataclass(frozen=True)
class Network:
    """``filters[i, b, f]``: response of filter ``f`` to byte ``b`` at place ``i``."""

    filters: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    bias: float


def _responses(filters: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Response of every filter at every position with ``WIDTH`` bytes, last axis filters."""
    n = data.shape[-1] - WIDTH + 1
    out = filters[0][data[..., :n]]
    for i in range(1, WIDTH):
        out += filters[i][data[..., i : i + n]]
    return out


def _pooled(net: Network, text: str | None) -> np.ndarray:
    """Strongest response of each filter in each chunk of the text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    data = np.concatenate([data, np.zeros(max(WIDTH - 1, WIDTH - len(data)), np.uint8)])
    steps = []
    for start in range(0, len(data) - WIDTH + 1, PIECE):
        found = _responses(net.filters, data[start : start + PIECE + WIDTH - 1])
        steps.append(np.maximum.reduceat(found, np.arange(0, len(found), STEP), axis=0))
    tops = np.concatenate(steps)
    return np.maximum(tops[:-1], tops[1:]) if len(tops) > 1 else tops


def score_text(net: Network, text: str | None) -> float:
    """Probability, 0 to 1, that a whole text is good; null counts as empty."""
    evidence = np.maximum(_pooled(net, text) + net.offset, 0) @ net.weights + net.bias
    return float(1 / (1 + np.exp(-np.clip(evidence.mean(), -30, 30))))


def fit(texts: list[str | None], good: np.ndarray, epochs: int = 10, chunks_per_text: int = 4, seed: int = 3) -> Network:
    """Learn the filters by gradient descent (Adam) on chunks drawn from each text."""
    rng = np.random.default_rng(seed)
    size = 2 * STEP + WIDTH - 1
    chunks, labels = [], []
    for text, label in zip(texts, good):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
        starts = np.arange(0, max(len(data) - STEP, 1), STEP)
        for start in rng.choice(starts, min(chunks_per_text, len(starts)), replace=False):
            part = data[start : start + size]
            chunks.append(np.pad(part, (0, size - len(part))))
            labels.append(label)
    x, y = np.array(chunks, dtype=np.uint8), np.array(labels, dtype=np.float32)
    balance = np.where(y > 0, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6)).astype(np.float32)
    params = [
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            rows = order[at : at + 64]
            filters, offset, weights, bias = params
            found = _responses(filters, x[rows])
            where = found.argmax(axis=1)
            top = np.take_along_axis(found, where[:, None, :], axis=1)[:, 0] + offset
            active = np.maximum(top, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ weights + bias, -30, 30)))
            error = (p - y[rows]) * balance[rows] / len(rows)
            back = error[:, None] * weights * (top > 0)
            slope = np.zeros_like(filters)
            for i in range(WIDTH):
                np.add.at(slope[i], (x[rows[:, None], where + i], np.arange(FILTERS)), back)
            slopes = [slope, back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
            step += 1
            for k, g in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                params[k] = params[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return Network(params[0], params[1], params[2], float(params[3][0]))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text, quality)`` of the documents with a quality label."""
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1))
    return docs.select("doc_id", "text").join(known, "doc_id")


def learn_quality(
    labelled: DataFrame, text: str = "text", label: str = "quality", identity: str = "doc_id", per_class: int = 1200
) -> Network | None:
    """A network fitted on about ``per_class`` texts of each class (0 and 1).

    ``None`` when there are no rows of both classes to learn from.
    """
    known = labelled.filter(F.col(label).isin(0, 1))
    rows = labelled_sample(known, label, per_class, identity).select(text, label, identity).toPandas()
    rows = rows.sort_values([identity, label], kind="stable")
    if rows[label].nunique() < 2:
        return None
    return fit(list(rows[text]), rows[label].to_numpy(dtype=np.float32))


def quality_score(text: Column, net: Network | None) -> Column:
    """Probability that each whole text is good; 0.5 for all when nothing was learned."""
    if net is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score_text(net, t) for t in texts], dtype=float)

    return scored(text)
