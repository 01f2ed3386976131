"""Quality classifier: a small convolutional network over the bytes of a text.

Learned filters slide over all bytes. Their responses are averaged within
overlapping chunks that cover the whole text; a second layer of filters rates
every chunk, the highest rating of each filter counts (max pooling), and these
are combined into one probability. A long text is thus judged by its most
telling passages, wherever they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.samples import per_class

DOCS_PER_CLASS = 2_000
WIDTH = 6            # bytes under a filter
FILTERS = 16
RATERS = 24
STEP = 128           # a chunk is two steps long and overlaps the next by one
STEPS = 900
BATCH = 16
RATE = 0.01
BLOCK = 1 << 18      # bytes that are convolved at once


class QualityModel(NamedTuple):
    filters: np.ndarray      # WIDTH x 256 x FILTERS
    filter_bias: np.ndarray
    raters: np.ndarray       # FILTERS x RATERS
    rater_bias: np.ndarray
    final: np.ndarray        # RATERS weights and a constant


def _bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes, padded so that every text fills the filters at least once."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    return np.concatenate([data, np.zeros(WIDTH - 1 + (not len(data)), dtype=np.uint8)])


def _responses(model: QualityModel, data: np.ndarray) -> np.ndarray:
    """Filter responses, not below 0, at every byte."""
    n = len(data) - WIDTH + 1
    out = model.filters[0][data[:n]] + model.filter_bias
    for k in range(1, WIDTH):
        out += model.filters[k][data[k:k + n]]
    return np.maximum(out, 0, out=out)


def _chunks(model: QualityModel, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean response in every chunk, and the chunks' lengths."""
    n = len(data) - WIDTH + 1
    sums = np.concatenate([
        np.add.reduceat(_responses(model, data[at:at + BLOCK + WIDTH - 1]),
                        np.arange(0, min(BLOCK, n - at), STEP), axis=0)
        for at in range(0, n, BLOCK)])
    size = np.minimum(n - np.arange(0, n, STEP), STEP)
    if len(sums) > 1:
        sums, size = sums[:-1] + sums[1:], size[:-1] + size[1:]
    return sums / size[:, None].astype(np.float32), size


def _probability(model: QualityModel, pooled: np.ndarray) -> np.ndarray:
    value = pooled @ model.final[:-1] + model.final[-1]
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def predict(model: QualityModel, text: str | None) -> float:
    """Probability that a text is of good quality."""
    means, _ = _chunks(model, _bytes(text))
    return float(_probability(model, np.maximum(means @ model.raters + model.rater_bias, 0).max(axis=0)))


def _gradient(model: QualityModel, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss; only chunks that won a rater's maximum take part."""
    grads = [np.zeros_like(part) for part in model]
    windows, weights = [], []
    for data, label in zip(texts, labels):
        means, size = _chunks(model, data)
        rated = means @ model.raters + model.rater_bias
        winner = rated.argmax(axis=0)
        pooled = np.maximum(rated[winner, np.arange(RATERS)], 0)
        error = (_probability(model, pooled) - label) / len(texts)
        grads[4] += error * np.append(pooled, 1).astype(np.float32)
        back = error * model.final[:-1] * (pooled > 0)
        grads[3] += back
        grads[2] += means[winner].T * back
        for chunk in np.unique(winner):
            to_means = model.raters[:, winner == chunk] @ back[winner == chunk] / size[chunk]
            window = data[chunk * STEP:chunk * STEP + size[chunk] + WIDTH - 1]
            weights.append((_responses(model, window) > 0) * to_means)
            windows.append(np.lib.stride_tricks.sliding_window_view(window, WIDTH))
    window = np.ascontiguousarray(np.concatenate(windows).T, dtype=np.int64)
    weight = np.ascontiguousarray(np.concatenate(weights).T, dtype=np.float64)
    grads[1] += weight.sum(axis=1)
    for k in range(WIDTH):
        for f in range(FILTERS):
            grads[0][k, :, f] = np.bincount(window[k], weight[f], minlength=256)
    return grads


def fit(texts: list[str], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fits all layers together with Adam; the result depends only on the arguments."""
    random = np.random.default_rng(seed)
    draw = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
    model = QualityModel(draw(0.3, WIDTH, 256, FILTERS), np.zeros(FILTERS, np.float32),
                         draw(0.3, FILTERS, RATERS), np.full(RATERS, 0.1, np.float32), draw(0.2, RATERS + 1))
    data = [_bytes(t) for t in texts]
    mean, square = ([np.zeros_like(p) for p in model] for _ in range(2))
    for step in range(1, STEPS + 1 if data else 1):
        batch = random.integers(0, len(data), BATCH)
        rate = RATE * (1 - step / (STEPS + 1))
        for part, g, m, s in zip(model, _gradient(model, [data[i] for i in batch], labels[batch]), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            part -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> QualityModel:
    """Fits the network to about ``docs_per_class`` whole texts of either label.

    ``labels`` has ``doc_id, quality``; rows that lack either are left out.
    Without any labelled text the model stays at its random start.
    """
    sample = per_class(labels.select("doc_id", "quality").where("doc_id is not null"), "quality",
                       docs_per_class, "doc_id").dropDuplicates(["doc_id"])
    # The sample is bounded by the parameter, so it can go to every task.
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").toPandas())
    return fit(rows["text"].tolist(), rows["quality"].to_numpy(dtype=np.float32))


def quality_of(model: QualityModel, text: Column | str) -> Column:
    """The probability, from 0 to 1, that a text is good. NULL counts as empty."""
    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([predict(model, t) for t in texts], dtype=float)

    return apply(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))
