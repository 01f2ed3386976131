"""Toxicity as an ordered severity grade.

A cumulative-link model: one weight per text feature, shared by all grades,
and one threshold per step from a grade to the next. Features are words and
word beginnings, so inflected forms of an insult count as one. The severity of
a text is the grade to be expected under the model, from 0 (clean) to 3.

Labels only say whether a text is toxic. The grades to learn from are made of
how many words that mark toxic texts it holds: a third of the toxic texts falls
to each of the grades 1 to 3.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.samples import per_class

DOCS_PER_CLASS = 6_000
MAX_FEATURES = 20_000
MIN_TOXIC_TEXTS = 3
PREFIXES = (4, 5)
GRADES = 3
STEPS = 400
_WORD = re.compile(r"\w+")


def features(text: str | None) -> set[str]:
    """Lower-case words and, marked by ``*``, their beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIXES))


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    thresholds: np.ndarray   # ascending, one per grade above 0


def _selected(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Features more frequent in toxic texts than chance explains, strongest first.

    The log-likelihood ratio of a feature must exceed what the luckiest of all
    candidates would reach by chance, so a rare word that only happened to
    occur in a few toxic texts says nothing. Features are taken from the texts
    again in every pass, as all of them together would need much more memory.
    """
    bad: Counter = Counter()
    for text in (t for t, is_toxic in zip(texts, toxic) if is_toxic):
        bad.update(features(text))
    bad = Counter({f: n for f, n in bad.items() if n >= MIN_TOXIC_TEXTS})
    total = Counter(bad)
    for text in (t for t, is_toxic in zip(texts, toxic) if not is_toxic):
        total.update(features(text) & bad.keys())
    share = toxic.mean() if len(toxic) else 0.0
    candidates = {f: n for f, n in bad.items() if n > share * total[f]}
    bar = 2 * np.log(max(len(candidates), 1)) + 2
    ratio = {}
    for f, n in candidates.items():
        rest = total[f] - n
        ratio[f] = 2 * (n * np.log(n / (total[f] * share))
                        + (rest * np.log(rest / (total[f] * (1 - share))) if rest else 0.0))
    return sorted((f for f, r in ratio.items() if r > bar), key=lambda f: (-ratio[f], f))[:MAX_FEATURES]


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fits weights and thresholds by gradient descent on the mean log loss."""
    unique = dict(zip(texts, labels))
    toxic = np.array(list(unique.values())) == 1
    names = _selected(list(unique), toxic)
    index = {f: i for i, f in enumerate(names)}
    rows = [sorted(index[f] for f in features(t) & index.keys()) for t in unique]
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.fromiter((i for r in rows for i in r), dtype=np.int64, count=len(doc))

    marks = np.array([len(r) for r in rows])
    cuts = np.quantile(marks[toxic], np.arange(1, GRADES) / GRADES) if toxic.any() else []
    grade = np.where(toxic, 1 + np.searchsorted(cuts, marks, side="left"), 0)

    weights, steps = np.zeros(len(names)), np.log(np.full(GRADES, 1.0))
    first = 1.0
    moment = [np.zeros(len(names) + 1 + GRADES) for _ in range(2)]
    above = grade[:, None] > np.arange(GRADES)
    balance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    for step in range(1, STEPS + 1):
        # Thresholds stay ordered because their distances are exponentials.
        gaps = np.exp(steps[1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        value = np.bincount(doc, weights[column], minlength=len(rows)) if len(doc) else np.zeros(len(rows))
        over = 1 / (1 + np.exp(np.clip(thresholds - value[:, None], -50, 50)))
        slope = (over - above) * balance[:, None]
        by_threshold = -slope.sum(axis=0)
        gradient = np.concatenate([
            np.bincount(column, slope.sum(axis=1)[doc], minlength=len(names)) + 1e-4 * weights,
            [by_threshold.sum()], [0.0], np.cumsum(by_threshold[:0:-1])[::-1] * gaps])
        moment[0] += 0.1 * (gradient - moment[0])
        moment[1] += 0.01 * (gradient ** 2 - moment[1])
        move = 0.05 * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:len(names)]
        first -= move[len(names)]
        steps -= move[len(names) + 1:]
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3},
                         first + np.concatenate([[0], np.cumsum(np.exp(steps[1:]))]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> ToxicityModel:
    """Fits the model to about ``docs_per_class`` texts of either label.

    ``labels`` has ``doc_id, toxic``; rows that lack either are left out. With
    no labelled text at all the model finds nothing toxic.
    """
    sample = per_class(labels.select("doc_id", "toxic").where("doc_id is not null"), "toxic",
                       docs_per_class, "doc_id").dropDuplicates(["doc_id"])
    # The sample is bounded by the parameter, so it can go to every task.
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
            .join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").toPandas())
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def predict(model: ToxicityModel, texts: pd.Series) -> pd.DataFrame:
    """``severity, toxic`` for every text."""
    weights = model.weights
    value = np.array([sum(weights[f] for f in features(t) & weights.keys()) for t in texts], dtype=float)
    over = 1 / (1 + np.exp(np.clip(model.thresholds - value[:, None], -50, 50)))
    return pd.DataFrame({"severity": over.sum(axis=1), "toxic": over[:, 0] >= 0.5})


def toxicity_of(model: ToxicityModel, text: Column | str) -> Column:
    """A struct ``severity, toxic`` for a text column; ``toxic`` means more likely graded than not.

    Whole texts are read; a NULL or empty text is clean.
    """
    @F.pandas_udf("severity double, toxic boolean")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield predict(model, texts)

    return apply(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))
