"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over runs of up to four
letters. The models are kept as sorted arrays of n-gram hashes with one column
of log probabilities per language, eight languages to a table, so one binary
search scores a character in eight languages and the tables grow no faster than
the number of languages. A text belongs to the language with the lowest cross-entropy
per character. How far that may lie above the usual value of the language is
calibrated on documents the model was not fitted to; texts beyond it, and
texts without letters, are rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.batches import slices
from panelwright.llm.samples import per_class

ORDER = 4                    # four 16-bit characters fill a 64-bit hash
DOCS_PER_LANGUAGE = 600
UNKNOWN = "und"
ALPHABET = 4096              # characters a language might use, seen or not
CALIBRATED = 0.95            # share of the calibration texts that count; the worst may be mislabelled or junk
TOGETHER = 8                 # languages in one table
CHARS_AT_ONCE = 1 << 18      # characters scored at a time
SLACK = 2.0                  # how far past the worst of these a text may lie
LEAST_REACH = 8.0            # and at least, where few texts were there to calibrate on
_SHIFT = np.uint64(16)


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def characters(text: str | None) -> np.ndarray:
    """Lower-case letters as numbers, with a 0 for every run of other characters and at both ends."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    # Letters beyond the first 65,536 code points share the numbers of others, never 0.
    kept = np.where(_letters()[codes], np.maximum((codes ^ (codes >> 16) * 0x9E37) & 0xFFFF, 1), 0).astype(np.uint64)
    kept = np.concatenate([np.zeros(1, dtype=np.uint64), kept, np.zeros(1, dtype=np.uint64)])
    once = np.concatenate([[True], (kept[1:] != 0) | (kept[:-1] != 0)])
    return kept[once] if once.sum() > 1 else kept[:2]


def ngrams(chars: np.ndarray) -> np.ndarray:
    """For every character after the first, the hash of the last ``ORDER`` ones."""
    total = chars[1:].copy()
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(max(0, back - 1), dtype=np.uint64), chars])[:len(total)]
        total |= earlier << np.uint64(16 * back)
    return total


def _last(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * order) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a sorted array, and whether the keys are there."""
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Level(NamedTuple):
    """All n-grams of one length: their log probability in each language, and
    for their contexts the log weight of the next shorter n-gram."""
    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def _levels(codes: np.ndarray) -> list[Level]:
    """The Kneser-Ney model of one language, shortest n-grams first."""
    counted = {ORDER: np.unique(codes, return_counts=True)}
    for order in range(ORDER - 1, 0, -1):
        # Shorter n-grams count by how many different characters precede them.
        counted[order] = np.unique(_last(counted[order + 1][0], order), return_counts=True)
    levels: list[Level] = []
    for order in range(1, ORDER + 1):
        grams, count = counted[order]
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, start = np.unique(grams >> _SHIFT, return_index=True)
        total = np.add.reduceat(count, start)
        weight = discount * np.diff([*start, len(grams)]) / total
        row = np.repeat(np.arange(len(contexts)), np.diff([*start, len(grams)]))
        lower = 1 / ALPHABET if order == 1 else np.exp(
            levels[-1].logs[_find(levels[-1].grams, _last(grams, order - 1))[0], 0])
        chance = np.maximum(count - discount, 0) / total[row] + weight[row] * lower
        levels.append(Level(grams, np.log(chance).astype(np.float32)[:, None],
                            contexts, np.log(weight).astype(np.float32)[:, None]))
    return levels


def _score(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Log probability of every character in every language."""
    out = np.zeros((len(codes), levels[0].logs.shape[1]), dtype=np.float32)
    rest = np.arange(len(codes))
    for order in range(len(levels), 0, -1):
        level = levels[order - 1]
        keys = _last(codes[rest], order)
        at, known = _find(level.grams, keys)
        out[rest[known]] += level.logs[at[known]]
        rest, keys = rest[~known], keys[~known]
        at, known = _find(level.contexts, keys >> _SHIFT)
        out[rest[known]] += level.backoffs[at[known]]
    out[rest] -= np.log(ALPHABET)
    return out


def _joined(models: list[list[Level]]) -> list[Level]:
    """One table for all languages; an n-gram new to a language gets its backed-off value."""
    joined = []
    for order in range(1, ORDER + 1):
        grams = functools.reduce(np.union1d, [m[order - 1].grams for m in models])
        contexts = functools.reduce(np.union1d, [m[order - 1].contexts for m in models])
        backoffs = np.zeros((len(contexts), len(models)), dtype=np.float32)
        for i, m in enumerate(models):
            at, known = _find(m[order - 1].contexts, contexts)
            backoffs[known, i] = m[order - 1].backoffs[at[known], 0]
        logs = np.concatenate([_score(m[:order], grams) for m in models], axis=1)
        joined.append(Level(grams, logs, contexts, backoffs))
    return joined


class LanguageModel(NamedTuple):
    languages: list[str]
    tables: list[list[Level]]
    usual: np.ndarray        # cross-entropy of each language's own texts
    reach: np.ndarray        # how far above it a text may lie, for one character


def _length_factor(n: np.ndarray | float):
    """Cross-entropies of longer texts vary less, down to a floor."""
    return np.sqrt(np.minimum(n, 400))


def _fit_one(frame: pd.DataFrame) -> pd.DataFrame:
    """Fits one language to four fifths of its sample and calibrates on the rest."""
    texts = [c for c in map(characters, frame.sort_values(["doc_id", "text"])["text"]) if len(c) > 2]
    held = texts[::5] if len(texts) >= 10 else texts
    fitted = [t for i, t in enumerate(texts) if i % 5] if len(texts) >= 10 else texts
    if not texts:
        return pd.DataFrame({"lang": [], "part": [], "data": []})
    levels = _levels(np.concatenate([ngrams(t) for t in fitted]))
    entropy = np.array([-_score(levels, ngrams(t)).mean() for t in held])
    usual = float(np.median(entropy))
    reach = float(np.quantile((entropy - usual) * _length_factor(np.array([len(t) for t in held])),
                              CALIBRATED, method="lower"))
    parts = [a for level in levels for a in level] + [np.array([usual, reach])]
    return pd.DataFrame({"lang": frame["lang"].iloc[0], "part": range(len(parts)),
                         "data": [a.tobytes() for a in parts]})


def fit_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fits a model per language to a sample of ``doc_id, text, lang`` rows.

    About ``docs_per_language`` whole texts of each language are read, each
    language in a task of its own. Rows without a language or text are left
    out. Without any text that has letters the model knows no language, and
    every text is ``und``.
    """
    sample = per_class(labelled.select("doc_id", "text", "lang").where("text is not null"),
                       "lang", docs_per_language, "doc_id", "text")
    rows = sample.groupBy("lang").applyInPandas(_fit_one, "lang string, part int, data binary").collect()
    found: dict[str, dict[int, bytes]] = {}
    for row in rows:
        found.setdefault(row["lang"], {})[row["part"]] = row["data"]
    if not found:
        return LanguageModel([], [], np.empty(0), np.empty(0))
    kinds = [np.uint64, np.float32] * 2 * ORDER + [np.float64]
    models, ranges = [], []
    for lang in sorted(found):
        parts = [np.frombuffer(found[lang][i], dtype=kind) for i, kind in enumerate(kinds)]
        models.append([Level(a, b[:, None], c, d[:, None])
                       for a, b, c, d in zip(*[iter(parts[:-1])] * 4)])
        ranges.append(parts[-1])
    usual, reach = np.array(ranges).T
    tables = [_joined(models[i:i + TOGETHER]) for i in range(0, len(models), TOGETHER)]
    return LanguageModel(sorted(found), tables, usual, SLACK * np.maximum(reach, LEAST_REACH))


def predict(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    """``lang, score, rejected`` for every text."""
    if not model.languages:
        return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(texts)))
    chars = [characters(t) for t in texts]
    size = np.array([len(c) - 1 for c in chars])
    lettered = size > 1
    start = np.concatenate([[0], np.cumsum(size)[:-1]])
    codes = np.concatenate([ngrams(c) for c in chars])
    sums = np.concatenate([np.add.reduceat(_score(table, codes), start, axis=0, dtype=np.float64)
                           for table in model.tables], axis=1)
    entropy = -sums / size[:, None]
    best = entropy.argmin(axis=1)
    least = entropy[np.arange(len(best)), best]
    odds = np.exp(-(entropy - least[:, None]) * np.minimum(size, 50)[:, None])
    far = (least - model.usual[best]) * _length_factor(size) > model.reach[best]
    return pd.DataFrame({"lang": np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN),
                         "score": np.where(lettered, 1 / odds.sum(axis=1), 0.0),
                         "rejected": far | ~lettered})


def language_of(model: LanguageModel, text: Column | str) -> Column:
    """A struct ``lang, score, rejected`` for a text column.

    Whole texts are read. A text that is NULL or has no letter is ``und`` with
    score 0, and rejected. The score is the chance of the language among those
    of the model, judged by at most 50 characters' worth of evidence.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [predict(model, part["text"])
                     for part in slices([texts.to_frame("text")], chars=CHARS_AT_ONCE)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
                {"lang": pd.Series(dtype=object), "score": pd.Series(dtype=float), "rejected": pd.Series(dtype=bool)})

    return apply(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))
