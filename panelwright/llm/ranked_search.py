"""The best documents for each query, without scoring every document.

A document is a vector of what each of its terms adds to a score (its impact),
a query one of how much its terms weigh. The vectors are sorted by length and
searched in buckets from the longest on. The score of a pair is at most the
product of the two lengths, so a query skips all buckets whose longest vector
cannot reach its tenth best score so far. Within a bucket the terms that weigh
most in the query are looked up exactly, and only the rest is bounded by what is
left of both lengths. Whatever may still be among the best is scored exactly, in
integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.batches import slices
from panelwright.session import materialize

BEST = 10
QUERIES_AT_ONCE = 256        # queries searched in one pass
BUCKET = 2048                # vectors in a bucket, fewer if the queries have very many terms
CELLS = 8 << 20              # numbers in the table of a bucket
LOOKED_UP = 8                # terms of a query that are compared exactly before the rest
FIRST_SHARE = 0.01           # of the vectors, the longest: they set how good the others must be
SLACK = 1 + 1e-9             # covers rounding in the bounds; scores are exact
NO_ID = (1 << 63) - 1         # stands in for a missing id, so that ids stay whole numbers

# ASCII letters in lower case, digits and everything beyond ASCII form terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


class Queries(NamedTuple):
    """A block of queries, with what the whole corpus says about their terms."""
    terms: list[np.ndarray]      # numbers of each query's terms, those that weigh most first
    weights: list[np.ndarray]    # what their impacts count for: weight times repeats
    lengths: np.ndarray
    weight: np.ndarray           # of every term
    n_docs: int
    n_terms: int


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: how many terms each text has, and how often it has those of the vocabulary."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            out = []
            for text in frame["text"]:
                found = Counter(terms(text))
                known = [(vocabulary[t], found[t]) for t in found.keys() & vocabulary.keys()]
                out.append((found.total(), [t for t, _ in known], [c for _, c in known]))
            yield pd.DataFrame(out, columns=["n", "terms", "counts"]).assign(doc_id=frame["doc_id"].to_numpy())

    return (docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInPandas(rows, "doc_id bigint, n bigint, terms array<int>, counts array<int>"))


def _queries(texts: list[list[bytes]], vocabulary: dict[bytes, int], vectors: DataFrame) -> Queries:
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    # At most one row per term of the block.
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    ordered, weights = [], []
    for text in texts:
        repeats = Counter(vocabulary[t] for t in text)
        heavy = sorted((t for t in repeats if weight[t]), key=lambda t: -repeats[t] ** 2 * weight[t])
        ordered.append(np.array(heavy, dtype=np.int64))
        weights.append(np.array([repeats[t] for t in heavy], dtype=np.int64) * weight[ordered[-1]])
    lengths = np.array([np.sqrt((w * (w / weight[t])).sum()) for t, w in zip(ordered, weights)])
    return Queries(ordered, weights, lengths, weight, n_docs, n_terms or 1)


def _impacts(frame: pd.DataFrame, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of all vectors in a row, the vector each belongs to, and its impact."""
    # Python's integers, since these products may not fit 64 bits.
    damping = np.array([25 + 75 * n * queries.n_docs // queries.n_terms for n in frame["n"].tolist()], dtype=np.int64)
    row = np.repeat(np.arange(len(frame)), frame["terms"].str.len().to_numpy())
    count = np.concatenate(frame["counts"].to_numpy()).astype(np.int64)
    return np.concatenate(frame["terms"].to_numpy()), row, 10 ** 9 * count // (1000 * count + 8 * damping[row])


def _by_length(vectors: DataFrame, queries: Queries) -> DataFrame:
    """The vectors with their ``length``, the longest first."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                term, row, impact = _impacts(frame, queries)
                square = np.bincount(row, queries.weight[term] * impact.astype(float) ** 2, len(frame))
                yield frame.assign(length=np.sqrt(square))

    measured = vectors.where(F.size("terms") > 0).mapInPandas(
        rows, "doc_id bigint, n bigint, terms array<int>, counts array<int>, length double")
    # The id lets Spark divide vectors of equal length among tasks.
    order = [F.desc("length"), F.col("doc_id")]
    return materialize(measured.repartitionByRange(*order).sortWithinPartitions(*order))


def _best_in_bucket(bucket: pd.DataFrame, queries: Queries,
                    least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query that may find something, the vectors worth a place and their exact scores."""
    length = bucket["length"].to_numpy()
    worth = np.flatnonzero(queries.lengths * length.max() * SLACK >= least)
    if not len(worth):
        return
    term, row, found = _impacts(bucket, queries)
    present = np.unique(term)
    # Terms that no vector of the bucket has share the last row, which stays empty.
    place = np.full(len(queries.weight), len(present))
    place[present] = np.arange(len(present))
    impact = np.zeros((len(present) + 1, len(bucket)), dtype=np.int64)
    impact[place[term], row] = found
    for q in worth:
        own, weights, weight = place[queries.terms[q]], queries.weights[q], queries.weight[queries.terms[q]]
        exact = impact[own[:LOOKED_UP]]
        rest = np.maximum(length ** 2 * SLACK - weight[:LOOKED_UP] @ exact.astype(float) ** 2, 0)
        unseen = (weights[LOOKED_UP:] * (weights[LOOKED_UP:] / weight[LOOKED_UP:])).sum()
        near = np.flatnonzero((weights[:LOOKED_UP] @ exact + np.sqrt(unseen * rest)) * SLACK >= least[q])
        score = weights @ impact[own[:, None], near]
        good = score >= least[q]
        yield q, near[good], score[good]


def _search(vectors: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """``query, doc_id, score``: every task's best documents, where they reach the query's ``least`` score."""
    size = max(16, min(BUCKET, CELLS // len(queries.weight)))

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        needed = least.copy()
        nothing = np.empty(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(needed)
        for frame in frames:
            for start in range(0, len(frame), size):
                bucket = frame.iloc[start:start + size]
                ids = bucket["doc_id"].to_numpy()
                for q, near, score in _best_in_bucket(bucket, queries, needed):
                    ids_now, scores = np.concatenate([best[q][0], ids[near]]), np.concatenate([best[q][1], score])
                    first = np.lexsort((ids_now, -scores))[:BEST]
                    best[q] = ids_now[first], scores[first]
                    if len(first) == BEST:
                        needed[q] = max(needed[q], scores[first[-1]])
        yield pd.DataFrame({"query": np.repeat(np.arange(len(best)), [len(b[0]) for b in best]),
                            "doc_id": np.concatenate([b[0] for b in best]),
                            "score": np.concatenate([b[1] for b in best])})

    return vectors.mapInPandas(rows, "query int, doc_id bigint, score bigint")


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def _search_block(docs: DataFrame, texts: list[list[bytes]]) -> DataFrame:
    """``query, rank, doc_id, score`` for queries given by their terms and numbered from 0."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for text in texts for t in text}))}
    counted = materialize(_vectors(docs, vocabulary))
    queries = _queries(texts, vocabulary, counted)
    vectors = _by_length(counted, queries)
    longest = vectors.approxQuantile("length", [1 - FIRST_SHARE], FIRST_SHARE / 10) or [0.0]
    least = np.ones(len(texts), dtype=np.int64)
    first = materialize(_ranked(_search(vectors.where(F.col("length") >= longest[0]), queries, least)))
    # One row per query of the block.
    for query, score in first.where(F.col("rank") == BEST).select("query", "score").collect():
        least[query] = score
    others = _search(vectors.where(F.col("length") < longest[0]), queries, least)
    return _ranked(first.drop("rank").union(others))


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ten best of ``doc_id, text`` for each of ``item_id, text``.

    Every document is searched. Equal scores are ranked by ``doc_id``, NULL last;
    repeated documents are ranked each for itself. Scores are above 0, so an item
    without terms (NULL, empty or only punctuation) or without any match has no
    rows. Equal items count once, and an ``item_id`` with several texts gets a
    ranking for each. Other columns are ignored. Queries are read in blocks of 256.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    listed = (items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct()
              .orderBy("item_id", "text").toLocalIterator())
    for block in batched(((i, found) for i, text in listed if (found := terms(text))), QUERIES_AT_ONCE):
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], "query int, item_id bigint")
        found = materialize(_search_block(docs, [found for _, found in block]))
        out = out.union(found.join(F.broadcast(names), "query")
                        .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    return out
