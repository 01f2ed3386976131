"""Training mix of sources: every document is repeated a random number of times.

A source that should weigh more than it does is repeated more often. The
number of copies follows a Poisson distribution whose mean is the source's
repetition rate, and is read off the inverted distribution at a point hashed
from the document, so it does not depend on partitions, order or retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.session import materialize

TEMPER = 0.7
MAX_RATE = 500.0


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     temper: float = TEMPER, epochs: float = 1.0) -> DataFrame:
    """``source, n_docs, rate``: the mean number of copies for each source.

    The mix has ``epochs`` times as many documents as the input. ``weights``
    gives the wanted share of each source, in any unit; a source that it does
    not name gets none. Without it, shares are document counts to the power
    ``temper``, which lifts small sources. Documents without a source are a
    source of their own.
    """
    counted = docs.groupBy("source").agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow(F.col("n_docs"), F.lit(temper))
    elif weights:
        table = F.create_map(*[F.lit(x) for k, v in weights.items() for x in (k, float(v))])
        weight = F.coalesce(F.get(F.array(table), F.lit(0))[F.coalesce("source", F.lit(""))], F.lit(0.0))
    else:
        raise ValueError("weights name no source")
    counted = materialize(counted.withColumn("weight", weight))
    total = counted.agg(F.sum("n_docs").alias("n"), F.sum("weight").alias("w")).first()
    if total["n"] and not total["w"]:
        raise ValueError("no source of the documents has a weight")
    rate = F.lit(epochs * (total["n"] or 0) / (total["w"] or 1.0)) * F.col("weight") / F.col("n_docs")
    return counted.select("source", "n_docs", rate.alias("rate"))


def cumulative(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... until it is 1 for all purposes."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), last), start,
        lambda acc, k: F.struct(
            (acc["p"] * rate / k).alias("p"),
            F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * rate / k)).alias("sums")),
        lambda acc: acc["sums"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temper: float = TEMPER,
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents' columns plus ``copy`` (from 1), in random order.

    Reads ``doc_id``, ``text`` and ``source``; see ``repetition_rates`` for the
    shares. Equal rows get equal numbers of copies, an empty table gives an
    empty table, and a column already called ``copy`` is replaced. Fails when
    a source would have to be repeated more than 500 times on average.
    """
    columns = [c for c in docs.columns if c != "copy"]
    rates = repetition_rates(docs, weights, temper, epochs)
    table = materialize(rates.select(
        F.col("source").alias("_source"),
        F.when(F.col("rate") <= MAX_RATE, cumulative(F.col("rate")))
        .otherwise(F.raise_error(F.lit("a source would be repeated too often"))).alias("_sums")))
    point = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / float(1 << 53)
    copies = F.size(F.filter("_sums", lambda s: s <= F.col("_point")))
    return (docs.select(*columns).withColumn("_point", point)
            .join(table, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies).where("_copies > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
            .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "copy", "text")))
