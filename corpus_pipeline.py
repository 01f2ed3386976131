"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last one returns sequences. ``run``
stores every stage as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.language import fit_languages, language_of
from panelwright.llm.mixing import mix_sources
from panelwright.llm.near_copies import near_copies
from panelwright.llm.packing import cut_documents, pack
from panelwright.llm.toxicity import fit_toxicity, toxicity_of
from panelwright.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or in none of the languages the corpus is labelled with."""
    model = fit_languages(docs)
    return docs.where(~language_of(model, "text")["rejected"])


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, as the table ``labels`` marks them."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(~toxicity_of(model, "text")["toxic"])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near copies, the one with the smallest id.

    Documents without an id cannot be told apart and stay. Rows that share an
    id stay or go together; of equal ones with the same text one stays.
    """
    groups = materialize(near_copies(docs))
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("n"))
    ids = materialize(ids.where("not first or n > 1"))
    kept = docs.join(ids.where("not first").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if ids.where("n > 1").isEmpty():
        return kept
    return (kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
            .union(kept.where("doc_id is null")))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents until small sources weigh more, and shuffles them."""
    return mix_sources(docs).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2,048."""
    return pack(cut_documents(docs))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near copies", one_of_each),
    ("source mix", weighted_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
