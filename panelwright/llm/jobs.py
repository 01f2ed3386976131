"""One function per corpus job: ``job(spark, folder) -> DataFrame``.

Each reads whole tables (``<table>.parquet`` in the folder), applies an
operator with its production settings and returns the full result. Jobs whose
operator needs totals, a fitted model or stored stages run Spark work when
they are called, not only when their result is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm import (fingerprints, language, line_dedup, mixing, near_copies, packing, page_text,
                             quality_model, quality_rules, ranked_search, sharding, toxicity)

GOOD_FROM = 0.3


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, fixed by its id, so that held-out sets never move."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def rule_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts of words, symbols and repeats, and whether the rules keep it."""
    return quality_rules.quality_rules(_read(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, fingerprint`` of every document, to find similar ones by comparing digests."""
    return _read(spark, root, "documents").select("doc_id", fingerprints.fingerprint_of("text").alias("fingerprint"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good; one fold of five is never learned from."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    model = quality_model.fit_quality(docs, labels.where(_fold("doc_id", 5) != 0))
    return (docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"),
                        quality_model.quality_of(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_pages(_read(spark, root, "pages"))


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity grade of every document, and whether it counts as toxic."""
    docs = _read(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _read(spark, root, "labels"))
    return docs.select("doc_id", toxicity.toxicity_of(model, "text").alias("p")).select("doc_id", "p.*")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one fold of three is never learned from."""
    docs = _read(spark, root, "documents")
    model = language.fit_languages(docs.where(_fold("doc_id", 3) != 1))
    return (docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"),
                        language.language_of(model, "text").alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(packing.cut_documents(_read(spark, root, "documents")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, for shards of equal bytes."""
    return sharding.document_shards(_read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents as often as their source's share in the mix asks for, shuffled."""
    return mixing.mix_sources(_read(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copies(_read(spark, root, "documents"))


def lines_kept(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses to earlier ones, and a digest of what it keeps."""
    docs = _read(spark, root, "documents")
    found = line_dedup.without_repeated_lines(docs, line_dedup.add_documents(docs))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to look for leaked test questions."""
    return ranked_search.best_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
