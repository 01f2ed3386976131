"""Operators over whole tables, against plain versions on small made-up tables."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from panelwright.llm import mixing, near_copies, sharding
from panelwright.llm.components import components
from test_text_operators import WORD, invented


def plain_groups(rows):
    """The smallest id reachable from every row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    name = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and name[a] != name[b]:
                    name[a] = name[b] = min(name[a], name[b])
                    changed = True
    return [(i, len(s), n) for (i, _), s, n in zip(rows, sets, name)]


def test_near_copies_match_all_pairs(spark):
    draw, rows = random.Random(5), [(1, None), (2, ""), (3, "A b"), (4, "a  B"), (5, "a b c d e"), (6, "a b c d e f")]
    for group in range(25):
        words = invented(group, draw.choice([8, 40, 300, 1500])).split()
        for _ in range(draw.choice([1, 3, 12])):
            rows.append((100 + len(rows), " ".join(words)))
            for _ in range(max(1, len(words) // 40)):
                words[draw.randrange(len(words))] = invented(len(rows), 1)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, component_id int")
    got = sorted(tuple(r) for r in near_copies.near_copies(docs).collect())
    assert got == sorted(plain_groups(rows))
    assert sorted(tuple(r) for r in near_copies.near_copies(docs, enough_keys=None).collect()) == got
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(200, 260)] + [(7, 7)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in [100, *range(200, 260)]}


def test_shards_are_equal_in_bytes_and_gapless(spark):
    rows = [(i, "hot text" if i % 3 else invented(i, 1 + i % 40)) for i in range(3000)] + [(5, None), (5, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, shard string")
    got = sharding.document_shards(docs, n_shards=7).collect()
    assert len(got) == len(rows)
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)
    for s in range(7):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    assert sharding.document_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_every_record(spark, tmp_path):
    records = spark.range(500).select("id", F.xxhash64("id").alias("k"), F.lit(3).cast("bigint").alias("size"))
    assigned = sharding.assign_shards(records, "k", "size", 4)
    sharding.write_shards(assigned, str(tmp_path / "shards"))
    assert sorted(spark.read.parquet(str(tmp_path / "shards")).select("id", "slot").collect()) == sorted(
        assigned.select("id", "slot").collect())


def test_mix_reaches_the_wanted_weights(spark):
    rows = [(i, f"t{i}", None if i % 10 == 0 else "ab"[i % 3 == 0], i) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copy bigint")
    got = {r["source"]: r["count"] for r in mixing.mix_sources(docs, {"a": 1, "b": 3}).groupBy("source").count().collect()}
    assert set(got) == {"a", "b"} and 2.8 < got["b"] / got["a"] < 3.2 and 19000 < sum(got.values()) < 21000
    one, two = (mixing.mix_sources(d).select("doc_id", "copy") for d in (docs, docs.repartition(7)))
    assert sorted(one.collect()) == sorted(two.collect())
    assert None in {r["source"] for r in mixing.mix_sources(docs).select("source").distinct().collect()}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    # "vilex" stands for an insult in this made-up language.
    rows = [(i, invented(i, 80) + (" vilex" if i % 5 == 0 else ""), "aa", "s", 0) for i in range(300)]
    rows += [(1000, rows[1][1], "aa", "s", 0), (1001, "??? 123", None, None, 0), (1002, None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
     .write.parquet(str(tmp_path / "labels.parquet")))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(300) if i % 5}
    assert corpus_pipeline.run(spark, str(tmp_path)).where("length > 2048").count() == 0


def test_pipeline_of_nothing_is_nothing(spark, tmp_path):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
