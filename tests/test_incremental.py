"""Streaming roll-ups and the merged tidy table against full batch rebuilds.

All activity and disaster rows here are made up for the tests.
"""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from panelwright.plans import aid, shocks
from panelwright.plans.upsert import TidyAidTable
from panelwright.sources.tables import SCHEMAS
from panelwright.streaming import aid_rollup, disaster_counts
from test_cases import aid_rows, codes

T0 = datetime.datetime(2020, 1, 1)


def days(n):
    return T0 + datetime.timedelta(days=n)


def _activity_batches(spark):
    first = aid_rows(spark, [
        dict(activity_id=1, reported_at=days(0), usd_commitment_defl=1.0),
        dict(activity_id=2, reported_at=days(0), recipient_name="Bland", de_recipientcode="BBB",
             usd_commitment_defl=2.0),
        dict(activity_id=3, reported_at=days(0), year=None, usd_commitment_defl=None),
        dict(activity_id=4, reported_at=days(0), usd_commitment_defl=4.0),
    ])
    second = aid_rows(spark, [
        # a revision that changes the amount and the year
        dict(activity_id=1, reported_at=days(5), year=2015, usd_commitment_defl=1.5),
        # a revision that makes the activity ineligible
        dict(activity_id=4, reported_at=days(5), bi_multi=2),
        # an older version arriving late: ignored
        dict(activity_id=2, reported_at=days(-30), usd_commitment_defl=99.0),
        # an exact repeat of a stored version: ignored
        dict(activity_id=3, reported_at=days(0), year=None, usd_commitment_defl=None),
        # a new activity reported years after its commitment year
        dict(activity_id=5, reported_at=days(900), year=1990, usd_commitment_defl=0.5),
    ])
    return first, second


def _batch_rollup(raw, cc):
    return (aid.tidy(raw, cc).groupBy("recipient_gwcode", "year")
            .agg(F.coalesce(F.sum("commitment"), F.lit(0.0)).alias("total_oda"),
                 F.count("*").alias("n_activities")))


def test_aid_stream_equals_batch(spark):
    cc = codes(spark, [dict(gwcode=1, name_pattern="^aland"),
                       dict(gwcode=2, iso3="BBB", name_pattern="^bland")])
    root = tempfile.mkdtemp(prefix="aid-stream-")
    inp, landed, ckpt = (os.path.join(root, x) for x in ("in", "landed", "ckpt"))
    first, second = _activity_batches(spark)
    first.write.mode("append").parquet(inp)
    aid_rollup.start(spark, inp, landed, ckpt).awaitTermination()
    second.write.mode("append").parquet(inp)
    aid_rollup.start(spark, inp, landed, ckpt).awaitTermination()
    # Restarting with nothing new changes nothing.
    aid_rollup.start(spark, inp, landed, ckpt).awaitTermination()
    got = [tuple(r) for r in aid_rollup.totals(spark, landed, cc).collect()]
    want = [tuple(r) for r in _batch_rollup(first.unionByName(second), cc).collect()]
    assert same_rows(got, want) is None


def test_repeated_micro_batch_is_read_once(spark):
    cc = codes(spark, [dict(gwcode=1, name_pattern="^aland")])
    root = tempfile.mkdtemp(prefix="aid-again-")
    inp, landed, ckpt = (os.path.join(root, x) for x in ("in", "landed", "ckpt"))
    aid_rows(spark, [dict(activity_id=1), dict(activity_id=2)]).write.parquet(inp)
    aid_rollup.start(spark, inp, landed, ckpt).awaitTermination()
    # As after a failure between writing the batch and noting its end.
    for name in os.listdir(os.path.join(ckpt, "commits")):
        os.remove(os.path.join(ckpt, "commits", name))
    aid_rollup.start(spark, inp, landed, ckpt).awaitTermination()
    assert spark.read.parquet(landed).count() == 2
    assert [tuple(r) for r in aid_rollup.totals(spark, landed, cc).collect()] == [(1, 2019, 2e6, 2)]


def test_disaster_stream_equals_batch(spark):
    t = datetime.datetime(2001, 1, 1)

    def ev(no, iso, group, deaths, upd):
        return (no, iso, "X", group, "s", "t", 2001, 1, deaths, None, None, None, None, None,
                t, upd)
    first = spark.createDataFrame([
        ev("2001-0001-AAA", "AAA", "Natural", 5.0, days(0)),
        ev("2001-0002-AAA", "AAA", "Natural", None, days(0)),
        ev("2001-0003-XXX", None, "Natural", 1.0, days(0)),
    ], SCHEMAS["disaster_events"])
    second = spark.createDataFrame([
        ev("2001-0001-AAA", "AAA", "Natural", 8.0, days(3)),
        ev("2001-0002-AAA", "AAA", "Technological", 2.0, days(3)),
        ev("2001-0001-AAA", "AAA", "Natural", 50.0, days(-3)),
        ev("2001-0003-XXX", None, "Natural", 4.0, days(0)),
        ev("1999-0004-AAA", "AAA", "Natural", 3.0, days(2000)),
    ], SCHEMAS["disaster_events"])
    root = tempfile.mkdtemp(prefix="dis-stream-")
    inp, landed, ckpt = (os.path.join(root, x) for x in ("in", "landed", "ckpt"))
    for batch in (first, second):
        batch.write.mode("append").parquet(inp)
        disaster_counts.start(spark, inp, landed, ckpt).awaitTermination()
    got = [tuple(r) for r in disaster_counts.totals(spark, landed).collect()]
    latest = shocks.disaster_latest_versions(first.unionByName(second))
    want = [tuple(r) for r in latest.where(F.col("disaster_group") == "Natural")
            .withColumn("year", shocks.event_year()).groupBy("iso", "year")
            .agg(F.countDistinct("dis_no").alias("n"),
                 F.coalesce(F.sum("total_deaths"), F.lit(0.0)).alias("d")).collect()]
    assert same_rows(got, want) is None
    assert sorted(got, key=str) == sorted([(None, 2001, 1, 5.0), ("AAA", 1999, 1, 3.0),
                                           ("AAA", 2001, 1, 8.0)], key=str)


def test_merged_table_equals_rebuild(spark):
    cc = codes(spark, [dict(gwcode=1, name_pattern="^aland"),
                       dict(gwcode=2, iso3="BBB", name_pattern="^bland")])
    first, second = _activity_batches(spark)
    table = TidyAidTable(spark, tempfile.mkdtemp(prefix="tidy-"), cc)
    assert table.merge(first) == 0
    v1 = table.merge(second)
    assert v1 == 1
    assert table.merge(second) is None
    got = [tuple(r) for r in table.read().collect()]
    want = [tuple(r) for r in aid.tidy(first.unionByName(second), cc).collect()]
    assert same_rows(got, want) is None
    assert {r["activity_id"] for r in table.read().collect()} == {1, 2, 3, 5}


def test_failed_merge_leaves_previous_table(spark):
    cc = codes(spark, [dict(gwcode=1, name_pattern="^aland")])
    first, _ = _activity_batches(spark)
    table = TidyAidTable(spark, tempfile.mkdtemp(prefix="tidy-"), cc)
    table.merge(first)
    before = sorted(tuple(r) for r in table.read().collect())
    bad = aid_rows(spark, [dict(activity_id=9, reported_at=days(9))]).withColumn(
        "usd_commitment_defl", F.raise_error(F.lit("made-up failure while writing")).cast("double"))
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(bad)
    assert table.current_version() == 0
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_disaster_stream_keeps_tied_rows_that_differ_in_a_null(spark):
    row = ("2001-0001-AAA", "AAA", "A", "Natural", "s", "t", 2001, 1)
    rows = spark.createDataFrame([
        (*row, 7.0, None, None, None, None, None, days(0), days(0)),
        (*row, None, 7.0, None, None, None, None, days(0), days(0)),
        (*row, 3.0, None, None, None, None, None, days(0), days(0))], SCHEMAS["disaster_events"])
    root = tempfile.mkdtemp(prefix="dis-ties-")
    inp, log, ckpt = (os.path.join(root, x) for x in ("in", "log", "ckpt"))
    for i in range(3):
        rows.limit(i + 1).write.mode("append").parquet(inp)
        disaster_counts.start(spark, inp, log, ckpt).awaitTermination()
    assert [tuple(r) for r in disaster_counts.totals(spark, log).collect()] == [("AAA", 2001, 1, 10.0)]
