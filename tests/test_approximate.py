"""Approximate aggregates stay within their stated error against exact answers."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from folders import data_root
from panelwright import jobs


def test_distinct_donors_within_five_percent(spark):
    root = data_root("sf0.01")
    tidy = jobs.aid_tidy_frame(spark, root).where(
        F.col("recipient_gwcode").isNotNull() & F.col("year").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in tidy.groupBy("recipient_gwcode", "year")
             .agg(F.countDistinct("donor_iso3")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.aid_approx_distinct_donors(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert approx[k] > 0
        assert abs(approx[k] - n) <= 0.05 * n


def test_quantiles_land_within_one_percent_of_rank(spark):
    root = data_root("sf0.01")
    rows = jobs.aid_tidy_frame(spark, root).where(F.col("commitment").isNotNull()).select(
        "sector_grouping", "commitment").collect()
    values = defaultdict(list)
    for g, v in rows:
        values[g].append(v)
    for g in values:
        values[g].sort()
    for r in jobs.aid_commitment_quantiles(spark, root).collect():
        vs = values[r["sector_grouping"]]
        n = len(vs)
        assert r["n_activities"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = bisect.bisect_left(vs, got), bisect.bisect_right(vs, got)
            assert lo < hi, "estimate is not a value of the group"
            target = p * n
            assert min(abs(rank - target) for rank in range(lo + 1, hi + 1)) <= 0.01 * n + 1
