"""Resampling, comparison countries, breaks and the aid network against plain versions (all rows are made up)."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.operators.panel import exclude_periods
from panelwright.operators.ranges import exclude_listed_periods, spells
from panelwright.plans import counterfactuals, flows, uncertainty


def test_a_table_of_rules_excludes_what_the_literal_filter_does(spark):
    draw = random.Random(1)
    rules = [(draw.randrange(60), *draw.choice([(y, y + draw.randrange(-2, 25)), (None, y - 40), (y + 40, None)]))
             for y in (draw.randrange(1950, 2020) for _ in range(250))] + [(61, None, None), (62, 2000, 2000)]
    rows = [(g, y) for g in [None, *range(64)] for y in [None, *range(1940, 2030)]]
    df = spark.createDataFrame(rows, "gwcode int, year int")
    table = spark.createDataFrame(rules * 20, "gwcode int, first_year int, last_year int")
    got = exclude_listed_periods(df, table).collect()
    assert sorted(got, key=str) == sorted(exclude_periods(df, rules).collect(), key=str)
    assert 0 < len(got) < len(rows)
    assert exclude_listed_periods(df, table.limit(0)).count() == len(rows)


def test_spells_end_at_missing_years(spark):
    rows = [("a", y) for y in (1990, 1991, 1991, 1993, None, 1994, 1995)] + [("b", 2000), (None, 1990)]
    got = spells(spark.createDataFrame(rows, "k string, year int"), ["k"]).collect()
    assert sorted(map(tuple, got), key=str) == [("a", 1990, 1991), ("a", 1993, 1995), ("b", 2000, 2000), (None, 1990, 1990)]


def test_bootstrap_agrees_with_resampling_in_numpy(spark):
    rng = np.random.default_rng(4)
    rows = []
    for g in range(40):
        x = rng.normal(size=12)
        y = (1 + rng.normal() / 2) * x + rng.normal(size=12) + g
        rows += [(g, float(a), float(b), 1.0, 2.0) for a, b in zip(x, y)]
    rows += [(50, None, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "gwcode bigint, x1 double, y1 double, oda_cso_developing double, total_oda double")
    run = lambda d: uncertainty.restriction_bootstrap(d, outcomes=["y1", "prop_cso_developing"], predictors=["x1"])
    got = {r["outcome"]: r for r in run(df).collect()}
    r = got["y1"]
    a = np.array([row[1:3] for row in rows[:480]]).reshape(40, 12, 2)
    a = a - a.mean(axis=1, keepdims=True)
    sxy, sxx = (a[..., 0] * a[..., 1]).sum(axis=1), (a[..., 0] ** 2).sum(axis=1)
    pick = rng.integers(0, 40, (20000, 40))
    slopes = sxy[pick].sum(axis=1) / sxx[pick].sum(axis=1)
    assert r["slope"] == pytest.approx(sxy.sum() / sxx.sum()) and (r["n_obs"], r["n_countries"]) == (480, 40)
    assert r["std_error"] == pytest.approx(slopes.std(), rel=0.12)
    assert [r["ci_low"], r["ci_high"]] == pytest.approx(np.quantile(slopes, [0.025, 0.975]), abs=slopes.std() / 3)
    assert got["prop_cso_developing"]["slope"] == pytest.approx(0)
    other = {r["outcome"]: r for r in run(df.repartition(5, "x1")).collect()}["y1"]
    assert list(other)[2:] == pytest.approx(list(r)[2:])
    empty = run(df.limit(0)).collect()
    assert len(empty) == 2 and all(r["slope"] is None and r["n_obs"] == 0 for r in empty)


def test_mix_weights_are_the_best_of_a_fine_grid():
    rng = np.random.default_rng(2)
    for _ in range(20):
        target, others = rng.normal(size=10), rng.normal(size=(10, 3)) + rng.normal()
        loss = lambda w: ((target - others @ w) ** 2).sum() + (w ** 2).sum()
        w = counterfactuals.mix_weights(target, others)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        grid = [np.array([a, b, 100 - a - b]) / 100 for a in range(101) for b in range(101 - a)]
        assert loss(w) <= min(map(loss, grid)) + 1e-12
    # With many columns, no small shift of weight between two of them helps.
    target, others = rng.normal(size=10), rng.normal(size=(10, 150))
    w = counterfactuals.mix_weights(target, others)
    slope = 2 * (others.T @ (others @ w - target) + w)
    assert slope[w > 0].max() - slope.min() < 1e-9


def test_synthetic_control_compares_with_countries_that_waited(spark, tmp_path):
    event = {1: 2005, 2: 2011, 3: 2010, 4: None, 5: None}
    rows = [(g, y, 3.0 * (event[g] is not None and y >= event[g]) if g != 5 or y != 2005 else None, float(g + y % 4))
            for g in event for y in range(1990, 2020)]
    full = spark.createDataFrame(rows, "gwcode bigint, year int, barriers_total double, total_oda_log double")
    got = counterfactuals.synthetic_control(full, str(tmp_path / "weights")).collect()
    first = [r for r in got if r["gwcode"] == 1]
    assert [r["relative_year"] for r in sorted(first, key=lambda r: r["year"])] == list(range(-10, 6))
    # Country 3 changed its laws too early, country 5 was not surveyed that year.
    assert {r["n_comparison"] for r in first} == {2}
    weights = spark.read.parquet(str(tmp_path / "weights")).where("gwcode = 1")
    assert {r["comparison"] for r in weights.collect()} == {2, 4}
    assert weights.agg(F.sum("weight")).first()[0] == pytest.approx(1)
    own = {r["comparison"]: r["weight"] for r in weights.collect()}
    for r in first:
        assert r["synthetic"] == pytest.approx(sum(w * (g + r["year"] % 4) for g, w in own.items()))


def plain_cuts(values):
    """The best of all segmentations."""
    n = len(values)
    penalty = 2 * math.log(n) * np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    options = []
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                options.append((cost + penalty * k, k, cuts))
    least = min(options)[0] if options else 0
    return list(min(((k, cuts) for cost, k, cuts in options if cost <= least + 1e-6), default=(0, ()))[1])


def test_breaks_equal_an_exhaustive_search():
    draw = np.random.default_rng(3)
    found = 0
    for i in range(300):
        n = int(draw.integers(1, 15))
        values = draw.choice([0.0, 1.0, 5.0], n) if i % 3 else np.repeat(draw.normal(size=5) * 9, 3)[:n] + draw.normal(size=n) / 9
        assert counterfactuals.best_cuts(values) == plain_cuts(values)
        found += len(plain_cuts(values))
    assert found > 50


def test_breaks_name_the_last_tightening_before_them(spark):
    rows = [(1, y, 2.0 * (y >= 2002) + (y >= 2015), 9.0 * (y >= 2010) + y % 2) for y in range(2000, 2020)]
    rows += [(2, y, 0.0, 1.0) for y in range(2000, 2020)] + [(3, 2000, None, None)]
    full = spark.createDataFrame(rows, "gwcode bigint, year int, barriers_total double, total_oda_log double")
    assert [tuple(r) for r in counterfactuals.aid_change_points(full).collect()] == [(1, 2010, 0.5, 9.5, 2002)]


def test_influence_is_where_passing_it_on_ends(spark):
    ties = [("A", "X", 4.0), ("A", "X", None), ("A", "Y", 1.0), ("B", "Y", 2.0), ("B", "A", 3.0), ("C", "X", 0.0), ("C", "Z", -1.0)]
    rows = [(2000, d, r, 1e6 * c if c is not None else None) for d, r, c in ties] + [(2001, "A", "X", 5.0), (None, "A", "X", 5.0)]
    df = spark.createDataFrame(rows, "year int, donor_iso3 string, recipient_iso3 string, commitment double")
    got = {(r["year"], r["role"], r["code"]): r for r in flows.aid_network_rank(df).collect()}
    members = [("donor", "A"), ("donor", "B"), ("recipient", "A"), ("recipient", "X"), ("recipient", "Y")]
    assert set(got) == {(2000, *m) for m in members} | {(2001, "donor", "A"), (2001, "recipient", "X")}
    strength = np.zeros((5, 5))
    for d, r, c in ties[:1] + ties[2:5]:
        i, j = members.index(("donor", d)), members.index(("recipient", r))
        strength[i, j] = strength[j, i] = c
    influence = np.full(5, 0.2)
    for _ in range(500):
        influence = 0.15 / 5 + 0.85 * strength @ (influence / strength.sum(axis=0))
    assert [got[(2000, *m)]["influence"] for m in members] == pytest.approx(influence)
    assert [got[(2000, *m)]["n_ties"] for m in members] == [2, 2, 1, 1, 2]
