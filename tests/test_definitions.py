"""The panel's alternative definitions, and helpers with explicit rules for missing values."""

import pytest

from folders import data_root
from panelwright import jobs
from panelwright.operators.aggregate import sum_strict
from panelwright.operators.keys import null_safe_semi
from panelwright.operators.panel import expand_grid
from panelwright.plans import economy
from panelwright.plans.panel import Definitions
from panelwright.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def panels(spark):
    """The panel's rows by country and year, as the study defines it and otherwise."""
    other = Definitions(total_through_cso=True, shares={"prop_cso_dom": ["oda_cso_developing"]})
    read = lambda df: {(r["gwcode"], r["year"]): r for r in df.collect()}
    root = data_root("sf0.001")
    return read(jobs.aid_panel(spark, root)), read(jobs.aid_panel(spark, root, other))


def test_civil_society_total_can_be_flipped(panels):
    usual, flipped = panels
    assert usual.keys() == flipped.keys()
    for key, row in usual.items():
        assert row["oda_cso_total"] + flipped[key]["oda_cso_total"] == pytest.approx(row["total_oda"])
    assert any(row["oda_cso_total"] != flipped[key]["oda_cso_total"] for key, row in usual.items())


def test_share_numerators_can_be_chosen(panels):
    usual, chosen = panels
    known = [r for r in chosen.values() if r["total_oda"]]
    assert any(r["oda_cso_developing"] for r in known)
    for r in known:
        assert r["prop_cso_dom"] == pytest.approx(r["oda_cso_developing"] / r["total_oda"])
        before = usual[r["gwcode"], r["year"]]
        assert before["prop_cso_dom"] == pytest.approx(before["oda_cso_donor"] / before["total_oda"])
        assert r["prop_cso_foreign"] == before["prop_cso_foreign"]


def test_observed_population_figures_can_be_kept(spark):
    # Made-up figures: mortality was observed in the last year, life expectancy was not.
    feed = spark.createDataFrame(
        [(347, y, 1.0, 10.0, float(y)) for y in range(2008, 2024)] + [(347, 2024, 1.0, 99.0, None)],
        "gwcode BIGINT, year INT, population DOUBLE, infant_mortality DOUBLE, life_expectancy DOUBLE")
    sheet = spark.createDataFrame([], SCHEMAS["population_sheet"])
    codes = spark.createDataFrame([], SCHEMAS["country_codes"])
    found = {}
    for keep in (False, True):
        rows = economy.population_series(sheet, feed, codes, codes, keep_observed=keep)
        assert rows.count() == 17
        found[keep] = rows.where("year = 2024").first()
    assert found[True]["infant_mortality"] == 99.0
    assert found[False]["infant_mortality"] != pytest.approx(99.0)
    assert found[True]["life_expectancy"] == found[False]["life_expectancy"] == pytest.approx(2024.0)


def test_strict_sum_is_null_beside_a_null(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1.0), ("b", None)], "k STRING, v DOUBLE")
    assert dict(rows.groupBy("k").agg(sum_strict("v")).collect()) == {"a": 3.0, "b": None}


def test_null_keys_can_match(spark):
    rows = spark.createDataFrame([(1, None), (1, 2), (3, 4)], "a INT, b INT")
    keys = spark.createDataFrame([(1, None), (1, None), (3, 5)], "a INT, b INT")
    assert null_safe_semi(rows, keys, ["a", "b"]).collect() == [(1, None)]
    assert sorted(null_safe_semi(rows, keys, ["a", "b"], "left_anti").collect()) == [(1, 2), (3, 4)]


def test_grid_has_every_period_once(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,)], "gwcode BIGINT")
    assert sorted(expand_grid(rows, "gwcode", [2001, 2003]).collect()) == [(1, 2001), (1, 2003), (2, 2001), (2, 2003)]
