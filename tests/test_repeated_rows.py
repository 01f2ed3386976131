"""A population sheet that holds its rows twice gives the same panel as one that holds them once."""

import os

import pytest

from compare import same_rows
from folders import data_root
from panelwright import jobs
from panelwright.plans import economy
from panelwright.sources.tables import SCHEMAS, read_table

# Jobs that read the panel and stop when it does.
PANEL_READERS = [
    "analysis_panel",
    "aid_change_points",
    "donor_exits",
    "donor_recipient_panel",
    "model_panel",
    "panel_coverage_report",
    "panel_lags",
    "regime_aid_comparison",
    "panel_summary_stats",
    "restriction_aid_within_fit",
    "restriction_bootstrap",
    "restriction_event_study",
    "restriction_sensitivity",
    "synthetic_control",
    "study_build",
]


@pytest.fixture(scope="module")
def repeated(spark, tmp_path_factory):
    """A folder like the sample's, but with every row of the population sheet twice."""
    folder, sample = tmp_path_factory.mktemp("repeated"), data_root("sf0.001")
    for name in SCHEMAS:
        if name != "population_sheet":
            os.symlink(os.path.join(sample, f"{name}.parquet"), folder / f"{name}.parquet")
    sheet = read_table(spark, sample, "population_sheet")
    sheet.unionAll(sheet).write.parquet(str(folder / "population_sheet.parquet"))
    return str(folder)


def test_repeated_sheet_rows_change_nothing(spark, panel_inputs_once, repeated):
    got, want = ([tuple(r) for r in jobs.aid_panel(spark, root).collect()] for root in (repeated, data_root("sf0.001")))
    assert want
    assert same_rows(got, want) is None


@pytest.mark.parametrize("name", PANEL_READERS)
def test_jobs_on_the_panel_accept_repeated_sheet_rows(spark, panel_inputs_once, repeated, name):
    assert getattr(jobs, name)(spark, repeated).collect()


def test_only_equal_figures_count_once(spark):
    # Made-up figures: 2001 comes twice alike, 2002 twice with different populations.
    def cells(index, year, thousands):
        return (str(index), "Estimates", "Area", None, "7", None, None, "Country/Area", "900", str(year), thousands, "5.5", "70.1")
    sheet = spark.createDataFrame([cells(1, 2001, "10"), cells(2, 2001, "10"), cells(3, 2002, "11"), cells(4, 2002, "12")],
                                  SCHEMAS["population_sheet"])
    codes = spark.createDataFrame([(20, 7)], "gwcode BIGINT, un BIGINT")
    feed = spark.createDataFrame([], "gwcode BIGINT, year INT, population DOUBLE, infant_mortality DOUBLE, life_expectancy DOUBLE")
    rows = economy.population_series(sheet, feed, codes, codes).select("gwcode", "year", "population").collect()
    assert sorted(map(tuple, rows)) == [(20, 2001, 10000.0), (20, 2002, 11000.0), (20, 2002, 12000.0)]
