"""Every job with reference SQL returns the same rows as DuckDB running it."""

import os

import duckdb
import pytest

from compare import same_rows
from folders import data_root
from panelwright import jobs
from panelwright.plans.reference_sql import BY_QUERY
from panelwright.sources.tables import SCHEMAS

pytestmark = pytest.mark.usefixtures("panel_inputs_once")


_CONNECTIONS = {}


def duck(folder):
    """DuckDB with every source table of ``folder`` registered as a view."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        root = data_root(folder)
        for name in SCHEMAS:
            path = os.path.join(root, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


# sf0.01 is a regular sample; "odd" is a small copy with NULLs, repeated rows
# and repeated keys in every table.
# Jobs that stop when a source repeats a spine country-year, which "odd" does.
PANEL_GUARDED = {"aid_panel", "analysis_panel", "panel_lags", "panel_coverage_report",
                 "regime_aid_comparison", "restriction_aid_within_fit", "panel_summary_stats",
                 "donor_recipient_panel", "restriction_event_study", "model_panel", "study_build",
                 "donor_exits", "restriction_sensitivity"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    if folder == "odd" and name in PANEL_GUARDED:
        with pytest.raises(Exception, match="repeated key"):
            getattr(jobs, name)(spark, data_root(folder)).collect()
        return
    df = getattr(jobs, name)(spark, data_root(folder))
    expected_cols = [d[0] for d in con.execute(f"SELECT * FROM ({BY_QUERY[name]}) LIMIT 0").description]
    assert df.columns == expected_cols
    got = [tuple(r) for r in df.collect()]
    want = con.execute(BY_QUERY[name]).fetchall()
    problem = same_rows(got, want)
    assert problem is None, problem
