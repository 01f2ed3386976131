"""Plan checks: batch jobs stay on the JVM and never plan all-pairs joins."""

import contextlib
import inspect
import io

import pytest

from folders import data_root
from panelwright import jobs

pytestmark = pytest.mark.usefixtures("panel_inputs_once")

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF")


def batch_jobs():
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            out.append(name)
    return sorted(out)


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", batch_jobs())
def test_batch_plan_is_jvm_only(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_root("sf0.001")))
    for op in PYTHON_OPERATORS:
        assert op not in plan, f"{name} runs Python: {op}"
    assert "CartesianProduct" not in plan, f"{name} plans an all-pairs join"


def test_tidy_path_never_reads_the_long_text_columns(spark):
    from panelwright.plans import aid
    from panelwright.sources.tables import Sources
    raw = Sources(spark, data_root("sf0.001")).aid_activities
    plan = plan_text(aid.classify(aid.eligible(raw, aid.RULE_AND_TIDY_COLUMNS)))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("long_description" not in line and "project_title" not in line
                               for line in read_schema)


def test_rollups_combine_before_the_shuffle(spark):
    root = data_root("sf0.001")
    for name in ("aid_recipient_year_rollup", "aid_donor_recipient_flows", "aid_top_donors",
                 "aid_sector_year_totals"):
        plan = plan_text(getattr(jobs, name)(spark, root))
        assert "partial_sum" in plan or "partial_count" in plan, name


def test_rankings_use_partitioned_windows(spark):
    root = data_root("sf0.001")
    for name in ("aid_top_donors", "top_recipients_by_year", "aid_five_year_sums"):
        plan = plan_text(getattr(jobs, name)(spark, root))
        assert "Exchange SinglePartition" not in plan.split("===== Subqueries =====")[0], name


def test_rollup_reads_a_stored_tidy_table_instead_of_the_activities(spark, tmp_path):
    root, tidy = data_root("sf0.001"), str(tmp_path / "tidy")
    jobs.aid_tidy(spark, root, tidy)
    got = jobs.aid_recipient_year_rollup(spark, root, tidy)
    assert "category" not in plan_text(got)
    assert sorted(got.collect()) == sorted(jobs.aid_recipient_year_rollup(spark, root).collect())


def test_facts_are_not_shuffled_on_the_recipient(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(64 << 10))
    try:
        plan = plan_text(jobs.aid_tidy_frame(spark, data_root("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("de_recipientcode" in line for line in exchanges)


def test_ineligible_versions_carry_no_text_through_the_shuffle(spark):
    plan = plan_text(jobs.aid_eligible(spark, data_root("sf0.001")))
    assert "max_by(CASE WHEN" in plan
