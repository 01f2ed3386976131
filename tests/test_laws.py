"""Laws the outputs must obey, checked on the sample tables."""

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from folders import data_root
from panelwright import jobs
from panelwright.operators.series import forward_fill
from panelwright.plans import aid, countries, economy
from panelwright.sources.tables import Sources


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_rollup_high_plus_low_is_total(spark, root):
    r = jobs.aid_recipient_year_rollup(spark, root)
    bad = r.where(F.abs(F.col("oda_contentious_high") + F.col("oda_contentious_low")
                        - F.col("total_oda")) > 1e-6 * F.greatest(F.abs("total_oda"), F.lit(1.0)))
    assert bad.count() == 0


def test_channel_sums_within_civil_society_total(spark, root):
    t = jobs.aid_tidy_frame(spark, root).where(
        F.col("recipient_gwcode").isNotNull() & F.col("year").isNotNull())
    cso = (t.groupBy("recipient_gwcode", "year")
           .agg(F.coalesce(F.sum(F.when(F.col("cso_flow"), F.col("commitment"))), F.lit(0.0))
                .alias("cso")))
    r = jobs.aid_recipient_year_rollup(spark, root).join(cso, ["recipient_gwcode", "year"])
    channels = (F.col("oda_cso_unspecified") + F.col("oda_cso_international")
                + F.col("oda_cso_donor") + F.col("oda_cso_developing"))
    assert r.where(channels > F.col("cso") + 1e-6 * F.greatest(F.abs("cso"), F.lit(1.0))).count() == 0


def test_rebased_gdp_equals_current_gdp_in_base_year(spark, root):
    rows = jobs._gdp_rows(spark, root)
    current = (rows.where((F.col("item") == economy.GDP_ITEMS["gdp"])
                          & (F.col("basis") == "current") & (F.col("year") == 2023))
               .select("gwcode", F.col("value").alias("cur")))
    g = jobs.real_gdp(spark, root).where(F.col("year") == 2023).join(current, "gwcode")
    assert g.count() > 0
    assert g.where(F.col("un_gdp").isNotNull()
                   & (F.abs(F.col("un_gdp") - F.col("cur")) > 1e-9 * F.abs("cur"))).count() == 0


def test_name_and_its_upper_case_match_alike(spark, root):
    s = Sources(spark, root)
    names = countries.source_names((s.aid_activities, "recipient_name"),
                                   (s.disaster_events, "country"))
    both = names.unionByName(names.select(F.upper("name").alias("name"))).distinct()
    m = {r["name"]: (r["n_matches"], r["gwcode"])
         for r in countries.name_matches(both, s.country_codes).collect()}
    for name, result in m.items():
        if name.upper() in m:
            assert m[name.upper()] == result, name


def test_spines_have_unique_keys(spark, root):
    for df in (jobs.period_spine(spark, root), jobs.panel_skeleton(spark, root)):
        assert df.count() == df.select("gwcode", "year").distinct().count()


def test_forward_fill_is_idempotent(spark, root):
    law = countries.law_source(Sources(spark, root).law_survey, Sources(spark, root).country_codes)
    rows = law.where(F.col("gwcode").isNotNull()).dropDuplicates(["gwcode", "year"])
    once = forward_fill(rows, "gwcode", "year", ["q2a", "q3b"])
    twice = forward_fill(once, "gwcode", "year", ["q2a", "q3b"])
    assert same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()]) is None


def test_results_do_not_depend_on_input_partitioning(spark, root):
    s = Sources(spark, root)
    shuffled = Sources(spark, root, overrides={
        "aid_activities": s.aid_activities.repartition(7, "recipient_name"),
        "country_codes": s.country_codes.repartition(3)})
    a = aid.recipient_year_rollup(aid.tidy(s.aid_activities, s.country_codes))
    b = aid.recipient_year_rollup(aid.tidy(shuffled.aid_activities, shuffled.country_codes))
    assert same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()]) is None
