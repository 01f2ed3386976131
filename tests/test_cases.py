"""Hand-derived cases on small frames built here (all rows are made up for the tests)."""


import pytest
from pyspark.sql import functions as F

from panelwright.functions import columns as C
from panelwright.operators import panel as P
from panelwright.operators import series as S
from panelwright.plans import aid, countries, economy, governance, laws, ratings, shocks
from panelwright.sources.files import scan_sheet_export
from panelwright.sources.html import html_table_rows
from panelwright.sources.tables import SCHEMAS, LAW_ITEMS, GOVERNANCE_INDICATORS

AID_COLS = [c.split()[0] for c in SCHEMAS["aid_activities"].split(", ")]


def aid_rows(spark, rows):
    """Activity rows from dicts; unspecified columns take ordinary eligible values."""
    import datetime
    base = dict(reported_at=datetime.datetime(2020, 1, 1), year=2019, de_donorcode="DON",
                donor_name="Donor", de_recipientcode="AAA", recipient_name="Aland",
                category=10, bi_multi=1, initial_report=None, aid_t="C01",
                purpose_code=11110, sector_code=110, channel_code=None,
                usd_commitment_defl=1.0, project_title=None, long_description=None)
    out = []
    for i, r in enumerate(rows):
        d = dict(base, activity_id=i + 1)
        d.update(r)
        out.append(tuple(d[c] for c in AID_COLS))
    return spark.createDataFrame(out, SCHEMAS["aid_activities"])


def codes(spark, rows):
    cols = [c.split()[0] for c in SCHEMAS["country_codes"].split(", ")]
    base = dict(cowcode=None, iso2="AL", iso3="AAA", un=1, country_name="Aland",
                name_pattern="aland", region="R", un_region="U", un_subregion="S",
                start_year=1900, end_year=None, successor_gwcode=None, microstate=False,
                established_democracy=False)
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        out.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(out, SCHEMAS["country_codes"])


def test_aid_classification_and_rollup(spark):
    kept = [
        dict(sector_code=151, aid_t="C01", channel_code=21000, usd_commitment_defl=1.0),
        dict(sector_code=210, aid_t="B01", channel_code=23000, usd_commitment_defl=2.0),
        dict(sector_code=720, aid_t=None, channel_code=None, usd_commitment_defl=4.0),
        dict(sector_code=None, purpose_code=None, aid_t="C01", channel_code=22000,
             usd_commitment_defl=1.0),
        dict(sector_code=998, aid_t="C01", channel_code=24000, usd_commitment_defl=None),
        dict(sector_code=152, aid_t="C01", channel_code=23999, usd_commitment_defl=2.0),
    ]
    dropped = [dict(category=21), dict(bi_multi=2), dict(de_recipientcode="AFR_X"),
               dict(recipient_name="Africa, Regional"),
               dict(recipient_name="Bilateral, unspecified"), dict(recipient_name=None),
               dict(initial_report=5), dict(aid_t="E01"), dict(purpose_code=93018)]
    raw = aid_rows(spark, kept + dropped)
    cc = codes(spark, [dict(gwcode=1)])
    classified = {r["activity_id"]: r for r in aid.classify(aid.eligible(raw)).collect()}
    assert sorted(classified) == [1, 2, 3, 4, 5, 6]
    got = [(classified[i]["contentious"], classified[i]["sector_grouping"],
            classified[i]["cso_flow"], classified[i]["cso_channels"]) for i in range(1, 7)]
    assert got == [("high", "social", True, "cso_international"),
                   ("low", "economic", True, "cso_unspecified"),
                   ("low", "humanitarian", False, None),
                   ("low", None, True, "cso_donor"),
                   ("low", "unspecified", True, None),
                   ("high", "social", True, "cso_developing")]
    r = aid.recipient_year_rollup(aid.tidy(raw, cc)).collect()
    assert len(r) == 1
    r = r[0]
    assert r["total_oda"] == pytest.approx(10e6)
    assert r["oda_contentious_high"] == pytest.approx(3e6)
    assert r["oda_contentious_low"] == pytest.approx(7e6)
    assert r["oda_cso_total"] == pytest.approx(4e6)
    assert r["oda_cso_international"] == pytest.approx(1e6)
    assert r["oda_cso_donor"] == pytest.approx(1e6)


def test_latest_version_decides_eligibility(spark):
    import datetime
    raw = aid_rows(spark, [
        dict(activity_id=7, reported_at=datetime.datetime(2020, 1, 1)),
        dict(activity_id=7, reported_at=datetime.datetime(2021, 1, 1), bi_multi=2),
        dict(activity_id=8, reported_at=datetime.datetime(2020, 1, 1), bi_multi=2),
        dict(activity_id=8, reported_at=datetime.datetime(2022, 1, 1), usd_commitment_defl=3.0),
        dict(activity_id=8, reported_at=datetime.datetime(2022, 1, 1), usd_commitment_defl=3.0),
    ])
    rows = aid.eligible(raw).collect()
    assert [(r["activity_id"], r["usd_commitment_defl"]) for r in rows] == [(8, 3.0)]


def test_recipient_code_with_two_countries_fails(spark):
    raw = aid_rows(spark, [dict(recipient_name="Aland"), dict(recipient_name="Bland")])
    cc = codes(spark, [dict(gwcode=1, name_pattern="^aland"),
                       dict(gwcode=2, iso3="BBB", name_pattern="^bland")])
    with pytest.raises(Exception, match="two countries"):
        aid.recipient_map(aid.eligible(raw), cc).collect()


def test_name_matching_ignores_case_and_ambiguity(spark):
    cc = codes(spark, [dict(gwcode=1, name_pattern=r"\bválay"),
                       dict(gwcode=2, name_pattern="^(the )?mir"),
                       dict(gwcode=3, name_pattern="mirland")])
    names = spark.createDataFrame([("VÁLAY",), ("  Válay ",), ("Mirur",), ("Mirland",),
                                   ("Nowhere",)], "name STRING")
    got = {r["name"]: (r["n_matches"], r["gwcode"])
           for r in countries.name_matches(names, cc).collect()}
    assert got == {"VÁLAY": (1, 1), "  Válay ": (1, 1), "Mirur": (1, 2),
                   "Mirland": (2, None), "Nowhere": (0, None)}


def test_sector_bands(spark):
    df = spark.createDataFrame([(99,), (100,), (199,), (909,), (910,), (9999,), (None,)],
                               "c INT")
    got = [r[0] for r in df.select(aid.sector_band("c")).collect()]
    assert got == [None, "social", "social", "humanitarian", "administrative",
                   "unspecified", None]


def _law(spark, rows):
    cols = ["gwcode", "year"] + LAW_ITEMS
    out = []
    for r in rows:
        out.append(tuple(r.get(c) for c in cols))
    schema = "gwcode BIGINT, year INT, " + ", ".join(f"{q} DOUBLE" for q in LAW_ITEMS)
    return spark.createDataFrame(out, schema)


def test_restriction_index(spark):
    law = _law(spark, [
        dict(gwcode=1, year=1990, q2b=1.0), dict(gwcode=1, year=1990, q2b=1.0),
        dict(gwcode=1, year=1991, q2c=0.0, q2d=-1.0, q3e=2.0, q4a=1.0),
        dict(gwcode=2, year=1990),
    ])
    got = {(r["gwcode"], r["year"]): r for r in laws.restriction_index(law).collect()}
    assert (got[(1, 1990)]["entry"], got[(1, 1990)]["funding"], got[(1, 1990)]["advocacy"]) \
        == (1.0, 0.0, 0.0)
    r91 = got[(1, 1991)]
    assert (r91["entry"], r91["funding"], r91["advocacy"], r91["barriers_total"]) \
        == (2.0, 1.0, 0.5, 3.5)
    assert got[(1, 1990)]["barriers_total_std"] == pytest.approx(0.5)
    assert r91["barriers_total_std"] == pytest.approx(3.0)
    assert got[(1, 2024)]["barriers_total"] == 3.5
    assert got[(2, 1990)]["entry"] is None and got[(2, 2024)]["barriers_total"] is None
    assert got[(365, 1990)]["barriers_total"] == 0.0 and got[(437, 1990)]["entry_std"] == 0.0
    assert len(got) == 5 + 3


def test_rebased_gdp(spark):
    rows = spark.createDataFrame([
        (7, 2015, "Gross Domestic Product (GDP)", "constant", 100.0, "A"),
        (7, 2015, "Gross Domestic Product (GDP)", "current", 100.0, "A"),
        (7, 2023, "Gross Domestic Product (GDP)", "constant", 120.0, "A"),
        (7, 2023, "Gross Domestic Product (GDP)", "current", 180.0, "A"),
        (7, 2023, "Exports of goods and services", "current", 36.0, "A"),
        (7, 2023, "Imports of goods and services", "current", 54.0, "A"),
        (8, 2015, "Gross Domestic Product (GDP)", "current", 50.0, "B"),
        (8, 2015, "Gross Domestic Product (GDP)", "constant", 50.0, "B"),
    ], "gwcode BIGINT, year INT, item STRING, basis STRING, value DOUBLE, country_or_area STRING")
    got = {(r["gwcode"], r["year"]): r for r in economy.real_gdp(rows).collect()}
    assert got[(7, 2015)]["un_gdp"] == pytest.approx(150.0)
    assert got[(7, 2023)]["un_gdp"] == pytest.approx(180.0)
    assert got[(7, 2023)]["un_trade_pct_gdp"] == pytest.approx(0.5)
    assert got[(8, 2015)]["un_gdp"] is None
    dup = rows.unionByName(rows.limit(1))
    with pytest.raises(Exception, match="repeated cell"):
        economy.real_gdp(dup).collect()


def test_trend_extrapolation(spark):
    quad = [(1, 2008 + t, 30 - 2 * t + 0.05 * t * t) for t in range(16)] + [(1, 2024, None)]
    lin = [(1, 2008 + t, 60.0 if 2008 + t in (2020, 2021) else 70 + 0.25 * t) for t in range(16)]
    q = spark.createDataFrame(quad, "gwcode BIGINT, year INT, y DOUBLE")
    line = spark.createDataFrame(lin, "gwcode BIGINT, year INT, y DOUBLE")
    pq = S.trend_at(q, "gwcode", "year", "y", 2024, 2).first()
    pl = S.trend_at(line, "gwcode", "year", "y", 2024, 1,
                    where=~F.col("year").isin(2020, 2021)).first()
    assert pq["pred"] == pytest.approx(10.8, abs=1e-9)
    assert pl["pred"] == pytest.approx(74.0, abs=1e-9)
    two = spark.createDataFrame([(1, 2010, 1.0), (1, 2011, 2.0)], "gwcode BIGINT, year INT, y DOUBLE")
    assert S.trend_at(two, "gwcode", "year", "y", 2024, 2).first()["pred"] is None


def test_mean_fill_only_for_one_country(spark):
    ind = ", ".join(f"{c} DOUBLE" for c in GOVERNANCE_INDICATORS)
    schema = f"country_name STRING, country_text_id STRING, year INT, cow_code BIGINT, {ind}"
    base = {c: 0.1 for c in GOVERNANCE_INDICATORS}

    def row(code, year, corr):
        d = dict(base, v2x_corr=corr)
        return ("X", "XXX", year, code, *[d[c] for c in GOVERNANCE_INDICATORS])
    gov = spark.createDataFrame([row(692, 1990, None), row(692, 1991, 0.4), row(692, 1992, 0.6),
                                 row(5, 1990, None), row(5, 1991, 0.2)], schema)
    cc = codes(spark, [dict(gwcode=692, cowcode=692), dict(gwcode=5, cowcode=5, iso3="BBB")])
    got = {(r["gwcode"], r["year"]): r["v2x_corr"]
           for r in governance.indicators(gov, cc).collect()}
    assert got[(692, 1990)] == pytest.approx(0.5) and got[(5, 1990)] is None


def test_regime_rounds_half_to_even(spark):
    rows = spark.createDataFrame([(1, 4.5), (2, 4.6), (3, None)],
                                 "gwcode BIGINT, v2x_regime_amb DOUBLE")
    lookup = spark.createDataFrame([(1,), (2,), (3,)], "gwcode BIGINT")
    got = {r["gwcode"]: r["autocracy"] for r in governance.regime_class(rows, lookup).collect()}
    assert got == {1: True, 2: False, 3: None}


def test_rolling_flags_count_rows(spark):
    counts = [2, 3, 0, 0, 0, 0, 0]
    flags = [True, False, False, False, False, False, False]
    df = spark.createDataFrame([(1, 2000 + i, c, f) for i, (c, f) in enumerate(zip(counts, flags))],
                               "g INT, year INT, n INT, f BOOLEAN")
    out = df.select("year", S.rolling_sum_at_least("n", "g", "year", 5, 5).alias("s"),
                    S.rolling_any("f", "g", "year", 5).alias("a")).orderBy("year").collect()
    assert [r["s"] for r in out] == [False, True, True, True, True, False, False]
    assert [r["a"] for r in out] == [True, True, True, True, True, False, False]


def test_conflict_sides_and_years(spark):
    import datetime
    cols = SCHEMAS["armed_conflicts"]
    t = datetime.datetime(2000, 1, 1)
    df = spark.createDataFrame([
        (1, 2000, 3, 1, "a", "2, 200", "b", None, "l", t),
        (2, 2000, 3, 1, "a", "2", "b", None, "l", t),
        (3, 2000, 2, 1, "a", "20", "b", None, "l", t),
        (4, 2000, 3, 1, "a", "2,200", "b", None, "l", t),
        (5, 2000, 3, 1, "a", None, "b", None, "l", t),
    ], cols)
    sides = {(r["conflict_id"], r["position"]): (r["piece"], r["gwcode"])
             for r in shocks.conflict_sides(df).collect()}
    assert sides == {(1, 1): ("2", 2), (1, 2): ("200", 200), (2, 1): ("2", 2), (3, 1): ("20", 20),
                     (4, 1): ("2,200", None), (5, 1): (None, None)}
    years = {(r["gwcode"], r["year"]) for r in shocks.conflict_years(df).collect()}
    assert years == {(2, 2000), (200, 2000), (None, 2000)}


def test_disaster_sums(spark):
    import datetime
    t = datetime.datetime(2001, 1, 1)

    def ev(no, group, deaths, upd=t):
        return (no, "AAA", "Aland", group, "s", "t", 2001, 1, deaths, None, None, None, None,
                None, t, upd)
    df = spark.createDataFrame([
        ev("2001-0001-AAA", "Natural", 5.0), ev("2001-0002-AAA", "Natural", None),
        ev("2001-0003-AAA", "Technological", 7.0),
        ev("2001-0002-AAA", "Natural", 99.0, datetime.datetime(2000, 1, 1)),
    ], SCHEMAS["disaster_events"])
    skeleton = spark.createDataFrame([(1, "AAA")], "gwcode BIGINT, iso3 STRING")
    cc = codes(spark, [dict(gwcode=1)])
    r = shocks.disaster_years(df, skeleton, cc).collect()
    assert len(r) == 1
    assert (r[0]["natural_dis_count"], r[0]["natural_dis_deaths"], r[0]["natural_dis_injured"]) \
        == (2, 5.0, 0.0)


def test_ratings_parse(spark):
    import datetime
    html = ('<div id="countries-list-container"><table><thead><tr><th>C</th></tr></thead><tbody>'
            '<tr><td> Aland &amp; Co </td><td>Repressed</td><td>37/100</td></tr>'
            '<tr><td>BLAND</td><td>Unrated</td><td>n/a</td></tr></tbody></table></div>')
    pages = spark.createDataFrame([(1, "u", datetime.datetime(2024, 1, 1), html),
                                   (2, "u", datetime.datetime(2025, 1, 1), "<p>none</p>")],
                                  SCHEMAS["rating_pages"])
    cc = codes(spark, [dict(gwcode=1, iso3="AAA", name_pattern="^aland"),
                       dict(gwcode=2, iso3="BBB", name_pattern="^bland")])
    got = {r["country"]: r for r in ratings.civic_ratings(pages, cc).collect()}
    assert (got["Aland & Co"]["score"], got["Aland & Co"]["rating_rank"],
            got["Aland & Co"]["iso3"]) == (37.0, 2, "AAA")
    assert (got["BLAND"]["score"], got["BLAND"]["rating_rank"], got["BLAND"]["iso3"]) \
        == (None, None, "BBB")
    # A newer page whose table is empty says that there are no ratings now.
    newer = spark.createDataFrame([(3, "u", datetime.datetime(2026, 1, 1), html.split("<tr><td>")[0] + "</tbody></table></div>")],
                                  SCHEMAS["rating_pages"])
    assert ratings.civic_ratings(pages.union(newer), cc).count() == 0


def test_repeated_panel_key_fails(spark):
    df = spark.createDataFrame([(1, 2000), (1, 2000)], "gwcode BIGINT, year INT")
    with pytest.raises(Exception, match="repeated key"):
        P.assert_unique(df, ["gwcode", "year"], "panel").collect()


def test_period_spine_skips_empty_spells(spark):
    cc = codes(spark, [dict(gwcode=1, start_year=2020, end_year=2022),
                       dict(gwcode=2, iso3="BBB", start_year=2030, end_year=None),
                       dict(gwcode=3, iso3="CCC", start_year=1970, end_year=1975)])
    got = sorted(tuple(r) for r in P.period_spine(cc, 1980, 2024).collect())
    assert got == [(1, 2020), (1, 2021), (1, 2022)]


def test_successor_closure_and_cycle(spark):
    cc = codes(spark, [dict(gwcode=1, successor_gwcode=2), dict(gwcode=2, successor_gwcode=3),
                       dict(gwcode=3), dict(gwcode=4, successor_gwcode=9)])
    got = {r["gwcode"]: (r["final_gwcode"], r["steps"])
           for r in countries.successor_closure(cc).collect()}
    assert got == {1: (3, 2), 2: (3, 1), 4: (9, 1)}
    cyc = codes(spark, [dict(gwcode=1, successor_gwcode=2), dict(gwcode=2, successor_gwcode=1)])
    with pytest.raises(ValueError, match="cycle"):
        countries.successor_closure(cyc)


def test_missing_value_rules(spark):
    df = spark.createDataFrame([(None, None, "AB_X", 4.5), (5, "x", "ABXX", 5.5)],
                               "a INT, s STRING, code STRING, v DOUBLE")
    r = df.select(C.not_in_or_null("a", [5]).alias("keep"), C.in_set("a", [5]).alias("member"),
                  C.ends_with_literal("code", "_X").alias("suffix"),
                  C.round_half_even("v").alias("r"),
                  C.lenient_double(F.lit("1 234")).alias("spaced"),
                  C.lenient_int(F.lit("12.0")).alias("dec_int"),
                  C.safe_share(F.lit(0.0), F.lit(0.0)).alias("zero_share"),
                  C.ratio(F.lit(1.0), F.lit(0.0)).alias("div0")).collect()
    assert [x["keep"] for x in r] == [True, False]
    assert [x["member"] for x in r] == [False, True]
    assert [x["suffix"] for x in r] == [True, False]
    assert [x["r"] for x in r] == [4.0, 6.0]
    assert r[0]["spaced"] is None and r[0]["dec_int"] is None
    assert r[0]["zero_share"] == 0.0 and r[0]["div0"] is None


def test_asof_band_join_matches_band_expression(spark):
    from panelwright.operators.keys import asof_band_join
    bands = spark.createDataFrame(aid.SECTOR_BANDS, "lower INT, band STRING")
    codes_df = spark.createDataFrame([(c,) for c in (None, 5, 99, 100, 151, 699, 700, 909, 910,
                                                     929, 930, 997, 998, 9999)], "code INT")
    got = sorted((r["code"], r["band"]) for r in asof_band_join(codes_df, "code", bands, "lower")
                 .collect() if r["code"] is not None)
    want = sorted((r["code"], r["b"]) for r in codes_df.select(
        "code", aid.sector_band("code").alias("b")).collect() if r["code"] is not None)
    assert got == want
    assert asof_band_join(codes_df, "code", bands, "lower").count() == codes_df.count()


def test_unmatched_keys_counts_rows(spark):
    from panelwright.operators.keys import unmatched_keys
    facts = spark.createDataFrame([("AAA",), ("ZZZ",), ("ZZZ",), (None,)], "iso STRING")
    dic = spark.createDataFrame([("AAA",)], "iso3 STRING")
    got = sorted((r["iso"] or "", r["n_rows"]) for r in unmatched_keys(facts, "iso", dic, "iso3")
                 .collect())
    assert got == [("", 1), ("ZZZ", 2)]


def test_long_wide_round_trip(spark):
    from panelwright.operators.reshape import to_long, to_wide
    wide = spark.createDataFrame([(1, 2000, 1.0, None), (1, 2001, 0.5, 2.0)],
                                 "gwcode BIGINT, year INT, a DOUBLE, b DOUBLE")
    long = to_long(wide, ["gwcode", "year"], ["a", "b"], "question", "value")
    assert long.count() == 4
    back = to_wide(long, ["gwcode", "year"], "question", "value", ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in wide.collect())
    with pytest.raises(Exception, match="given twice"):
        to_wide(long.unionByName(long), ["gwcode", "year"], "question", "value",
                ["a", "b"]).collect()


def test_period_rules_and_sorting(spark):
    df = spark.createDataFrame([(345, 2004, 1.0), (345, 2006, None), (None, 2000, 3.0),
                                (7, 2023, 4.0), (7, 2010, 2.0)],
                               "gwcode BIGINT, year INT, v DOUBLE")
    kept = P.exclude_periods(df, [(345, None, 2005)])
    assert kept.count() == 4
    ordered = [tuple(r)[:2] for r in P.sort_panel(kept).collect()]
    assert ordered == [(7, 2010), (7, 2023), (345, 2006), (None, 2000)]
    base = df.select("gwcode", "year", P.base_period_value("v", "gwcode", "year", 2023)
                     .alias("b")).collect()
    assert {(r["gwcode"], r["year"]): r["b"] for r in base}[(7, 2010)] == 4.0


def test_within_estimator_matches_numpy(spark):
    import numpy as np
    from panelwright.plans import models
    rng = np.random.default_rng(7)
    rows = []
    for g in range(6):
        for t in range(8):
            x1, x2 = rng.normal(), rng.normal()
            y = 2.0 * x1 - 0.5 * x2 + g * 3 + rng.normal() * 0.1
            rows.append((g, t, float(y), float(x1), float(x2) if (g, t) != (2, 3) else None))
    df = spark.createDataFrame(rows, "gwcode BIGINT, year INT, y DOUBLE, x1 DOUBLE, x2 DOUBLE")
    moments = models.within_moments(df, ["y"], ["x1", "x2"])["y"]
    fit = {r["term"]: r for r in models.solve_within(moments, "y", ["x1", "x2"])}
    kept = [r for r in rows if r[4] is not None]
    import collections
    groups = collections.defaultdict(list)
    for r in kept:
        groups[r[0]].append(r)
    X, Y = [], []
    for g, rs in groups.items():
        a = np.array([[r[3], r[4]] for r in rs])
        b = np.array([r[2] for r in rs])
        X.append(a - a.mean(axis=0))
        Y.append(b - b.mean())
    beta = np.linalg.lstsq(np.vstack(X), np.concatenate(Y), rcond=None)[0]
    assert fit["x1"]["estimate"] == pytest.approx(beta[0], rel=1e-9)
    assert fit["x2"]["estimate"] == pytest.approx(beta[1], rel=1e-9)
    assert fit["x1"]["n_obs"] == len(kept) and fit["x1"]["n_countries"] == 6


def test_row_count_check(spark):
    spine = spark.createDataFrame([(1, 2000), (2, 2000)], "gwcode BIGINT, year INT")
    src = spark.createDataFrame([(1, 2000, 1.0), (1, 2000, 2.0)], "gwcode BIGINT, year INT, v DOUBLE")
    ok = spine.join(src.limit(1), ["gwcode", "year"], "left")
    assert P.check_row_count(ok, spine).count() == 2
    with pytest.raises(Exception, match="changed the row count"):
        P.check_row_count(spine.join(src, ["gwcode", "year"], "left"), spine).collect()


def test_table_is_read_only_inside_its_element(spark):
    table = "<table><tr><td>{}</td></tr></table>"
    pages = spark.createDataFrame([
        (1, '<div id="box"></div>' + table.format("outside")),
        (2, "<div id='box'><div>x</div>" + table.format("C&ocirc;te &#233;&#x142; &amp;lt;") + "</div>"),
        (3, '<div><div id="box"><p>none</p></div>' + table.format("after") + "</div>"),
        (4, "no element")], "page_id INT, html STRING")
    got = html_table_rows(pages, "html", "box", ["page_id"]).collect()
    assert [(r["page_id"], r["cells"]) for r in got] == [(2, ["Côte éł &lt;"])]


def test_population_trend_can_use_years_after_the_target(spark):
    dev = spark.createDataFrame([(347, y, float((y - 2008) ** 2), float(y)) for y in (2008, 2010, 2012, 2025)],
                                "gwcode BIGINT, year INT, infant_mortality DOUBLE, life_expectancy DOUBLE")
    changed = dev.withColumn("infant_mortality", F.when(F.col("year") == 2025, 0.0).otherwise(F.col("infant_mortality")))
    fit = lambda rows, **k: economy.feed_trend_fill(rows, **k).first()["infant_mortality_2024"]
    assert fit(dev, last_year=None) == pytest.approx(256.0)
    assert fit(changed, last_year=None) != pytest.approx(256.0)
    assert fit(changed) == pytest.approx(256.0)


def test_sheet_export_is_read_by_its_headers(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('A title, made up for the test\n\n'
                    'Index,Year of census,Year,"Region, area",Births per 1000\n'
                    '1,1999,2001," Côte ""d\nOr"" ",12.5\n'
                    'note,w,x,y,z\n'
                    '2,1999,2002,,...\n', encoding="utf-8")
    rows = scan_sheet_export(spark, str(path), {"area": "Region, area", "year": "Year"}, {"births": "Births"})
    assert [tuple(r) for r in rows.collect()] == [(' Côte "d\nOr" ', "2001", "12.5"), (None, "2002", "...")]
    with pytest.raises(ValueError, match="no column"):
        scan_sheet_export(spark, str(path), {"x": "Deaths"})
