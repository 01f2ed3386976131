"""Reference SQL for the jobs, written independently for DuckDB.

Each constant states what one job returns, over the source tables registered
as views under their own names. The test suite runs both and compares them;
the SQL is deliberately written the plain way (windows, CTEs, recursive
queries) rather than mirroring the Spark plans, so a shared mistake is
unlikely. Jobs whose results are approximate, streaming or free-form have no
entry.
"""

from __future__ import annotations

# -- shared building blocks (CTE bodies) -----------------------------------------

_INT = "CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN CAST(trim({0}) AS BIGINT) END"
_DEC = ("CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN CAST(trim({0}) AS DOUBLE) END")

_ELIGIBILITY = """coalesce(category = 10, false) AND coalesce(bi_multi = 1, false)
    AND coalesce(NOT suffix(de_recipientcode, '_X'), false)
    AND coalesce(NOT contains(lower(recipient_name), 'unspecified'), false)
    AND coalesce(NOT contains(lower(recipient_name), 'regional'), false)
    AND (initial_report IS NULL OR initial_report NOT IN (5, 9))
    AND (aid_t IS NULL OR NOT regexp_matches(aid_t, '^[EGH]'))
    AND (purpose_code IS NULL OR purpose_code NOT IN
         (91010, 93010, 93011, 93012, 93013, 93014, 93015, 93016, 93017, 93018, 99820))"""

_ELIGIBLE = """
aid_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY reported_at DESC NULLS LAST) AS rn
    FROM aid_activities) WHERE rn = 1),
aid_eligible AS (
  SELECT * FROM aid_current
  WHERE """ + _ELIGIBILITY + ")"

_BAND = """CASE WHEN {0} >= 998 THEN 'unspecified' WHEN {0} >= 930 THEN 'refugees'
  WHEN {0} >= 910 THEN 'administrative' WHEN {0} >= 700 THEN 'humanitarian'
  WHEN {0} >= 600 THEN 'debt' WHEN {0} >= 500 THEN 'commodity' WHEN {0} >= 400 THEN 'multisector'
  WHEN {0} >= 300 THEN 'production' WHEN {0} >= 200 THEN 'economic' WHEN {0} >= 100 THEN 'social' END"""

_CLASSIFIED = _ELIGIBLE + """,
aid_classified AS (
  SELECT *, usd_commitment_defl * 1e6 AS commitment,
    CASE WHEN sector_code IN (151, 152) THEN 'high' ELSE 'low' END AS contentious,
    coalesce(aid_t = 'B01', false) OR coalesce(channel_code >= 20000 AND channel_code < 30000, false) AS cso_flow,
    CASE WHEN channel_code = 20000 OR aid_t = 'B01' THEN 'cso_unspecified'
         WHEN channel_code >= 21000 AND channel_code < 22000 THEN 'cso_international'
         WHEN channel_code >= 22000 AND channel_code < 23000 THEN 'cso_donor'
         WHEN channel_code >= 23000 AND channel_code < 24000 THEN 'cso_developing' END AS cso_channels,
    """ + _BAND.format("sector_code") + """ AS sector_grouping
  FROM aid_eligible)"""

_NAME_HITS = """
{name}_hits AS (
  SELECT n.name, count(c.{key}) AS n_matches, min(c.{key}) AS hit
  FROM (SELECT DISTINCT {col} AS name FROM {src} WHERE {col} IS NOT NULL) n
  LEFT JOIN country_codes c ON regexp_matches(n.name, c.name_pattern, 'i')
  GROUP BY n.name)"""

_RMAP = _CLASSIFIED + "," + _NAME_HITS.format(
    name="recipient", key="gwcode", col="recipient_name", src="aid_eligible") + """,
micro AS (
  SELECT country_name, min(gwcode) AS gw FROM country_codes WHERE microstate
  GROUP BY country_name HAVING count(*) = 1),
aid_rmap AS (
  SELECT p.de_recipientcode,
    min(coalesce(CASE WHEN h.n_matches = 1 THEN h.hit END, m.gw)) AS recipient_gwcode
  FROM (SELECT DISTINCT de_recipientcode, recipient_name FROM aid_eligible) p
  LEFT JOIN recipient_hits h ON p.recipient_name = h.name
  LEFT JOIN micro m ON p.recipient_name = m.country_name
  GROUP BY p.de_recipientcode)"""

_TIDY = _RMAP + """,
aid_tidy AS (
  SELECT c.activity_id, c.year, c.de_donorcode AS donor_iso3, c.donor_name,
    c.de_recipientcode AS recipient_iso3, r.recipient_gwcode, c.recipient_name, c.commitment,
    c.contentious, c.sector_grouping, c.sector_code, c.cso_flow, c.cso_channels,
    c.channel_code, c.aid_t
  FROM aid_classified c LEFT JOIN aid_rmap r USING (de_recipientcode))"""

_ZSUM = "coalesce(sum({0}), 0)::DOUBLE"
_ZSUMIF = "coalesce(sum(CASE WHEN {1} THEN {0} END), 0)::DOUBLE"

_ROLLUP = _TIDY + """,
aid_rollup AS (
  SELECT recipient_gwcode, year,
    """ + _ZSUM.format("commitment") + """ AS total_oda,
    """ + _ZSUMIF.format("commitment", "contentious = 'high'") + """ AS oda_contentious_high,
    """ + _ZSUMIF.format("commitment", "contentious = 'low'") + """ AS oda_contentious_low,
    """ + _ZSUMIF.format("commitment", "NOT cso_flow") + """ AS oda_cso_total,
    """ + _ZSUMIF.format("commitment", "cso_channels = 'cso_unspecified'") + """ AS oda_cso_unspecified,
    """ + _ZSUMIF.format("commitment", "cso_channels = 'cso_international'") + """ AS oda_cso_international,
    """ + _ZSUMIF.format("commitment", "cso_channels = 'cso_donor'") + """ AS oda_cso_donor,
    """ + _ZSUMIF.format("commitment", "cso_channels = 'cso_developing'") + """ AS oda_cso_developing
  FROM aid_tidy WHERE recipient_gwcode IS NOT NULL AND year IS NOT NULL
  GROUP BY recipient_gwcode, year)"""

_COWMAP = """
cow_map AS (
  SELECT cowcode, CASE WHEN count(*) = 1 THEN min(gwcode) END AS gw
  FROM country_codes WHERE cowcode IS NOT NULL GROUP BY cowcode)"""

_LAW = _COWMAP + """,
law_rows AS (SELECT * FROM law_survey WHERE ccode IS NOT NULL AND ccode <> 483),
law_names AS (
  SELECT country, min(ccode) AS lo, max(ccode) AS hi, count(DISTINCT ccode) AS k
  FROM law_rows GROUP BY country),
law_counts AS (SELECT country, ccode, count(*) AS n FROM law_rows GROUP BY country, ccode),
law_repaired AS (
  SELECT r.* REPLACE (
    CASE WHEN r.year = 2023 AND c.n = 1 AND s.k = 2
         THEN CASE WHEN r.ccode = s.lo THEN s.hi ELSE s.lo END ELSE r.ccode END AS ccode)
  FROM law_rows r JOIN law_names s USING (country) JOIN law_counts c USING (country, ccode)),
law_source AS (
  SELECT r.*, (CASE r.ccode WHEN 679 THEN 678 WHEN 818 THEN 816 WHEN 816 THEN 816
      WHEN 342 THEN 345 WHEN 341 THEN 347 WHEN 348 THEN 341 WHEN 315 THEN 316
      ELSE m.gw END)::BIGINT AS gwcode
  FROM law_repaired r LEFT JOIN cow_map m ON r.ccode = m.cowcode)"""

_SKELETON = _LAW + """,
spine AS (
  SELECT DISTINCT gwcode, year FROM (
    SELECT gwcode, unnest(range(lo, hi + 1))::INT AS year FROM (
      SELECT gwcode, greatest(start_year, 1980) AS lo, least(coalesce(end_year, 2024), 2024) AS hi
      FROM country_codes) WHERE lo <= hi)),
skeleton_keys AS (
  SELECT DISTINCT CASE gwcode WHEN 315 THEN 316 WHEN 340 THEN 345 ELSE gwcode END AS gwcode, year
  FROM spine
  WHERE gwcode NOT IN (SELECT gwcode FROM country_codes WHERE microstate)
    AND gwcode NOT IN (265, 680, 713, 31, 80, 835)
    AND NOT (gwcode = 340 AND year = 2006)),
panel_skeleton AS (
  SELECT k.gwcode, k.year, (k.year - 2000)::INT AS year_c, c.cowcode, c.country_name AS country,
    c.iso2, c.iso3, c.un, c.region, c.un_region, c.un_subregion
  FROM skeleton_keys k LEFT JOIN country_codes c ON c.gwcode = k.gwcode
  WHERE k.gwcode IN (SELECT gwcode FROM law_source WHERE gwcode IS NOT NULL)
    AND k.gwcode NOT IN (SELECT gwcode FROM country_codes
                         WHERE established_democracy AND NOT microstate)),
skeleton_lookup AS (
  SELECT gwcode, any_value(cowcode) AS cowcode, any_value(country) AS country,
    any_value(iso2) AS iso2, any_value(iso3) AS iso3, any_value(un) AS un,
    any_value(region) AS region, any_value(un_region) AS un_region,
    any_value(un_subregion) AS un_subregion, count(*) AS years_included
  FROM panel_skeleton GROUP BY gwcode)"""

_Q = ["q2a", "q2b", "q2c", "q2d", "q3a", "q3b", "q3c", "q3d", "q3e", "q3f", "q4a", "q4c"]
_CLEAN = ["ngo_register", "ngo_register_burden", "ngo_register_appeal",
          "ngo_barrier_foreign_funds", "ngo_disclose_funds", "ngo_foreign_fund_approval",
          "ngo_foreign_fund_channel", "ngo_foreign_fund_restrict", "ngo_foreign_fund_prohibit",
          "ngo_type_foreign_fund_prohibit", "ngo_politics", "ngo_politics_foreign_fund"]

_RESTRICTIONS = _LAW + """,
ri_all AS (
  SELECT gwcode, year, """ + ", ".join(_Q) + """, 0 AS filler FROM law_source WHERE gwcode IS NOT NULL
  UNION ALL
  SELECT DISTINCT gwcode, 2024, """ + ", ".join(f"NULL::DOUBLE" for _ in _Q) + """, 1
  FROM law_source WHERE gwcode IS NOT NULL),
ri_one AS (
  SELECT * EXCLUDE (rn, filler) FROM (
    SELECT *, row_number() OVER (PARTITION BY gwcode, year ORDER BY filler, """ + \
    ", ".join(f"{q} NULLS LAST" for q in _Q) + """) AS rn FROM ri_all) WHERE rn = 1),
ri_tr AS (
  SELECT gwcode, year, q2a, q2b, 1 - q2c AS q2c, CASE WHEN q2d = -1 THEN 0 ELSE q2d END AS q2d,
    q3a, q3b, q3c, q3d, q3e / 2 AS q3e, q3f / 2 AS q3f, q4a / 2 AS q4a,
    CASE WHEN q4c = -1 THEN 0 ELSE q4c END AS q4c,
    bool_or(""" + " OR ".join(f"{q} IS NOT NULL" for q in _Q) + """) OVER (PARTITION BY gwcode) AS answered
  FROM ri_one),
ri_ff AS (
  SELECT gwcode, year, """ + ", ".join(
        f"CASE WHEN answered THEN coalesce(last_value({q} IGNORE NULLS) OVER w, 0) END AS {q}"
        for q in _Q) + """
  FROM ri_tr WINDOW w AS (PARTITION BY gwcode ORDER BY year
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ri_scored AS (
  SELECT *, q2b + q2c + q2d AS entry, q3b + q3c + q3d + q3e + q3f AS funding, q4a + q4c AS advocacy
  FROM ri_ff),
ri_max AS (SELECT max(entry) AS me, max(funding) AS mf, max(advocacy) AS ma FROM ri_scored),
restriction_index AS (
  SELECT gwcode, year, entry, funding, advocacy,
    CASE WHEN me <> 0 THEN entry / me END AS entry_std,
    CASE WHEN mf <> 0 THEN funding / mf END AS funding_std,
    CASE WHEN ma <> 0 THEN advocacy / ma END AS advocacy_std,
    advocacy + entry + funding AS barriers_total,
    CASE WHEN ma <> 0 THEN advocacy / ma END + CASE WHEN me <> 0 THEN entry / me END
      + CASE WHEN mf <> 0 THEN funding / mf END AS barriers_total_std,
    """ + ", ".join(f"{q} AS {c}" for q, c in zip(_Q, _CLEAN)) + """
  FROM ri_scored, ri_max
  UNION ALL
  SELECT gwcode::BIGINT, year::INT, 0, 0, 0, 0, 0, 0, 0, 0, """ + ", ".join(
        "NULL::DOUBLE" for _ in _Q) + """
  FROM (VALUES (365, 1990), (365, 1991), (437, 1990)) t(gwcode, year))"""

_IND = ["v2cseeorgs", "v2csreprss", "v2cscnsult", "v2csprtcpt", "v2csgender", "v2csantimv",
        "v2xcs_ccsi", "v2x_corr", "v2x_rule", "v2x_civlib", "v2x_clphy", "v2x_clpriv",
        "v2x_clpol", "v2x_polyarchy", "v2x_regime_amb", "v2peedueq", "v2pehealth"]

_GOVERNANCE = _COWMAP + """,
gov_rows AS (
  SELECT (CASE g.cow_code WHEN 403 THEN 403 WHEN 591 THEN 591 WHEN 679 THEN 678 WHEN 935 THEN 935
      WHEN 816 THEN 816 WHEN 260 THEN 260 WHEN 315 THEN 316 ELSE m.gw END)::BIGINT AS gwcode,
    g.year, """ + ", ".join(f"g.{c}" for c in _IND) + """
  FROM governance_scores g LEFT JOIN cow_map m ON g.cow_code = m.cowcode
  WHERE g.year >= 1980 AND g.cow_code IS NOT NULL AND g.cow_code <> 265),
governance_indicators AS (
  SELECT gwcode, year, """ + ", ".join(
        "CASE WHEN v2x_corr IS NULL AND gwcode = 692 THEN avg(v2x_corr) OVER (PARTITION BY gwcode) "
        "ELSE v2x_corr END AS v2x_corr" if c == "v2x_corr" else c for c in _IND) + """
  FROM gov_rows)"""

_DEV = _SKELETON + """,
iso2_map AS (SELECT iso2, CASE WHEN count(*) = 1 THEN min(gwcode) END AS gw
             FROM country_codes WHERE iso2 IS NOT NULL GROUP BY iso2),
development_indicators AS (
  SELECT any_value(f.country) AS country, any_value(m.gw)::BIGINT AS gwcode, f.year,
    CASE WHEN any_value(m.gw) = 343 THEN 'Europe & Central Asia' ELSE any_value(f.region) END AS region,
    CASE WHEN any_value(m.gw) = 343 THEN 'Upper middle income' ELSE any_value(f.income) END AS income,
    max(CASE WHEN indicator = 'SP.POP.TOTL' THEN value END) AS population,
    max(CASE WHEN indicator = 'SP.DYN.IMRT.IN' THEN value END) AS infant_mortality,
    max(CASE WHEN indicator = 'SP.DYN.LE00.IN' THEN value END) AS life_expectancy
  FROM indicator_feed f LEFT JOIN iso2_map m ON f.iso2c = m.iso2
  WHERE f.year BETWEEN 1980 AND 2025 AND f.iso2c IN (SELECT iso2 FROM panel_skeleton)
  GROUP BY f.iso2c, f.year)"""

_TREND = """
{name} AS (
  SELECT gwcode, count(*)::INT AS n,
    CASE WHEN count(DISTINCT t) > {deg} THEN {pred} END AS pred
  FROM (SELECT gwcode, (year - 2024)::DOUBLE AS t, ((year - 2024) * (year - 2024))::DOUBLE AS z,
               {y} AS y FROM {src} WHERE {y} IS NOT NULL AND year IS NOT NULL {extra})
  GROUP BY gwcode)"""
_LINEAR = "avg(y) - covar_pop(t, y) / var_pop(t) * avg(t)"
_QUAD_B1 = ("((covar_pop(t, y) * var_pop(z) - covar_pop(z, y) * covar_pop(t, z)) "
            "/ (var_pop(t) * var_pop(z) - covar_pop(t, z) * covar_pop(t, z)))")
_QUAD_B2 = ("((covar_pop(z, y) * var_pop(t) - covar_pop(t, y) * covar_pop(t, z)) "
            "/ (var_pop(t) * var_pop(z) - covar_pop(t, z) * covar_pop(t, z)))")
_QUAD = f"avg(y) - {_QUAD_B1} * avg(t) - {_QUAD_B2} * avg(z)"

_TRENDS = _DEV + """,
trend_rows AS (SELECT * FROM development_indicators
               WHERE year BETWEEN 2008 AND 2024 AND gwcode IS NOT NULL),""" + _TREND.format(
    name="quad_fit", deg=2, pred=_QUAD, y="infant_mortality", src="trend_rows", extra="") + "," + \
    _TREND.format(name="lin_fit", deg=1, pred=_LINEAR, y="life_expectancy", src="trend_rows",
                  extra="AND year NOT IN (2020, 2021)") + """,
population_trend_fill AS (
  SELECT i.gwcode, q.pred AS infant_mortality_2024, l.pred AS life_expectancy_2024,
    coalesce(q.n, 0)::INT AS n_infant, coalesce(l.n, 0)::INT AS n_life
  FROM (SELECT DISTINCT gwcode FROM trend_rows) i
  LEFT JOIN quad_fit q USING (gwcode) LEFT JOIN lin_fit l USING (gwcode))"""

_SHEET = """
sheet_parsed AS (
  SELECT """ + _INT.format("col_01") + """ AS row_index, col_02 AS variant, col_03 AS area,
    col_04 AS notes, """ + _INT.format("col_05") + """ AS location_code, col_06 AS iso3,
    col_07 AS iso2, col_08 AS area_type, """ + _INT.format("col_09") + """ AS parent_code,
    (""" + _INT.format("col_10") + """)::INT AS year, """ + _DEC.format("col_11") + """ AS population_k,
    """ + _DEC.format("col_12") + """ AS infant_mortality, """ + _DEC.format("col_13") + """ AS life_expectancy
  FROM population_sheet WHERE """ + _INT.format("col_01") + """ IS NOT NULL)"""

_POPULATION = _TRENDS + "," + _SHEET + """,
un_map AS (SELECT un, CASE WHEN count(*) = 1 THEN min(gwcode) END AS gw
           FROM country_codes WHERE un IS NOT NULL GROUP BY un),
feed_347 AS (SELECT * FROM development_indicators WHERE gwcode = 347 AND year >= 2008),""" + \
    _TREND.format(name="quad_347", deg=2, pred=_QUAD, y="infant_mortality", src="feed_347",
                  extra="") + "," + \
    _TREND.format(name="lin_347", deg=1, pred=_LINEAR, y="life_expectancy", src="feed_347",
                  extra="AND year NOT IN (2020, 2021)") + """,
population_series AS (
  SELECT DISTINCT m.gw::BIGINT AS gwcode, s.year, s.population_k * 1000 AS population,
    s.infant_mortality, s.life_expectancy
  FROM sheet_parsed s LEFT JOIN un_map m ON s.location_code = m.un
  WHERE s.location_code IN (SELECT un FROM panel_skeleton WHERE un IS NOT NULL)
  UNION ALL
  SELECT f.gwcode, f.year, f.population,
    CASE WHEN f.year = 2024 THEN q.pred ELSE f.infant_mortality END,
    CASE WHEN f.year = 2024 THEN l.pred ELSE f.life_expectancy END
  FROM feed_347 f LEFT JOIN quad_347 q USING (gwcode) LEFT JOIN lin_347 l USING (gwcode))"""

_GDP = _SKELETON + """,
gdp_stacked AS (
  SELECT *, 'constant' AS basis FROM gdp_constant_prices
  UNION ALL SELECT *, 'current' FROM gdp_current_prices),
gdp_kept AS (
  SELECT *, regexp_replace(country_or_area, '^Former ', '') AS stripped FROM gdp_stacked
  WHERE item IN ('Gross Domestic Product (GDP)', 'Exports of goods and services',
                 'Imports of goods and services')),""" + _NAME_HITS.format(
    name="gdp", key="iso3", col="stripped", src="gdp_kept") + """,
gdp_rows AS (
  SELECT l.gwcode, k.year, k.item, k.basis, k.value, k.country_or_area
  FROM gdp_kept k JOIN gdp_hits h ON k.stripped = h.name AND h.n_matches = 1
  JOIN skeleton_lookup l ON l.iso3 = h.hit),
gdp_wide AS (
  SELECT gwcode, year,
    max(CASE WHEN item = 'Gross Domestic Product (GDP)' AND basis = 'current' THEN value END) AS gdp_cur,
    max(CASE WHEN item = 'Gross Domestic Product (GDP)' AND basis = 'constant' THEN value END) AS gdp_con,
    max(CASE WHEN item = 'Exports of goods and services' AND basis = 'current' THEN value END) AS exp_cur,
    max(CASE WHEN item = 'Imports of goods and services' AND basis = 'current' THEN value END) AS imp_cur
  FROM gdp_rows GROUP BY gwcode, year),
gdp_defl AS (
  SELECT *, CASE WHEN gdp_con <> 0 THEN gdp_cur / gdp_con * 100 END AS defl FROM gdp_wide),
real_gdp AS (
  SELECT d.gwcode, d.year,
    CASE WHEN d.gdp_cur <> 0 THEN (d.imp_cur + d.exp_cur) / d.gdp_cur END AS un_trade_pct_gdp,
    CASE WHEN b.defl <> 0 AND d.defl / b.defl <> 0 THEN d.gdp_cur / (d.defl / b.defl) END AS un_gdp
  FROM gdp_defl d LEFT JOIN (SELECT gwcode, defl FROM gdp_defl WHERE year = 2023) b USING (gwcode))"""

_CONFLICT_SIDES = """
conflict_sides AS (
  SELECT conflict_id, year, position::INT AS position, piece,
    """ + _INT.format("piece") + """ AS gwcode, type_of_conflict
  FROM (
    SELECT conflict_id, year, type_of_conflict,
      unnest(CASE WHEN gwno_a IS NULL THEN [NULL::VARCHAR] ELSE string_split(gwno_a, ', ') END) AS piece,
      unnest(range(1, CASE WHEN gwno_a IS NULL THEN 2
                           ELSE len(string_split(gwno_a, ', ')) + 1 END)) AS position
    FROM armed_conflicts))"""

_CONFLICT_YEARS = _CONFLICT_SIDES + """,
conflict_years AS (
  SELECT DISTINCT gwcode, year, true AS internal_conflict FROM conflict_sides
  WHERE type_of_conflict = 3)"""

_DISASTER_LATEST = """
disaster_latest AS (
  SELECT DISTINCT * FROM disaster_events
  QUALIFY last_update = max(last_update) OVER (PARTITION BY dis_no))"""

_DISASTER_YEARS = _SKELETON + "," + _DISASTER_LATEST + """,
iso3_map AS (SELECT iso3, CASE WHEN count(*) = 1 THEN min(gwcode) END AS gw
             FROM country_codes WHERE iso3 IS NOT NULL GROUP BY iso3),
disaster_years AS (
  SELECT m.gw::BIGINT AS gwcode, y AS year,
    """ + ", ".join(_ZSUM.format(src) + f" AS {name}" for name, src in [
        ("natural_dis_deaths", "total_deaths"), ("natural_dis_injured", "no_injured"),
        ("natural_dis_affected", "no_affected"), ("natural_dis_homeless", "no_homeless"),
        ("natural_dis_total_affected", "total_affected"),
        ("natural_dis_total_damage", "total_damage_kusd")]) + """,
    count(*) AS natural_dis_count
  FROM (SELECT *, (""" + _INT.format("substr(dis_no, 1, 4)") + """)::INT AS y FROM disaster_latest) d
  LEFT JOIN iso3_map m ON d.iso = m.iso3
  WHERE d.disaster_group = 'Natural' AND d.iso IN (SELECT iso3 FROM panel_skeleton) AND d.y > 1980
  GROUP BY m.gw, d.y)"""

_HTML_TEXT = ("trim(replace(replace(replace(replace(replace(replace(replace("
              "regexp_replace({0}, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), "
              "'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), ' \t\n\r')")

_RATING_ROWS = """
rating_tables AS (
  SELECT page_id, fetched_at,
    regexp_extract(html, '(?s)id\\s*=\\s*"countries-list-container".*?<table\\b[^>]*>(.*?)</table>', 1) AS tbl
  FROM rating_pages),
rating_bodies AS (
  SELECT page_id, fetched_at,
    coalesce(nullif(regexp_extract(tbl, '(?s)<tbody\\b[^>]*>(.*)</tbody>', 1), ''), tbl) AS body
  FROM rating_tables WHERE tbl <> ''),
rating_trs AS (
  SELECT page_id, fetched_at, unnest(trs) AS tr, unnest(range(1, len(trs) + 1)) AS pos
  FROM (SELECT *, regexp_extract_all(body, '(?s)<tr\\b[^>]*>(.*?)</tr>', 1) AS trs FROM rating_bodies)),
rating_cells AS (
  SELECT page_id, fetched_at, pos, regexp_extract_all(tr, '(?s)<td\\b[^>]*>(.*?)</td>', 1) AS cells
  FROM rating_trs),
rating_table_rows AS (
  SELECT page_id, fetched_at, row_number() OVER (PARTITION BY page_id ORDER BY pos)::INT AS row_number,
    """ + _HTML_TEXT.format("cells[1]") + """ AS country,
    """ + _HTML_TEXT.format("cells[2]") + """ AS rating,
    """ + _HTML_TEXT.format("cells[3]") + """ AS score_text
  FROM rating_cells WHERE len(cells) > 0)"""

_CIVIC = _RATING_ROWS + """,
latest_rows AS (SELECT * FROM rating_table_rows
                WHERE fetched_at = (SELECT max(fetched_at) FROM rating_pages WHERE regexp_matches(
                  html, '(?s)id\\s*=\\s*"countries-list-container".*?<table\\b'))),""" + \
    _NAME_HITS.format(name="rating", key="iso3", col="country", src="latest_rows") + """,
civic_ratings AS (
  SELECT r.country, r.rating,
    CASE WHEN regexp_matches(r.score_text, '^[0-9]+/')
         THEN CAST(regexp_extract(r.score_text, '^([0-9]+)/', 1) AS DOUBLE) END AS score,
    (list_position(['Closed', 'Repressed', 'Obstructed', 'Narrowed', 'Open'], r.rating))::INT AS rating_rank,
    CASE WHEN h.n_matches = 1 THEN h.hit END AS iso3
  FROM latest_rows r LEFT JOIN rating_hits h ON r.country = h.name)"""

_MAP = """
map_features AS (
  SELECT iso_a3_eh AS iso3, name, continent, geometry FROM map_shapes WHERE iso_a3 <> 'ATA')"""

def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


# -- queries -----------------------------------------------------------------------

AID_ELIGIBLE = _with(_ELIGIBLE) + "SELECT * FROM aid_eligible"

AID_CLASSIFY = _with(_CLASSIFIED) + """SELECT activity_id, commitment, contentious, cso_flow,
  cso_channels, sector_grouping FROM aid_classified"""

AID_RECIPIENT_MAP = _with(_RMAP) + "SELECT de_recipientcode, recipient_gwcode::BIGINT AS recipient_gwcode FROM aid_rmap"

AID_TIDY = _with(_TIDY) + "SELECT * FROM aid_tidy"

AID_UNMATCHED_RECIPIENTS = _with(_RMAP) + """
SELECT e.de_recipientcode, e.recipient_name, count(*) AS n_activities,
  """ + _ZSUM.format("e.usd_commitment_defl * 1e6") + """ AS total_commitment
FROM aid_eligible e LEFT JOIN aid_rmap r USING (de_recipientcode)
WHERE r.recipient_gwcode IS NULL GROUP BY e.de_recipientcode, e.recipient_name"""

AID_REVISION_HISTORY = """
WITH v AS (SELECT DISTINCT ON (activity_id, reported_at) activity_id, reported_at, usd_commitment_defl
           FROM aid_activities)
SELECT activity_id, count(reported_at) AS n_versions, min(reported_at) AS first_reported_at,
  max(reported_at) AS last_reported_at, arg_min_null(usd_commitment_defl, reported_at) AS first_amount,
  arg_max_null(usd_commitment_defl, reported_at) AS last_amount
FROM v GROUP BY activity_id HAVING count(reported_at) >= 2"""

AID_DUPLICATE_ROWS = """
SELECT activity_id, reported_at, count(*) AS copies FROM aid_activities
GROUP BY activity_id, reported_at HAVING count(*) > 1"""

AID_QUARANTINE = """
SELECT activity_id, reported_at,
  CASE WHEN year IS NULL OR year NOT BETWEEN 1960 AND 2030 THEN 'year'
       WHEN usd_commitment_defl IS NULL OR isnan(usd_commitment_defl) OR usd_commitment_defl < 0 THEN 'amount'
       WHEN de_recipientcode NOT IN (SELECT iso3 FROM country_codes WHERE iso3 IS NOT NULL)
            AND NOT coalesce(suffix(de_recipientcode, '_X'), false) THEN 'recipient'
       WHEN aid_t IS NOT NULL AND NOT regexp_full_match(aid_t, '[A-H][0-9]{2}') THEN 'aid_type'
  END AS reason
FROM aid_activities
WHERE reason IS NOT NULL"""

# The tidy table over the rows that quarantine lets through.
AID_VALIDATED_LOAD = _with("""
aid_activities AS (
  SELECT * FROM main.aid_activities
  WHERE coalesce(year BETWEEN 1960 AND 2030, false)
    AND coalesce(NOT isnan(usd_commitment_defl) AND usd_commitment_defl >= 0, false)
    AND (de_recipientcode IN (SELECT iso3 FROM country_codes WHERE iso3 IS NOT NULL)
         OR coalesce(suffix(de_recipientcode, '_X'), false))
    AND (aid_t IS NULL OR regexp_full_match(aid_t, '[A-H][0-9]{2}')))""", _TIDY) + "SELECT * FROM aid_tidy"

AID_VINTAGES = """
WITH years AS (SELECT DISTINCT year(reported_at)::INT AS vintage FROM aid_activities),
known AS (
  SELECT vintage, a.*, row_number() OVER (PARTITION BY vintage, activity_id ORDER BY reported_at DESC) AS rn
  FROM years JOIN aid_activities a ON year(a.reported_at) <= vintage)
SELECT vintage, de_recipientcode, year, count(*) AS n_activities,
  """ + _ZSUM.format("usd_commitment_defl * 1e6") + """ AS total_commitment
FROM known WHERE rn = 1 AND """ + _ELIGIBILITY + """ GROUP BY vintage, de_recipientcode, year"""

AID_RECIPIENT_YEAR_ROLLUP = _with(_ROLLUP) + "SELECT * FROM aid_rollup"

AID_DONOR_RECIPIENT_FLOWS = _with(_TIDY) + """
SELECT donor_iso3, recipient_gwcode, year, count(*) AS n_activities,
  """ + _ZSUM.format("commitment") + """ AS total_commitment,
  """ + _ZSUMIF.format("commitment", "cso_flow") + """ AS cso_commitment
FROM aid_tidy WHERE recipient_gwcode IS NOT NULL AND year IS NOT NULL
GROUP BY donor_iso3, recipient_gwcode, year"""

AID_SECTOR_YEAR_TOTALS = _with(_TIDY) + """
SELECT sector_grouping, year, count(*) AS n_activities,
  """ + _ZSUM.format("commitment") + """ AS total_commitment,
  """ + _ZSUMIF.format("commitment", "contentious = 'high'") + """ AS high_commitment
FROM aid_tidy WHERE year IS NOT NULL GROUP BY sector_grouping, year"""

SECTOR_BANDS = """
SELECT sector_code, """ + _BAND.format("sector_code") + """ AS sector_grouping, count(*) AS n_rows
FROM aid_activities GROUP BY sector_code"""

AID_TOP_DONORS = _with(_TIDY) + """,
d AS (SELECT recipient_gwcode, year, donor_iso3, """ + _ZSUM.format("commitment") + """ AS donor_commitment
      FROM aid_tidy WHERE recipient_gwcode IS NOT NULL AND year IS NOT NULL
      GROUP BY recipient_gwcode, year, donor_iso3)
SELECT recipient_gwcode, year, rank::INT AS rank, donor_iso3, donor_commitment FROM (
  SELECT *, row_number() OVER (PARTITION BY recipient_gwcode, year
                               ORDER BY donor_commitment DESC, donor_iso3) AS rank FROM d)
WHERE rank <= 3"""

TOP_RECIPIENTS_BY_YEAR = _with(_ROLLUP) + """
SELECT year, rank::INT AS rank, recipient_gwcode, total_oda FROM (
  SELECT year, recipient_gwcode, total_oda,
    row_number() OVER (PARTITION BY year ORDER BY total_oda DESC, recipient_gwcode) AS rank
  FROM aid_rollup) WHERE rank <= 10"""

DONOR_CSO_SHARES = _with(_TIDY) + """
SELECT *, CASE WHEN cso_commitment = 0 AND total_commitment = 0 THEN 0.0
               WHEN total_commitment <> 0 THEN cso_commitment / total_commitment END AS cso_share
FROM (SELECT donor_iso3, year, """ + _ZSUM.format("commitment") + """ AS total_commitment,
        """ + _ZSUMIF.format("commitment", "cso_flow") + """ AS cso_commitment
      FROM aid_tidy WHERE year IS NOT NULL GROUP BY donor_iso3, year)"""

REGIONAL_AID_SHARES = _with(_TIDY) + """
SELECT *, CASE WHEN oda_contentious_high = 0 AND total_oda = 0 THEN 0.0
               WHEN total_oda <> 0 THEN oda_contentious_high / total_oda END AS prop_contentious
FROM (SELECT c.region, t.year, """ + _ZSUM.format("t.commitment") + """ AS total_oda,
        """ + _ZSUMIF.format("t.commitment", "t.contentious = 'high'") + """ AS oda_contentious_high
      FROM aid_tidy t JOIN country_codes c ON t.recipient_gwcode = c.gwcode
      WHERE t.year IS NOT NULL GROUP BY c.region, t.year)"""

AID_LATE_REPORTS = _with(_ELIGIBLE) + """
SELECT year, (year(reported_at) - year)::INT AS delay_years, count(*) AS n_activities,
  """ + _ZSUM.format("usd_commitment_defl * 1e6") + """ AS total_commitment
FROM aid_eligible WHERE year IS NOT NULL GROUP BY year, delay_years"""

AID_FIVE_YEAR_SUMS = _with(_ROLLUP) + """
SELECT recipient_gwcode, year,
  sum(total_oda) OVER w AS oda_5y, (count(*) OVER w)::INT AS years_with_aid
FROM aid_rollup
WINDOW w AS (PARTITION BY recipient_gwcode ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)"""

PERIOD_SPINE = """
SELECT DISTINCT gwcode, unnest(range(lo, hi + 1))::INT AS year FROM (
  SELECT gwcode, greatest(start_year, 1980) AS lo, least(coalesce(end_year, 2024), 2024) AS hi
  FROM country_codes) WHERE lo <= hi"""

SUCCESSOR_CLOSURE = """
WITH RECURSIVE links AS (
  SELECT gwcode, successor_gwcode AS nxt FROM country_codes WHERE successor_gwcode IS NOT NULL),
walk(gwcode, cur, steps) AS (
  SELECT gwcode, nxt, 1 FROM links
  UNION ALL
  SELECT w.gwcode, l.nxt, w.steps + 1 FROM walk w JOIN links l ON l.gwcode = w.cur)
SELECT gwcode, arg_max(cur, steps) AS final_gwcode, max(steps)::INT AS steps
FROM walk GROUP BY gwcode"""

TRANSLATE_CODES = """
WITH codes AS (
  SELECT code, count(*) AS n_rows FROM (
    SELECT ccode AS code FROM law_survey UNION ALL SELECT cow_code FROM governance_scores)
  WHERE code IS NOT NULL GROUP BY code),
dic AS (SELECT cowcode, count(*)::INT AS matches, min(gwcode) AS gw FROM country_codes
        WHERE cowcode IS NOT NULL GROUP BY cowcode)
SELECT c.code, c.n_rows, coalesce(d.matches, 0)::INT AS matches,
  (CASE WHEN d.matches = 1 THEN d.gw END)::BIGINT AS gwcode,
  CASE WHEN d.matches = 1 THEN 'matched' WHEN d.matches > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM codes c LEFT JOIN dic d ON c.code = d.cowcode"""

MATCH_NAMES = """
WITH names AS (
  SELECT recipient_name AS name FROM aid_activities UNION SELECT country FROM disaster_events
  UNION SELECT country_or_area FROM gdp_constant_prices UNION SELECT country_or_area FROM gdp_current_prices),
""" + _NAME_HITS.format(name="all", key="gwcode", col="name", src="names") + """
SELECT name, n_matches::INT AS n_matches, (CASE WHEN n_matches = 1 THEN hit END)::BIGINT AS gwcode
FROM all_hits"""

EXCLUSION_SET = """
SELECT gwcode, iso3, country_name FROM country_codes
WHERE coalesce(established_democracy, false) AND NOT coalesce(microstate, false)"""

LAW_SOURCE = _with(_LAW) + "SELECT ccode, country, year, " + ", ".join(_Q) + ", gwcode FROM law_source"

PANEL_SKELETON = _with(_SKELETON) + "SELECT * FROM panel_skeleton"

WORLD_SKELETON = _with(_SKELETON) + """
SELECT k.gwcode, k.year, (k.year - 2000)::INT AS year_c, c.cowcode, c.country_name AS country,
  c.iso2, c.iso3, c.un, c.region, c.un_region, c.un_subregion
FROM skeleton_keys k LEFT JOIN country_codes c ON c.gwcode = k.gwcode"""

SKELETON_LOOKUP = _with(_SKELETON) + "SELECT * FROM skeleton_lookup"

RESTRICTION_INDEX = _with(_RESTRICTIONS) + "SELECT * FROM restriction_index"

LAW_DUPLICATE_CELLS = _with(_LAW) + """
SELECT gwcode, year, count(*) AS n_rows, count(DISTINCT (""" + ", ".join(_Q) + """)) AS n_versions,
  count(DISTINCT (""" + ", ".join(_Q) + """)) > 1 AS conflicting
FROM law_source WHERE gwcode IS NOT NULL GROUP BY gwcode, year HAVING count(*) > 1"""

GOVERNANCE_INDICATORS = _with(_GOVERNANCE) + "SELECT * FROM governance_indicators"

GOVERNANCE_MEAN_FILL = _with(_GOVERNANCE) + "SELECT gwcode, year, " + ", ".join(
    f"CASE WHEN {c} IS NULL AND gwcode IS NOT NULL THEN avg({c}) OVER (PARTITION BY gwcode) "
    f"ELSE {c} END AS {c}" for c in _IND) + " FROM governance_indicators"

REGIME_CLASS = _with(_SKELETON, _GOVERNANCE.replace(_COWMAP + ",", "")) + """
SELECT l.gwcode, g.avg_row, round_even(g.avg_row, 0) <= 4 AS autocracy
FROM skeleton_lookup l LEFT JOIN (SELECT gwcode, avg(v2x_regime_amb) AS avg_row
                                  FROM governance_indicators GROUP BY gwcode) g USING (gwcode)"""

INDICATOR_WIDE = """
SELECT iso2c, year, any_value(country) AS country, any_value(region) AS region,
  any_value(income) AS income,
  max(CASE WHEN indicator = 'NY.GDP.PCAP.PP.KD' THEN value END) AS gdp_percap,
  max(CASE WHEN indicator = 'NY.GDP.MKTP.PP.KD' THEN value END) AS gdp,
  max(CASE WHEN indicator = 'NE.TRD.GNFS.ZS' THEN value END) AS trade_pct_gdp,
  max(CASE WHEN indicator = 'SP.POP.TOTL' THEN value END) AS population,
  max(CASE WHEN indicator = 'SP.DYN.IMRT.IN' THEN value END) AS infant_mortality,
  max(CASE WHEN indicator = 'SP.DYN.LE00.IN' THEN value END) AS life_expectancy
FROM indicator_feed GROUP BY iso2c, year"""

DEVELOPMENT_INDICATORS = _with(_DEV) + "SELECT * FROM development_indicators"

POPULATION_TREND_FILL = _with(_TRENDS) + "SELECT * FROM population_trend_fill"

POPULATION_SHEET_PARSE = _with(_SHEET) + "SELECT * FROM sheet_parsed"

POPULATION_SERIES = _with(_POPULATION) + "SELECT * FROM population_series"

REAL_GDP = _with(_GDP) + "SELECT * FROM real_gdp"

GDP_DUPLICATE_CELLS = _with(_GDP) + """
SELECT gwcode, year, item, basis, count(*) AS copies, list_sort(list(DISTINCT country_or_area)) AS names
FROM gdp_rows GROUP BY gwcode, year, item, basis HAVING count(*) > 1"""

CONFLICT_SIDES = _with(_CONFLICT_SIDES) + "SELECT * FROM conflict_sides"

CONFLICT_YEARS = _with(_CONFLICT_YEARS) + "SELECT * FROM conflict_years"

DISASTER_LATEST_VERSIONS = _with(_DISASTER_LATEST) + "SELECT * FROM disaster_latest"

DISASTER_YEARS = _with(_DISASTER_YEARS) + "SELECT * FROM disaster_years"

DISASTER_UNMATCHED_COUNTRIES = _with(_DISASTER_LATEST) + """
SELECT iso, count(*) AS n_records FROM disaster_latest
WHERE disaster_group = 'Natural'
  AND NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.iso3 = disaster_latest.iso)
GROUP BY iso"""

RATING_TABLE_ROWS = _with(_RATING_ROWS) + "SELECT * FROM rating_table_rows"

CIVIC_RATING_CHANGES = _with(_RATING_ROWS) + """
SELECT country_key, from_fetched_at, fetched_at AS to_fetched_at, from_rating, rating AS to_rating
FROM (SELECT lower(country) AS country_key, fetched_at, rating,
        lag(fetched_at) OVER (PARTITION BY lower(country) ORDER BY fetched_at) AS from_fetched_at,
        lag(rating) OVER (PARTITION BY lower(country) ORDER BY fetched_at) AS from_rating
      FROM rating_table_rows)
WHERE from_fetched_at IS NOT NULL AND rating IS DISTINCT FROM from_rating"""

CIVIC_RATINGS = _with(_CIVIC) + "SELECT * FROM civic_ratings"

MAP_FEATURES = _with(_MAP) + "SELECT * FROM map_features"

RATED_MAP = _with(_CIVIC, _MAP) + """
SELECT m.iso3, m.name, m.continent, m.geometry, r.rating, r.score, r.rating_rank
FROM map_features m LEFT JOIN (SELECT * FROM civic_ratings WHERE iso3 IS NOT NULL) r USING (iso3)"""


BY_QUERY = {
    "aid_eligible": AID_ELIGIBLE,
    "aid_classify": AID_CLASSIFY,
    "aid_recipient_map": AID_RECIPIENT_MAP,
    "aid_tidy": AID_TIDY,
    "aid_unmatched_recipients": AID_UNMATCHED_RECIPIENTS,
    "aid_revision_history": AID_REVISION_HISTORY,
    "aid_duplicate_rows": AID_DUPLICATE_ROWS,
    "aid_quarantine": AID_QUARANTINE,
    "aid_validated_load": AID_VALIDATED_LOAD,
    "aid_vintages": AID_VINTAGES,
    "aid_recipient_year_rollup": AID_RECIPIENT_YEAR_ROLLUP,
    "aid_donor_recipient_flows": AID_DONOR_RECIPIENT_FLOWS,
    "aid_sector_year_totals": AID_SECTOR_YEAR_TOTALS,
    "sector_bands": SECTOR_BANDS,
    "aid_top_donors": AID_TOP_DONORS,
    "top_recipients_by_year": TOP_RECIPIENTS_BY_YEAR,
    "donor_cso_shares": DONOR_CSO_SHARES,
    "regional_aid_shares": REGIONAL_AID_SHARES,
    "aid_late_reports": AID_LATE_REPORTS,
    "aid_five_year_sums": AID_FIVE_YEAR_SUMS,
    "period_spine": PERIOD_SPINE,
    "successor_closure": SUCCESSOR_CLOSURE,
    "translate_codes": TRANSLATE_CODES,
    "match_names": MATCH_NAMES,
    "exclusion_set": EXCLUSION_SET,
    "law_source": LAW_SOURCE,
    "panel_skeleton": PANEL_SKELETON,
    "world_skeleton": WORLD_SKELETON,
    "skeleton_lookup": SKELETON_LOOKUP,
    "restriction_index": RESTRICTION_INDEX,
    "law_duplicate_cells": LAW_DUPLICATE_CELLS,
    "governance_indicators": GOVERNANCE_INDICATORS,
    "governance_mean_fill": GOVERNANCE_MEAN_FILL,
    "regime_class": REGIME_CLASS,
    "indicator_wide": INDICATOR_WIDE,
    "development_indicators": DEVELOPMENT_INDICATORS,
    "population_trend_fill": POPULATION_TREND_FILL,
    "population_sheet_parse": POPULATION_SHEET_PARSE,
    "population_series": POPULATION_SERIES,
    "real_gdp": REAL_GDP,
    "gdp_duplicate_cells": GDP_DUPLICATE_CELLS,
    "conflict_sides": CONFLICT_SIDES,
    "conflict_years": CONFLICT_YEARS,
    "disaster_latest_versions": DISASTER_LATEST_VERSIONS,
    "disaster_years": DISASTER_YEARS,
    "disaster_unmatched_countries": DISASTER_UNMATCHED_COUNTRIES,
    "rating_table_rows": RATING_TABLE_ROWS,
    "civic_rating_changes": CIVIC_RATING_CHANGES,
    "civic_ratings": CIVIC_RATINGS,
    "map_features": MAP_FEATURES,
    "rated_map": RATED_MAP,
}

# The chain of CTEs ending in ``aid_tidy`` (without the leading WITH), for
# checks that build on the tidy table.
AID_TIDY_CTES = _TIDY


# -- the panel ------------------------------------------------------------------------
# One chain of every source stage (each chain above shares its prefix with the
# skeleton's, so the tails are appended once), then the panel itself.

_ODA = ["total_oda", "oda_contentious_high", "oda_contentious_low", "oda_cso_total",
        "oda_cso_unspecified", "oda_cso_international", "oda_cso_donor", "oda_cso_developing"]
_NATURAL = ["natural_dis_deaths", "natural_dis_injured", "natural_dis_affected",
            "natural_dis_homeless", "natural_dis_total_affected", "natural_dis_total_damage"]
_SHARE = "CASE WHEN ({0}) = 0 AND ({1}) = 0 THEN 0.0 WHEN ({1}) <> 0 THEN ({0}) / ({1}) END"
_RESTRICTION_COLS = ["entry", "funding", "advocacy", "entry_std", "funding_std",
                     "advocacy_std", "barriers_total", "barriers_total_std", *_CLEAN]

_PANEL = (_SKELETON + _GDP[len(_SKELETON):] + _POPULATION[len(_SKELETON):]
          + _RESTRICTIONS[len(_LAW):] + "," + _ROLLUP + _GOVERNANCE[len(_COWMAP):]
          + "," + _CONFLICT_YEARS + _DISASTER_YEARS[len(_SKELETON):] + """,
panel_joined AS (
  SELECT k.*, g.un_trade_pct_gdp, g.un_gdp, p.population, p.infant_mortality, p.life_expectancy,
    CASE WHEN p.population <> 0 THEN g.un_gdp / p.population END AS gdpcap,
    """ + ", ".join(f"r.{c}" for c in _RESTRICTION_COLS) + """,
    """ + ", ".join(f"coalesce(a.{c}, 0)::DOUBLE AS {c}" for c in _ODA) + """,
    """ + ", ".join(f"v.{c}" for c in _IND) + """,
    coalesce(c.internal_conflict, false) AS internal_conflict,
    """ + ", ".join(f"coalesce(d.{c}, 0)::DOUBLE AS {c}" for c in _NATURAL) + """,
    coalesce(d.natural_dis_count, 0) AS natural_dis_count
  FROM panel_skeleton k
  LEFT JOIN real_gdp g USING (gwcode, year)
  LEFT JOIN population_series p USING (gwcode, year)
  LEFT JOIN restriction_index r USING (gwcode, year)
  LEFT JOIN aid_rollup a ON a.recipient_gwcode = k.gwcode AND a.year = k.year
  LEFT JOIN (SELECT * FROM governance_indicators WHERE gwcode IS NOT NULL) v USING (gwcode, year)
  LEFT JOIN (SELECT * FROM conflict_years WHERE gwcode IS NOT NULL) c USING (gwcode, year)
  LEFT JOIN disaster_years d USING (gwcode, year)),
panel_flags AS (
  SELECT *,
    coalesce(bool_or(internal_conflict) OVER w, false) AS internal_conflict_past_5,
    sum(natural_dis_count) OVER w >= 5 AS natural_dis_past_5
  FROM panel_joined
  WINDOW w AS (PARTITION BY gwcode ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
aid_panel AS (
  SELECT gwcode, year, year_c, cowcode,
    CASE WHEN gwcode = 345 THEN 'Serbia' ELSE country END AS country,
    iso2, iso3, un, region, un_region, un_subregion, un_trade_pct_gdp, un_gdp, population,
    infant_mortality, life_expectancy, gdpcap,
    CASE WHEN gdpcap > 0 THEN ln(gdpcap) END AS gdpcap_log,
    CASE WHEN population > 0 THEN ln(population) END AS population_log,
    """ + ", ".join(_RESTRICTION_COLS) + """,
    CASE WHEN gwcode = 345 AND year <= 2005 THEN false WHEN gwcode = 316 AND year <= 1992 THEN false
         WHEN gwcode = 365 AND year <= 1991 THEN false ELSE year BETWEEN 1990 AND 2026 END AS laws,
    """ + ", ".join(_ODA) + """,
    """ + _SHARE.format("oda_contentious_high", "total_oda") + """ AS prop_contentious,
    """ + _SHARE.format("oda_contentious_low", "total_oda") + """ AS prop_noncontentious,
    """ + _SHARE.format("oda_cso_total", "total_oda") + """ AS prop_cso,
    """ + _SHARE.format("oda_cso_international", "total_oda") + """ AS prop_cso_int,
    """ + _SHARE.format("oda_cso_donor", "total_oda") + """ AS prop_cso_dom,
    """ + _SHARE.format("oda_cso_international + oda_cso_donor", "total_oda") + """ AS prop_cso_foreign,
    CASE WHEN population <> 0 THEN total_oda / population END AS oda_per_capita,
    """ + ", ".join(f"CASE WHEN {c} > -1 THEN ln(1 + {c}) END AS {c}_log" for c in _ODA) + """,
    CASE WHEN total_oda / nullif(population, 0) > -1
         THEN ln(1 + total_oda / nullif(population, 0)) END AS oda_per_capita_log,
    """ + ", ".join(_IND) + """, internal_conflict, """ + ", ".join(_NATURAL) + """,
    natural_dis_count, year >= 1990 AS post_1989, internal_conflict_past_5, natural_dis_past_5
  FROM panel_flags
  WHERE NOT (gwcode = 345 AND year <= 2005)),
analysis_panel AS (SELECT * FROM aid_panel WHERE year >= 1990 AND year < 2024)""")

AID_PANEL = _with(_PANEL) + "SELECT * FROM aid_panel"

ANALYSIS_PANEL = _with(_PANEL) + "SELECT * FROM analysis_panel"

PANEL_LAGS = _with(_PANEL) + """
SELECT a.gwcode, a.year, p.total_oda AS total_oda_lag1, p.barriers_total AS barriers_total_lag1,
  p.v2x_polyarchy AS v2x_polyarchy_lag1
FROM analysis_panel a LEFT JOIN aid_panel p ON p.gwcode = a.gwcode AND p.year = a.year - 1"""

PANEL_COVERAGE_REPORT = _with(_PANEL) + """
SELECT year, count(*) AS n_rows,
  avg(CASE WHEN barriers_total IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_laws,
  avg(CASE WHEN un_gdp IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_gdp,
  avg(CASE WHEN population IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_population,
  avg(CASE WHEN v2x_polyarchy IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_governance,
  avg(CASE WHEN total_oda > 0 THEN 1.0 ELSE 0.0 END) AS share_aid
FROM analysis_panel GROUP BY year"""

REGIME_AID_COMPARISON = _with(_PANEL) + """,
regimes AS (
  SELECT l.gwcode, round_even(g.avg_row, 0) <= 4 AS autocracy
  FROM skeleton_lookup l LEFT JOIN (SELECT gwcode, avg(v2x_regime_amb) AS avg_row
                                    FROM governance_indicators GROUP BY gwcode) g USING (gwcode))
SELECT r.autocracy, a.year, count(*) AS n_countries, avg(a.prop_cso) AS mean_prop_cso,
  avg(a.prop_contentious) AS mean_prop_contentious, avg(a.total_oda) AS mean_total_oda
FROM analysis_panel a LEFT JOIN regimes r USING (gwcode) GROUP BY r.autocracy, a.year"""

RESTRICTION_AID_WITHIN_FIT = _with(_PANEL) + """,
fit_rows AS (
  SELECT gwcode, barriers_total_std AS x, total_oda_log AS y FROM analysis_panel
  WHERE barriers_total_std IS NOT NULL AND total_oda_log IS NOT NULL),
centred AS (
  SELECT gwcode, x - avg(x) OVER (PARTITION BY gwcode) AS cx,
    y - avg(y) OVER (PARTITION BY gwcode) AS cy FROM fit_rows)
SELECT CASE WHEN sum(cx * cx) <> 0 THEN sum(cx * cy) / sum(cx * cx) END AS slope,
  count(*) AS n_obs, count(DISTINCT gwcode) AS n_countries
FROM centred"""

PANEL_ROW_CHECK = _with(_PANEL) + """,
keys AS (SELECT gwcode, year FROM panel_skeleton),
sources AS (
  SELECT 'real_gdp' AS source, gwcode, year FROM real_gdp
  UNION ALL SELECT 'population_series', gwcode, year FROM population_series
  UNION ALL SELECT 'restriction_index', gwcode, year FROM restriction_index
  UNION ALL SELECT 'aid_recipient_year_rollup', recipient_gwcode, year FROM aid_rollup
  UNION ALL SELECT 'governance_indicators', gwcode, year FROM governance_indicators
  UNION ALL SELECT 'conflict_years', gwcode, year FROM conflict_years
  UNION ALL SELECT 'disaster_years', gwcode, year FROM disaster_years)
SELECT s.source, s.gwcode, s.year, count(*) AS copies
FROM sources s SEMI JOIN keys k ON s.gwcode = k.gwcode AND s.year = k.year
GROUP BY s.source, s.gwcode, s.year HAVING count(*) > 1"""

BY_QUERY.update({
    "aid_panel": AID_PANEL,
    "analysis_panel": ANALYSIS_PANEL,
    "panel_lags": PANEL_LAGS,
    "panel_coverage_report": PANEL_COVERAGE_REPORT,
    "regime_aid_comparison": REGIME_AID_COMPARISON,
    "restriction_aid_within_fit": RESTRICTION_AID_WITHIN_FIT,
    "panel_row_check": PANEL_ROW_CHECK,
})

RESTRICTION_CHANGES = _with(_RESTRICTIONS) + """
SELECT gwcode, year, previous_year, barriers_before, barriers_after,
  entry_change, funding_change, advocacy_change
FROM (
  SELECT gwcode, year, lag(year) OVER w AS previous_year,
    lag(barriers_total) OVER w AS barriers_before, barriers_total AS barriers_after,
    entry - lag(entry) OVER w AS entry_change, funding - lag(funding) OVER w AS funding_change,
    advocacy - lag(advocacy) OVER w AS advocacy_change
  FROM restriction_index
  WINDOW w AS (PARTITION BY gwcode ORDER BY year NULLS FIRST, barriers_total NULLS FIRST,
               entry NULLS FIRST, funding NULLS FIRST, advocacy NULLS FIRST))
WHERE barriers_before IS NOT NULL AND barriers_after IS NOT NULL
  AND barriers_before <> barriers_after"""

_PANEL_NUMERIC = (["un_trade_pct_gdp", "un_gdp", "population", "infant_mortality",
                   "life_expectancy", "gdpcap", "gdpcap_log", "population_log"]
                  + _RESTRICTION_COLS + _ODA
                  + ["prop_contentious", "prop_noncontentious", "prop_cso", "prop_cso_int",
                     "prop_cso_dom", "prop_cso_foreign", "oda_per_capita"]
                  + [f"{c}_log" for c in _ODA] + ["oda_per_capita_log"]
                  + _IND + _NATURAL + ["natural_dis_count"])

PANEL_SUMMARY_STATS = _with(_PANEL) + """,
numeric AS (SELECT """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _PANEL_NUMERIC) + """
            FROM analysis_panel)
SELECT variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
  min(value) AS min, max(value) AS max
FROM numeric UNPIVOT INCLUDE NULLS (value FOR variable IN (""" + ", ".join(_PANEL_NUMERIC) + """))
GROUP BY variable"""

BY_QUERY.update({
    "restriction_changes": RESTRICTION_CHANGES,
    "panel_summary_stats": PANEL_SUMMARY_STATS,
})

DONOR_RECIPIENT_PANEL = _with(_PANEL) + """
SELECT d.donor_iso3, a.gwcode, a.year, count(t.activity_id) AS n_activities,
  coalesce(sum(t.commitment), 0) AS total_commitment,
  coalesce(sum(t.commitment) FILTER (t.contentious = 'high'), 0) AS high_commitment,
  coalesce(sum(t.commitment) FILTER (t.cso_flow), 0) AS cso_commitment,
  any_value(p.barriers_total) AS barriers_total_lag1
FROM (SELECT DISTINCT donor_iso3 FROM aid_tidy) d CROSS JOIN analysis_panel a
LEFT JOIN aid_tidy t ON t.donor_iso3 = d.donor_iso3 AND t.recipient_gwcode = a.gwcode AND t.year = a.year
LEFT JOIN aid_panel p ON p.gwcode = a.gwcode AND p.year = a.year - 1
GROUP BY d.donor_iso3, a.gwcode, a.year"""

RESTRICTION_EVENT_STUDY = _with(_PANEL) + """,
events AS (
  SELECT a.gwcode, min(a.year) AS event_year
  FROM analysis_panel a JOIN analysis_panel b ON b.gwcode = a.gwcode AND b.year = a.year - 1
  WHERE a.barriers_total > b.barriers_total GROUP BY a.gwcode)
SELECT a.year - e.event_year AS relative_year, count(*) AS n_countries,
  avg(a.total_oda_log - b.total_oda_log) AS change_total_oda_log,
  avg(a.prop_contentious - b.prop_contentious) AS change_prop_contentious,
  avg(a.prop_cso_int - b.prop_cso_int) AS change_prop_cso_int
FROM analysis_panel a JOIN events e USING (gwcode)
LEFT JOIN analysis_panel b ON b.gwcode = a.gwcode AND b.year = e.event_year - 1
WHERE a.year - e.event_year BETWEEN -5 AND 5
GROUP BY a.year - e.event_year"""

# The quadratic is fitted in steps: the part of the squares that the years do
# not explain gives the curvature, a line through the rest gives the others.
MODEL_PANEL = _with(_PANEL) + """,
points AS (
  SELECT gwcode, year - 2000.0::DOUBLE AS t, (year - 2000.0::DOUBLE) ** 2 AS z, infant_mortality AS y
  FROM aid_panel WHERE infant_mortality IS NOT NULL),
lines AS (
  SELECT gwcode, regr_slope(z, t) AS slope, regr_intercept(z, t) AS icept FROM points GROUP BY gwcode
  HAVING count(DISTINCT t) >= 3),
bends AS (
  SELECT gwcode, sum((z - icept - slope * t) * y) / sum((z - icept - slope * t) ** 2) AS b2
  FROM points JOIN lines USING (gwcode) GROUP BY gwcode),
quadratics AS (
  SELECT gwcode, any_value(b2) AS b2, regr_slope(y - b2 * z, t) AS b1, regr_intercept(y - b2 * z, t) AS b0
  FROM points JOIN bends USING (gwcode) GROUP BY gwcode),
straight AS (
  SELECT gwcode, regr_slope(life_expectancy, year) AS c1, regr_intercept(life_expectancy, year) AS c0
  FROM aid_panel WHERE year NOT IN (2020, 2021) AND life_expectancy IS NOT NULL GROUP BY gwcode
  HAVING count(DISTINCT year) >= 2),
through AS (
  SELECT recipient_gwcode AS gwcode, year, coalesce(sum(commitment) FILTER (cso_flow), 0) AS part,
    coalesce(sum(commitment), 0) AS total
  FROM aid_tidy GROUP BY recipient_gwcode, year)
SELECT a.gwcode, a.year, n.total_oda_log AS total_oda_log_next, n.prop_contentious AS prop_contentious_next,
  """ + _SHARE.format("coalesce(h.part, 0)", "coalesce(h.total, 0)") + """ AS prop_through_cso,
  avg(a.barriers_total) OVER (PARTITION BY a.gwcode) AS barriers_total_mean,
  a.barriers_total - avg(a.barriers_total) OVER (PARTITION BY a.gwcode) AS barriers_total_dev,
  coalesce(a.infant_mortality, b0 + b1 * (a.year - 2000) + b2 * (a.year - 2000) ** 2) AS infant_mortality,
  coalesce(a.life_expectancy, c0 + c1 * a.year) AS life_expectancy
FROM analysis_panel a
LEFT JOIN aid_panel n ON n.gwcode = a.gwcode AND n.year = a.year + 1
LEFT JOIN through h ON h.gwcode = a.gwcode AND h.year = a.year
LEFT JOIN quadratics q ON q.gwcode = a.gwcode
LEFT JOIN straight s ON s.gwcode = a.gwcode"""

STUDY_BUILD = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({BY_QUERY[name]})" for name in (
        "law_source", "exclusion_set", "world_skeleton", "panel_skeleton", "skeleton_lookup", "aid_tidy",
        "restriction_index", "governance_indicators", "regime_class", "development_indicators",
        "population_series", "real_gdp", "conflict_years", "disaster_years", "aid_panel", "analysis_panel",
        "map_features", "civic_ratings", "rated_map"))

BY_QUERY.update({
    "donor_recipient_panel": DONOR_RECIPIENT_PANEL,
    "restriction_event_study": RESTRICTION_EVENT_STUDY,
    "model_panel": MODEL_PANEL,
    "study_build": STUDY_BUILD,
})

AID_CUBE = _with(_TIDY) + """
SELECT grouping(region) = 0 AS by_region, grouping(sector_grouping) = 0 AS by_sector, grouping(year) = 0 AS by_year,
  region, sector_grouping, year, count(*) AS n_activities, count(DISTINCT donor_iso3) AS n_donors,
  count(DISTINCT recipient_gwcode) AS n_recipients,
  """ + _ZSUM.format("commitment") + """ AS total_commitment,
  """ + _ZSUMIF.format("commitment", "cso_flow") + """ AS cso_commitment
FROM aid_tidy JOIN country_codes ON recipient_gwcode = gwcode
WHERE year IS NOT NULL GROUP BY CUBE (region, sector_grouping, year) HAVING count(*) > 0"""

LAW_CONFLICT_OVERLAP = _with(_RESTRICTIONS, _CONFLICT_SIDES) + """,
tight AS (SELECT DISTINCT gwcode, year FROM restriction_index WHERE barriers_total >= 5 AND gwcode IS NOT NULL),
fights AS (SELECT DISTINCT gwcode, conflict_id, year FROM conflict_sides
           WHERE type_of_conflict = 3 AND gwcode IS NOT NULL),
tight_gaps AS (SELECT gwcode, year, year - row_number() OVER (PARTITION BY gwcode ORDER BY year) AS run FROM tight),
fight_gaps AS (SELECT *, year - row_number() OVER (PARTITION BY gwcode, conflict_id ORDER BY year) AS run FROM fights),
laws AS (SELECT gwcode, min(year) AS law_from, max(year) AS law_to FROM tight_gaps GROUP BY gwcode, run),
wars AS (SELECT gwcode, conflict_id, min(year) AS conflict_from, max(year) AS conflict_to
         FROM fight_gaps GROUP BY gwcode, conflict_id, run)
SELECT l.gwcode, conflict_id, law_from, law_to, conflict_from, conflict_to,
  (SELECT count(*) FROM fights f JOIN tight t USING (gwcode, year) WHERE f.gwcode = l.gwcode
   AND f.conflict_id = w.conflict_id AND year BETWEEN law_from AND law_to AND year BETWEEN conflict_from AND conflict_to)
   AS overlap_years,
  CASE sign(law_from - conflict_from) WHEN -1 THEN 'law' WHEN 1 THEN 'conflict' ELSE 'same' END AS began_first
FROM laws l JOIN wars w ON l.gwcode = w.gwcode AND law_from <= conflict_to AND conflict_from <= law_to"""

_EVENTS = """
events AS (
  SELECT a.gwcode, min(a.year) AS event_year
  FROM analysis_panel a JOIN analysis_panel b ON b.gwcode = a.gwcode AND b.year = a.year - 1
  WHERE a.barriers_total > b.barriers_total GROUP BY a.gwcode)"""

DONOR_EXITS = _with(_PANEL) + "," + _EVENTS + """,
gave AS (
  SELECT donor_iso3, recipient_gwcode AS gwcode, year FROM aid_tidy WHERE year IS NOT NULL
  GROUP BY ALL HAVING sum(commitment) > 0),
relations AS (
  SELECT DISTINCT donor_iso3, gwcode, event_year FROM gave JOIN events USING (gwcode)
  WHERE year BETWEEN event_year - 3 AND event_year - 1)
SELECT donor_iso3, p.year - event_year AS relative_year, count(*) AS n_relationships,
  count(*) FILTER (EXISTS (FROM gave g WHERE g.donor_iso3 = r.donor_iso3 AND g.gwcode = r.gwcode AND g.year = p.year))
    AS n_giving,
  count(*) FILTER (NOT EXISTS (FROM gave g WHERE g.donor_iso3 = r.donor_iso3 AND g.gwcode = r.gwcode AND g.year >= p.year))
    AS n_left
FROM relations r JOIN aid_panel p ON p.gwcode = r.gwcode AND p.year BETWEEN event_year AND event_year + 10
GROUP BY ALL"""

RESTRICTION_SENSITIVITY = _with(_PANEL) + """,
fits AS (
  SELECT 'none' AS kind, '' AS left_out UNION ALL SELECT 'conflict', ''
  UNION SELECT 'country', gwcode::VARCHAR FROM analysis_panel UNION SELECT 'year', year::VARCHAR FROM analysis_panel
  UNION SELECT 'region', region FROM analysis_panel WHERE region IS NOT NULL),
wars AS (
  SELECT gwcode, conflict_id, min(year) AS first, max(year) AS last FROM conflict_sides
  WHERE type_of_conflict = 3 GROUP BY ALL),
kept AS (
  SELECT kind, left_out, a.gwcode, barriers_total_std AS x, total_oda_log AS y
  FROM fits LEFT JOIN analysis_panel a ON barriers_total_std IS NOT NULL AND total_oda_log IS NOT NULL AND CASE kind
    WHEN 'country' THEN a.gwcode::VARCHAR <> left_out WHEN 'year' THEN a.year::VARCHAR <> left_out
    WHEN 'region' THEN a.region IS DISTINCT FROM left_out
    WHEN 'conflict' THEN NOT EXISTS (FROM wars w WHERE w.gwcode = a.gwcode AND a.year BETWEEN w.first AND w.last)
    ELSE true END),
centred AS (
  SELECT kind, left_out, gwcode, x - avg(x) OVER w AS cx, y - avg(y) OVER w AS cy FROM kept
  WINDOW w AS (PARTITION BY kind, left_out, gwcode))
SELECT kind, left_out, sum(cx * cy) / nullif(sum(cx * cx), 0) AS slope, count(gwcode) AS n_obs,
  count(DISTINCT gwcode) AS n_countries
FROM centred GROUP BY kind, left_out"""

BY_QUERY.update({
    "aid_cube": AID_CUBE,
    "law_conflict_overlap": LAW_CONFLICT_OVERLAP,
    "donor_exits": DONOR_EXITS,
    "restriction_sensitivity": RESTRICTION_SENSITIVITY,
})
