"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables, and returns a DataFrame. Jobs that store intermediate or final tables,
or look at data to plan their work, run Spark jobs when they are called.

These are the entry points a scheduler or the command line calls. They only
wire sources to the pipeline functions in ``panelwright.plans``; all logic
lives there, where it takes DataFrames and can be reused and tested on small
frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.plans import (aid, counterfactuals, countries, economy, flows, governance, laws, models,
                               panel, ratings, responses, shocks, study, uncertainty)
from panelwright.session import materialize, scratch_path
from panelwright.sources.files import write_stage
from panelwright.sources.tables import Sources


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


# -- aid -----------------------------------------------------------------------

def aid_eligible(spark: SparkSession, root: str) -> DataFrame:
    return aid.eligible(_src(spark, root).aid_activities)


def aid_classify(spark: SparkSession, root: str) -> DataFrame:
    rows = aid.classify(aid.eligible(_src(spark, root).aid_activities,
                                     aid.RULE_AND_TIDY_COLUMNS))
    return rows.select("activity_id", "commitment", "contentious", "cso_flow",
                       "cso_channels", "sector_grouping")


def aid_recipient_map(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return aid.recipient_map(aid.eligible(s.aid_activities, aid.NAME_COLUMNS), s.country_codes)


def aid_tidy_frame(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    """The tidy table: the one that ``aid_tidy`` wrote to ``tidy``, else computed from the sources."""
    if tidy:
        return spark.read.parquet(tidy)
    s = _src(spark, root)
    return aid.tidy(s.aid_activities, s.country_codes)


def aid_unmatched_recipients(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.unmatched_recipients(aid_tidy_frame(spark, root, tidy))


def aid_revision_history(spark: SparkSession, root: str) -> DataFrame:
    return aid.revision_history(_src(spark, root).aid_activities)


def aid_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return aid.duplicate_rows(_src(spark, root).aid_activities)


def aid_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Writes the rows that cannot enter the tidy table, with their first
    broken rule, to a quarantine table and returns that table.

    ``output`` defaults to a fresh folder under the session's checkpoint root.
    The rows that pass are what ``aid.split_quarantine`` hands on to the tidy
    stage.
    """
    s = _src(spark, root)
    path = output or scratch_path(spark, "aid_quarantine")
    aid.split_quarantine(s.aid_activities, s.country_codes, path)
    return spark.read.parquet(path)


def aid_validated_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds the tidy table from the rows that pass validation.

    Below ``output`` (by default a fresh folder under the session's checkpoint
    root) it writes ``quarantine``, the failing rows with their first broken
    rule, ``accepted``, the passing rows unchanged, and ``tidy``, which it returns.
    """
    s = _src(spark, root)
    path = output or scratch_path(spark, "aid_validated_load")
    write_stage(aid.split_quarantine(s.aid_activities, s.country_codes, f"{path}/quarantine"), f"{path}/accepted")
    write_stage(aid.tidy(spark.read.parquet(f"{path}/accepted"), s.country_codes), f"{path}/tidy")
    return spark.read.parquet(f"{path}/tidy")


def aid_vintages(spark: SparkSession, root: str) -> DataFrame:
    return aid.vintages(_src(spark, root).aid_activities)


def aid_recipient_year_rollup(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.recipient_year_rollup(aid_tidy_frame(spark, root, tidy))


def aid_donor_recipient_flows(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.donor_recipient_flows(aid_tidy_frame(spark, root, tidy))


def aid_sector_year_totals(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.sector_year_totals(aid_tidy_frame(spark, root, tidy))


def sector_bands(spark: SparkSession, root: str) -> DataFrame:
    return aid.sector_bands(_src(spark, root).aid_activities)


def aid_top_donors(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.top_donors(aid_tidy_frame(spark, root, tidy))


def top_recipients_by_year(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.top_recipients_by_year(aid_recipient_year_rollup(spark, root, tidy))


def donor_cso_shares(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.donor_cso_shares(aid_tidy_frame(spark, root, tidy))


def regional_aid_shares(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.regional_aid_shares(aid_tidy_frame(spark, root, tidy),
                                   _src(spark, root).country_codes)


def aid_late_reports(spark: SparkSession, root: str) -> DataFrame:
    return aid.late_reports(aid.eligible(_src(spark, root).aid_activities,
                                         ["year", "reported_at", "usd_commitment_defl"]))


def aid_approx_distinct_donors(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.approx_distinct_donors(aid_tidy_frame(spark, root, tidy))


def aid_commitment_quantiles(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.commitment_quantiles(aid_tidy_frame(spark, root, tidy))


def aid_five_year_sums(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return aid.five_year_sums(aid_recipient_year_rollup(spark, root, tidy))


# -- countries -------------------------------------------------------------------

def period_spine(spark: SparkSession, root: str) -> DataFrame:
    return countries.spine(_src(spark, root).country_codes)


def successor_closure(spark: SparkSession, root: str) -> DataFrame:
    return countries.successor_closure(_src(spark, root).country_codes)


def translate_codes(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return countries.code_audit(s.law_survey, s.governance_scores, s.country_codes)


def match_names(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    names = countries.source_names((s.aid_activities, "recipient_name"),
                                   (s.disaster_events, "country"),
                                   (s.gdp_constant_prices, "country_or_area"),
                                   (s.gdp_current_prices, "country_or_area"))
    return countries.name_matches(names, s.country_codes)


def exclusion_set(spark: SparkSession, root: str) -> DataFrame:
    return countries.exclusion_set(_src(spark, root).country_codes)


def law_source(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return countries.law_source(s.law_survey, s.country_codes)


def world_skeleton(spark: SparkSession, root: str) -> DataFrame:
    """Every country-year, before the panel is limited to surveyed countries and younger democracies."""
    return countries.world_skeleton(_src(spark, root).country_codes)


def panel_skeleton(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return countries.panel_skeleton(s.country_codes, countries.law_source(s.law_survey,
                                                                         s.country_codes))


def skeleton_lookup(spark: SparkSession, root: str) -> DataFrame:
    return countries.skeleton_lookup(panel_skeleton(spark, root))


# -- laws, governance ---------------------------------------------------------------

def _law(s: Sources) -> DataFrame:
    return countries.law_source(s.law_survey, s.country_codes)


def restriction_index(spark: SparkSession, root: str) -> DataFrame:
    return laws.restriction_index(_law(_src(spark, root)))


def law_duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    return laws.duplicate_cells(_law(_src(spark, root)))


def governance_indicators(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return governance.indicators(s.governance_scores, s.country_codes)


def governance_mean_fill(spark: SparkSession, root: str) -> DataFrame:
    return governance.mean_fill_all(governance_indicators(spark, root))


def regime_class(spark: SparkSession, root: str) -> DataFrame:
    return governance.regime_class(governance_indicators(spark, root),
                                   skeleton_lookup(spark, root))


# -- economy ---------------------------------------------------------------------

def indicator_wide(spark: SparkSession, root: str) -> DataFrame:
    return economy.indicator_wide(_src(spark, root).indicator_feed)


def development_indicators(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return economy.development_indicators(s.indicator_feed, panel_skeleton(spark, root),
                                          s.country_codes)


def population_sheet_parse(spark: SparkSession, root: str) -> DataFrame:
    return economy.parse_population_sheet(_src(spark, root).population_sheet)


def population_series(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    # Read by both the feed and the sheet branch, so stored once.
    skeleton = materialize(panel_skeleton(spark, root))
    dev = economy.development_indicators(s.indicator_feed, skeleton, s.country_codes)
    return economy.population_series(s.population_sheet, dev, skeleton, s.country_codes)


def population_trend_fill(spark: SparkSession, root: str) -> DataFrame:
    return economy.feed_trend_fill(development_indicators(spark, root))


def _gdp_rows(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return economy.gdp_rows(s.gdp_constant_prices, s.gdp_current_prices, s.country_codes,
                            skeleton_lookup(spark, root))


def real_gdp(spark: SparkSession, root: str) -> DataFrame:
    return economy.real_gdp(_gdp_rows(spark, root))


def gdp_duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    return economy.gdp_duplicate_cells(_gdp_rows(spark, root))


# -- shocks ------------------------------------------------------------------------

def conflict_sides(spark: SparkSession, root: str) -> DataFrame:
    return shocks.conflict_sides(_src(spark, root).armed_conflicts)


def conflict_years(spark: SparkSession, root: str) -> DataFrame:
    return shocks.conflict_years(_src(spark, root).armed_conflicts)


def disaster_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return shocks.disaster_latest_versions(_src(spark, root).disaster_events)


def disaster_years(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return shocks.disaster_years(s.disaster_events, panel_skeleton(spark, root), s.country_codes)


# -- ratings and map -----------------------------------------------------------------

def rating_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return ratings.table_rows(_src(spark, root).rating_pages)


def civic_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_changes(rating_table_rows(spark, root))


def civic_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.civic_ratings(_src(spark, root).rating_pages, _src(spark, root).country_codes)


def map_features(spark: SparkSession, root: str) -> DataFrame:
    return ratings.map_features(_src(spark, root).map_shapes)


def rated_map_frame(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rated_map(map_features(spark, root), civic_ratings(spark, root))


# -- panel ---------------------------------------------------------------------------

def aid_panel(spark: SparkSession, root: str, definitions: panel.Definitions = panel.STUDY) -> DataFrame:
    return panel.panel_from_sources(spark, root, definitions)[1]


def analysis_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel.analysis_panel(aid_panel(spark, root))


def panel_row_check(spark: SparkSession, root: str) -> DataFrame:
    return panel.row_check(panel.build_inputs(_src(spark, root)))


def panel_lags(spark: SparkSession, root: str) -> DataFrame:
    full = aid_panel(spark, root)
    return panel.lags(full, panel.analysis_panel(full))


def panel_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return panel.coverage_report(analysis_panel(spark, root))


def regime_aid_comparison(spark: SparkSession, root: str) -> DataFrame:
    return panel.regime_comparison(analysis_panel(spark, root), regime_class(spark, root))


def restriction_aid_within_fit(spark: SparkSession, root: str) -> DataFrame:
    return panel.within_fit(analysis_panel(spark, root))


# -- entry points that write their table -------------------------------------------

def aid_tidy(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds the tidy activity table, writes it and returns the written table.

    ``output`` defaults to a fresh folder under the session's checkpoint root.
    """
    path = output or scratch_path(spark, "aid_tidy")
    write_stage(aid_tidy_frame(spark, root), path)
    return spark.read.parquet(path)


def rated_map(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds the rated map, writes it and returns the written table."""
    path = output or scratch_path(spark, "rated_map")
    write_stage(rated_map_frame(spark, root), path)
    return spark.read.parquet(path)


def restriction_effect_model(spark: SparkSession, root: str) -> DataFrame:
    return models.restriction_effect_model(_src(spark, root))


def disaster_unmatched_countries(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return shocks.unmatched_countries(s.disaster_events, s.country_codes)


def restriction_changes(spark: SparkSession, root: str) -> DataFrame:
    return laws.restriction_changes(restriction_index(spark, root))


def panel_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return panel.summary_stats(analysis_panel(spark, root))


# -- how aid responds to restrictions ----------------------------------------------

def _panel_and_cells(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The full panel and the yearly aid cells it was built from, both stored."""
    s = _src(spark, root)
    cells = materialize(aid.yearly_cells(aid_tidy_frame(spark, root)))
    return materialize(panel.aid_panel(panel.build_inputs(s, tidy=cells))), cells


def donor_recipient_panel(spark: SparkSession, root: str) -> DataFrame:
    return responses.donor_recipient_panel(*_panel_and_cells(spark, root))


def restriction_event_study(spark: SparkSession, root: str) -> DataFrame:
    return responses.restriction_event_study(panel.analysis_panel(materialize(aid_panel(spark, root))))


def model_panel(spark: SparkSession, root: str) -> DataFrame:
    return responses.model_panel(*_panel_and_cells(spark, root))


def donor_exits(spark: SparkSession, root: str) -> DataFrame:
    return responses.donor_exits(*_panel_and_cells(spark, root))


def law_conflict_overlap(spark: SparkSession, root: str) -> DataFrame:
    return responses.law_conflict_overlap(restriction_index(spark, root), conflict_sides(spark, root))


def restriction_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.restriction_bootstrap(analysis_panel(spark, root))


def restriction_sensitivity(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``output`` is where the table of excluded periods goes, by default a fresh folder."""
    return uncertainty.restriction_sensitivity(materialize(analysis_panel(spark, root)), conflict_sides(spark, root),
                                               output or scratch_path(spark, "excluded_periods"))


def synthetic_control(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``output`` is where the table of weights goes, by default a fresh folder."""
    return counterfactuals.synthetic_control(materialize(aid_panel(spark, root)),
                                             output or scratch_path(spark, "synthetic_weights"))


def aid_change_points(spark: SparkSession, root: str) -> DataFrame:
    return counterfactuals.aid_change_points(materialize(aid_panel(spark, root)))


def aid_network_rank(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return flows.aid_network_rank(aid_tidy_frame(spark, root, tidy))


def aid_cube(spark: SparkSession, root: str, tidy: str | None = None) -> DataFrame:
    return flows.aid_cube(aid_tidy_frame(spark, root, tidy), _src(spark, root).country_codes)


def study_build(spark: SparkSession, root: str, output: str | None = None,
                definitions: panel.Definitions = panel.STUDY) -> DataFrame:
    """Builds every table of the study below ``output`` and returns their names and row counts.

    ``output`` defaults to a fresh folder under the session's checkpoint root.
    ``study.read_table`` reads a table of the newest finished build.
    """
    return study.build(_src(spark, root), output or scratch_path(spark, "study"), definitions)
