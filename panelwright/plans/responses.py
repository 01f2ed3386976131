"""Panels for studying how aid responds when a country restricts its NGOs.

They take the full country-year panel and the yearly aid cells
(``aid.yearly_cells``), both stored tables whose size does not depend on the
number of activities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import safe_share
from panelwright.operators.aggregate import sum_or_zero
from panelwright.operators.keys import bounded_broadcast
from panelwright.operators.ranges import spells
from panelwright.operators.series import trend_fit, trend_value
from panelwright.plans.panel import analysis_panel, lags
from panelwright.plans.shocks import INTERNAL_CONFLICT_TYPE
from panelwright.session import materialize

EVENT_SPAN = 5
EVENT_OUTCOMES = ["total_oda_log", "prop_contentious", "prop_cso_int"]

# Trends are fitted on years counted from here. The pandemic years are left
# out of the trend of life expectancy.
TREND_ORIGIN = 2000
PANDEMIC_YEARS = (2020, 2021)

# Half of the highest possible total of restrictions counts as tight.
TIGHT_LAWS = 5

# A donor and a country are related if aid flowed in one of so many years before
# the country's laws were tightened; they are followed for so many years after.
RELATED_YEARS, FOLLOWED_YEARS = 3, 10


def donor_recipient_panel(full: DataFrame, cells: DataFrame) -> DataFrame:
    """Every donor with every analysis country-year, with zeros where it gave nothing."""
    c = F.col("commitment")
    given = (cells.groupBy("donor_iso3", F.col("recipient_gwcode").alias("gwcode"), "year")
             .agg(F.sum("n_activities").alias("n_activities"),
                  sum_or_zero(c).alias("total_commitment"),
                  sum_or_zero(c, F.col("contentious") == "high").alias("high_commitment"),
                  sum_or_zero(c, F.col("cso_flow")).alias("cso_commitment")))
    donors = bounded_broadcast(cells.select("donor_iso3").distinct())
    rows = lags(full, analysis_panel(full)).select("gwcode", "year", "barriers_total_lag1")
    sums = ["n_activities", "total_commitment", "high_commitment", "cso_commitment"]
    return (rows.crossJoin(donors).join(given, ["donor_iso3", "gwcode", "year"], "left")
            .fillna(0, subset=sums)
            .select("donor_iso3", "gwcode", "year", *sums, "barriers_total_lag1"))


def restriction_event_study(analysis: DataFrame) -> DataFrame:
    """Mean change of aid outcomes around a country's first rise in restrictions.

    Changes are against the year before the rise, within the same country.
    Countries whose restrictions never rose from one year to the next are left out.
    """
    country = Window.partitionBy("gwcode")
    by_year = country.orderBy("year")
    rose = ((F.lag("year").over(by_year) == F.col("year") - 1)
            & (F.col("barriers_total") > F.lag("barriers_total").over(by_year)))
    rows = (analysis.select("gwcode", "year", "barriers_total", *EVENT_OUTCOMES)
            .withColumn("_rise", F.when(rose, F.col("year")))
            .withColumn("relative_year", F.col("year") - F.min("_rise").over(country)))
    changes = {f"change_{c}": F.col(c) - F.max(F.when(F.col("relative_year") == -1, F.col(c))).over(country)
               for c in EVENT_OUTCOMES}
    return (rows.withColumns(changes).where(F.col("relative_year").between(-EVENT_SPAN, EVENT_SPAN))
            .groupBy("relative_year")
            .agg(F.count("*").alias("n_countries"), *[F.avg(c).alias(c) for c in changes]))


def model_panel(full: DataFrame, cells: DataFrame) -> DataFrame:
    """Analysis rows with next year's outcomes, centred restrictions and filled gaps.

    Missing infant mortality and life expectancy come from the country's own
    trend over the full panel; observed values stay as they are.
    """
    following = full.select("gwcode", (F.col("year") - 1).alias("year"),
                            F.col("total_oda_log").alias("total_oda_log_next"),
                            F.col("prop_contentious").alias("prop_contentious_next"))
    c = F.col("commitment")
    through = (cells.groupBy(F.col("recipient_gwcode").alias("gwcode"), "year")
               .agg(sum_or_zero(c, F.col("cso_flow")).alias("_cso"), sum_or_zero(c).alias("_all")))
    mortality = trend_fit(full, "gwcode", "year", "infant_mortality", TREND_ORIGIN, 2, prefix="im_")
    expectancy = trend_fit(full, "gwcode", "year", "life_expectancy", TREND_ORIGIN, 1,
                           where=~F.col("year").isin(*PANDEMIC_YEARS), prefix="le_")
    mean = F.avg("barriers_total").over(Window.partitionBy("gwcode"))
    return (analysis_panel(full)
            .select("gwcode", "year", "barriers_total", "infant_mortality", "life_expectancy",
                    mean.alias("barriers_total_mean"))
            .join(following, ["gwcode", "year"], "left")
            .join(through, ["gwcode", "year"], "left").fillna(0.0, subset=["_cso", "_all"])
            .join(mortality, "gwcode", "left").join(expectancy, "gwcode", "left")
            .select("gwcode", "year", "total_oda_log_next", "prop_contentious_next",
                    safe_share("_cso", "_all").alias("prop_through_cso"), "barriers_total_mean",
                    (F.col("barriers_total") - F.col("barriers_total_mean")).alias("barriers_total_dev"),
                    F.coalesce("infant_mortality", trend_value("year", TREND_ORIGIN, "im_")).alias("infant_mortality"),
                    F.coalesce("life_expectancy", trend_value("year", TREND_ORIGIN, "le_")).alias("life_expectancy")))


def tightenings(panel: DataFrame) -> DataFrame:
    """``gwcode, year`` of every rise of the restriction total over the calendar year before."""
    before = panel.select("gwcode", (F.col("year") + 1).alias("year"), F.col("barriers_total").alias("_before"))
    return panel.join(before, ["gwcode", "year"]).where("barriers_total > _before").select("gwcode", "year")


def event_years(analysis: DataFrame) -> DataFrame:
    """``gwcode, event_year``: when each country first tightened its laws in the analysis years."""
    return tightenings(analysis).groupBy("gwcode").agg(F.min("year").alias("event_year"))


def donor_exits(full: DataFrame, cells: DataFrame) -> DataFrame:
    """How many of a donor's recipients still get its aid in the years after they tightened their laws.

    ``n_left`` counts those that got aid neither in that year nor later, so a
    pause is not an exit. Only years with a panel row count.
    """
    events = materialize(event_years(analysis_panel(full)))
    gave = materialize(cells.where("recipient_gwcode is not null and year is not null")
                       .groupBy("donor_iso3", F.col("recipient_gwcode").alias("gwcode"), "year")
                       .agg(F.sum("commitment").alias("given")).where("given > 0").join(events, "gwcode"))
    since = F.col("year") - F.col("event_year")
    related = (gave.groupBy("donor_iso3", "gwcode")
               .agg(F.max(since.between(-RELATED_YEARS, -1)).alias("related"), F.max("year").alias("last_year"))
               .where("related"))
    followed = (full.select("gwcode", "year").join(events, "gwcode").withColumn("relative_year", since)
                .where(F.col("relative_year").between(0, FOLLOWED_YEARS)))
    giving = gave.select("donor_iso3", "gwcode", "year", F.lit(True).alias("giving"))
    return (related.join(followed, "gwcode").join(giving, ["donor_iso3", "gwcode", "year"], "left")
            .groupBy("donor_iso3", "relative_year")
            .agg(F.count("*").alias("n_relationships"), F.count("giving").alias("n_giving"),
                 F.count_if(F.col("last_year") < F.col("year")).alias("n_left")))


def law_conflict_overlap(restrictions: DataFrame, conflict_sides: DataFrame) -> DataFrame:
    """Every spell of tight laws with every internal conflict that it shares a year with."""
    law = spells(restrictions.where(F.col("gwcode").isNotNull() & (F.col("barriers_total") >= TIGHT_LAWS)),
                 ["gwcode"], first="law_from", last="law_to")
    fights = spells(conflict_sides.where((F.col("type_of_conflict") == INTERNAL_CONFLICT_TYPE) & F.col("gwcode").isNotNull())
                    .withColumn("gwcode", F.col("gwcode").cast("bigint")),
                    ["gwcode", "conflict_id"], first="conflict_from", last="conflict_to")
    begin, end = F.greatest("law_from", "conflict_from"), F.least("law_to", "conflict_to")
    return (law.join(fights, "gwcode").where(begin <= end)
            .select("gwcode", "conflict_id", "law_from", "law_to", "conflict_from", "conflict_to",
                    (end - begin + 1).alias("overlap_years"),
                    F.when(F.col("law_from") < F.col("conflict_from"), "law")
                    .when(F.col("law_from") > F.col("conflict_from"), "conflict").otherwise("same").alias("began_first")))
