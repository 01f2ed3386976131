"""The country-year analysis panel and the reports and models built on it.

Every source is brought to (gwcode, year) grain before it meets the spine, so
the panel joins are between tables of at most one row per country-year
(countries x years, a few thousand rows whatever the size of the activity
data). Spark broadcasts them; the only heavy work is the aid roll-up, one
conditional aggregate over the activity table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.columns import log1p_or_null, log_or_null, ratio, safe_share
from panelwright.operators.panel import assert_unique, coverage_flag, exclude_periods, patch_values
from panelwright.operators.reshape import to_long
from panelwright.operators.series import rolling_any, rolling_sum_at_least
from panelwright.plans import aid, countries, economy, governance, laws, shocks
from panelwright.session import materialize
from panelwright.sources.tables import Sources

ANALYSIS_FIRST_YEAR, ANALYSIS_END_YEAR = 1990, 2024
POST_COLD_WAR_YEAR = 1990

# Coverage of the law survey: years with data, except the listed countries
# before their first surveyed year (Serbia, Czechia, Russia).
LAW_YEARS = (1990, 2026)
LAW_LATE_STARTS = {345: 2005, 316: 1992, 365: 1991}

# Serbia rows before it became a separate state are dropped after the rolling
# flags are computed, and its name is fixed.
SERBIA_GWCODE, SERBIA_FIRST_YEAR, SERBIA_NAME = 345, 2006, "Serbia"

ROLLING_ROWS = 5
DISASTER_COUNT_THRESHOLD = 5

ODA_COLUMNS = ["total_oda", "oda_contentious_high", "oda_contentious_low", "oda_cso_total",
               "oda_cso_unspecified", "oda_cso_international", "oda_cso_donor",
               "oda_cso_developing"]

# Shares of all aid, and the sums that each puts above the line. Aid through
# donor-country NGOs counts as domestic and as foreign; the study keeps that.
AID_SHARES = {
    "prop_contentious": ["oda_contentious_high"],
    "prop_noncontentious": ["oda_contentious_low"],
    "prop_cso": ["oda_cso_total"],
    "prop_cso_int": ["oda_cso_international"],
    "prop_cso_dom": ["oda_cso_donor"],
    "prop_cso_foreign": ["oda_cso_international", "oda_cso_donor"],
}


@dataclass(frozen=True)
class Definitions:
    """What can be defined in more than one way; the defaults are the study's."""
    total_through_cso: bool = False     # ``oda_cso_total``: aid through civil society, not outside it
    keep_observed: bool = False         # extrapolate population figures only where they are missing
    shares: Mapping[str, list[str]] = field(default_factory=dict)   # changes to ``AID_SHARES``


STUDY = Definitions()


@dataclass
class PanelInputs:
    """The country-year tables the panel is assembled from."""
    skeleton: DataFrame
    real_gdp: DataFrame
    population: DataFrame
    restrictions: DataFrame
    aid_rollup: DataFrame
    governance: DataFrame
    conflicts: DataFrame
    disasters: DataFrame


def build_inputs(s: Sources, parallel: int = 4, tidy: DataFrame | None = None,
                 definitions: Definitions = STUDY) -> PanelInputs:
    """Computes every panel input once.

    Each input is at country-year grain and feeds several later stages, so it
    is materialized to the shared checkpoint folder as soon as it is built:
    the panel plan then joins eight small stored tables instead of repeating
    the stages that produced them, and a lost executor does not send the job
    back to the raw sources. The law table and the skeleton come first (the
    others read them); the remaining stages are independent and are submitted
    as concurrent Spark jobs from ``parallel`` threads, so small stages share
    the cluster instead of running one after another. ``tidy`` is the stored
    tidy aid table or its yearly cells; without it, it is computed here.
    """
    cc = s.country_codes
    law = materialize(countries.law_source(s.law_survey, cc))
    skeleton = materialize(countries.panel_skeleton(cc, law))
    lookup = countries.skeleton_lookup(skeleton)
    dev = economy.development_indicators(s.indicator_feed, skeleton, cc)
    stages = {
        "real_gdp": lambda: economy.real_gdp(economy.gdp_rows(
            s.gdp_constant_prices, s.gdp_current_prices, cc, lookup)),
        "population": lambda: economy.population_series(
            s.population_sheet, dev, skeleton, cc, definitions.keep_observed),
        "restrictions": lambda: laws.restriction_index(law),
        "aid_rollup": lambda: aid.recipient_year_rollup(
            aid.tidy(s.aid_activities, cc) if tidy is None else tidy, definitions.total_through_cso),
        "governance": lambda: governance.indicators(s.governance_scores, cc),
        "conflicts": lambda: shocks.conflict_years(s.armed_conflicts),
        "disasters": lambda: shocks.disaster_years(s.disaster_events, skeleton, cc),
    }
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(lambda build=build: materialize(build()))
                   for name, build in stages.items()}
        built = {name: f.result() for name, f in futures.items()}
    return PanelInputs(skeleton=skeleton, **built)


def aid_panel(p: PanelInputs, definitions: Definitions = STUDY) -> DataFrame:
    """All sources joined onto the spine, with fills, shares, logs and flags.

    Fails if the joins changed the number of spine rows.
    """
    gwy = ["gwcode", "year"]
    rollup = p.aid_rollup.withColumnRenamed("recipient_gwcode", "gwcode")
    df = (p.skeleton
          .join(p.real_gdp, gwy, "left")
          .join(p.population, gwy, "left"))
    df = df.withColumn("gdpcap", ratio("un_gdp", "population"))
    df = df.withColumns({"gdpcap_log": log_or_null("gdpcap"),
                         "population_log": log_or_null("population")})
    df = df.join(p.restrictions, gwy, "left")
    df = df.withColumn("laws", coverage_flag("year", *LAW_YEARS, LAW_LATE_STARTS))
    df = df.join(rollup, gwy, "left").fillna(0.0, subset=ODA_COLUMNS)
    shares = {name: safe_share(reduce(add, map(F.col, parts)), "total_oda")
              for name, parts in (AID_SHARES | dict(definitions.shares)).items()}
    df = df.withColumns(shares | {"oda_per_capita": ratio("total_oda", "population")})
    df = df.withColumns({f"{c}_log": log1p_or_null(c) for c in ODA_COLUMNS + ["oda_per_capita"]})
    df = (df.join(p.governance.where(F.col("gwcode").isNotNull()), gwy, "left")
          .join(p.conflicts.where(F.col("gwcode").isNotNull()), gwy, "left")
          .fillna(False, subset=["internal_conflict"])
          .join(p.disasters, gwy, "left"))
    natural = [c for c in p.disasters.columns if c.startswith("natural_")]
    df = df.fillna(0, subset=natural)
    df = df.withColumns({
        "post_1989": F.col("year") >= POST_COLD_WAR_YEAR,
        "internal_conflict_past_5": rolling_any("internal_conflict", "gwcode", "year",
                                                ROLLING_ROWS),
        "natural_dis_past_5": rolling_sum_at_least("natural_dis_count", "gwcode", "year",
                                                   ROLLING_ROWS, DISASTER_COUNT_THRESHOLD),
    })
    df = exclude_periods(df, [(SERBIA_GWCODE, None, SERBIA_FIRST_YEAR - 1)])
    df = patch_values(df, "country", [(F.col("gwcode") == SERBIA_GWCODE, SERBIA_NAME)])
    # The spine is unique on (gwcode, year) and left joins never drop rows, so
    # the joins kept the spine's row count exactly when the panel is still
    # unique on the key. That check is one window on the panel itself, not a
    # second evaluation of it.
    return assert_unique(df, gwy, "aid panel")


def analysis_panel(panel: DataFrame) -> DataFrame:
    return panel.where((F.col("year") >= ANALYSIS_FIRST_YEAR)
                       & (F.col("year") < ANALYSIS_END_YEAR))


# -- checks and reports ------------------------------------------------------------

def row_check(p: PanelInputs) -> DataFrame:
    """Spine country-years that a source holds more than once."""
    sources = {
        "real_gdp": p.real_gdp, "population_series": p.population,
        "restriction_index": p.restrictions,
        "aid_recipient_year_rollup": p.aid_rollup.withColumnRenamed("recipient_gwcode", "gwcode"),
        "governance_indicators": p.governance, "conflict_years": p.conflicts,
        "disaster_years": p.disasters,
    }
    keys = p.skeleton.select("gwcode", "year")
    parts = [df.select("gwcode", "year").join(keys, ["gwcode", "year"], "left_semi")
             .groupBy("gwcode", "year").count().where(F.col("count") > 1)
             .select(F.lit(name).alias("source"), "gwcode", "year",
                     F.col("count").alias("copies"))
             for name, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lags(panel: DataFrame, analysis: DataFrame) -> DataFrame:
    """Previous calendar year's values, matched on year - 1 (gaps stay NULL)."""
    prev = panel.select(F.col("gwcode").alias("_gw"), (F.col("year") + 1).alias("_yr"),
                        F.col("total_oda").alias("total_oda_lag1"),
                        F.col("barriers_total").alias("barriers_total_lag1"),
                        F.col("v2x_polyarchy").alias("v2x_polyarchy_lag1"))
    return (analysis.select("gwcode", "year")
            .join(prev, (F.col("gwcode") == F.col("_gw")) & (F.col("year") == F.col("_yr")), "left")
            .select("gwcode", "year", "total_oda_lag1", "barriers_total_lag1",
                    "v2x_polyarchy_lag1"))


def coverage_report(analysis: DataFrame) -> DataFrame:
    def share(cond):
        return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))
    return (analysis.groupBy("year")
            .agg(F.count("*").alias("n_rows"),
                 share(F.col("barriers_total").isNotNull()).alias("share_laws"),
                 share(F.col("un_gdp").isNotNull()).alias("share_gdp"),
                 share(F.col("population").isNotNull()).alias("share_population"),
                 share(F.col("v2x_polyarchy").isNotNull()).alias("share_governance"),
                 share(F.col("total_oda") > 0).alias("share_aid")))


def regime_comparison(analysis: DataFrame, regimes: DataFrame) -> DataFrame:
    return (analysis.join(regimes.select("gwcode", "autocracy"), "gwcode", "left")
            .groupBy("autocracy", "year")
            .agg(F.count("*").alias("n_countries"),
                 F.avg("prop_cso").alias("mean_prop_cso"),
                 F.avg("prop_contentious").alias("mean_prop_contentious"),
                 F.avg("total_oda").alias("mean_total_oda")))


def within_fit(analysis: DataFrame, x: str = "barriers_total_std",
               y: str = "total_oda_log") -> DataFrame:
    """Within-country least-squares slope of ``y`` on ``x``.

    Country means are one grouped aggregate joined back (one row per
    country); the slope is a global aggregate of centred products.
    """
    rows = analysis.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select("gwcode", x, y)
    means = rows.groupBy("gwcode").agg(F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    c = rows.join(means, "gwcode").select(
        "gwcode", (F.col(x) - F.col("_mx")).alias("_cx"), (F.col(y) - F.col("_my")).alias("_cy"))
    return c.agg(F.try_divide(F.sum(F.col("_cx") * F.col("_cy")),
                              F.when(F.sum(F.col("_cx") * F.col("_cx")) != 0,
                                     F.sum(F.col("_cx") * F.col("_cx")))).alias("slope"),
                 F.count("*").alias("n_obs"), F.countDistinct("gwcode").alias("n_countries"))


def panel_from_sources(spark: SparkSession, root: str,
                       definitions: Definitions = STUDY) -> tuple[PanelInputs, DataFrame]:
    p = build_inputs(Sources(spark, root), definitions=definitions)
    return p, aid_panel(p, definitions)


def summary_stats(analysis: DataFrame) -> DataFrame:
    """Descriptive statistics of every numeric panel variable.

    The panel is unpivoted to (variable, value) rows and aggregated once per
    variable; identifiers and codes are left out.
    """
    skip = {"gwcode", "year", "year_c", "cowcode", "un"}
    numeric = [f.name for f in analysis.schema.fields
               if f.dataType.typeName() in ("double", "long", "integer") and f.name not in skip]
    long = to_long(analysis.select(*[F.col(c).cast("double") for c in numeric]), [], numeric,
                   "variable", "value")
    return (long.groupBy("variable")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("sd"), F.min("value").alias("min"),
                 F.max("value").alias("max")))
