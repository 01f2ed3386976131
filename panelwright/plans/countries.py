"""Country identity: spines, successor chains, code audits and the panel skeleton.

The country dictionary is a dimension of a few hundred rows; everything
derived from it stays small and is broadcast behind a size check. Fact-side
inputs (the law survey, the governance table) are reduced to distinct codes
before they meet the dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import is_true
from panelwright.operators.keys import bounded_broadcast, match_names, recode, translate_codes
from panelwright.operators.panel import assert_unique, period_spine
from panelwright.sources.tables import LAW_ITEMS

SPINE_FIRST_YEAR = 1980
SPINE_LAST_YEAR = 2024

# States left out of the panel besides microstates: East Germany, South Yemen,
# Taiwan, the Bahamas, Belize and Brunei.
SKELETON_DROPPED = [265, 680, 713, 31, 80, 835]

# Merges applied to the spine: Czechoslovakia continues as Czechia, and
# Yugoslavia / Serbia and Montenegro continue as Serbia (after its duplicate
# 2006 row is dropped).
SKELETON_RECODES = {315: 316, 340: 345}

# Law-survey codes (COW scheme) whose panel code is fixed by hand: Yemen,
# Vietnam (both codes), Serbia, Kosovo, Montenegro and Czechia.
LAW_CODE_OVERRIDES = {679: 678, 818: 816, 816: 816, 342: 345, 341: 347, 348: 341, 315: 316}

# Law-survey code dropped from the survey (a country with almost no answers).
LAW_DROPPED_CODE = 483
LAW_REPAIR_YEAR = 2023

IDENTIFIER_COLUMNS = ["cowcode", "country", "iso2", "iso3", "un", "region",
                      "un_region", "un_subregion"]


def spine(country_codes: DataFrame, lo: int = SPINE_FIRST_YEAR,
          hi: int = SPINE_LAST_YEAR) -> DataFrame:
    return period_spine(country_codes, lo, hi)


def successor_closure(country_codes: DataFrame) -> DataFrame:
    """Final successor of every succeeded state, by link doubling.

    Each round joins the link table with itself, so a chain of n links is
    resolved in about log2(n) rounds. Rounds stop when no row points at a code
    that has a successor of its own; a chain still open after more rounds than
    there are links can only be a cycle, and the job fails. The link table has
    one row per succeeded country and is broadcast behind a size check.
    """
    links = bounded_broadcast(country_codes.where(F.col("successor_gwcode").isNotNull())
                              .select("gwcode", F.col("successor_gwcode").alias("nxt")))
    has_next = bounded_broadcast(links.select(F.col("gwcode").alias("_has_next")))
    n_links = links.count()
    state = links.select("gwcode", F.col("nxt").alias("final"), F.lit(1).alias("steps"))
    span = 1
    while state.join(has_next, F.col("final") == F.col("_has_next"), "left_semi").count():
        if span > n_links:
            raise ValueError("successor links form a cycle")
        # The state has one row per succeeded country, like the link table.
        hop = bounded_broadcast(state.select(F.col("gwcode").alias("_g"),
                                             F.col("final").alias("_f"),
                                             F.col("steps").alias("_s")))
        state = (state.join(hop, F.col("final") == F.col("_g"), "left")
                 .select("gwcode", F.coalesce("_f", "final").alias("final"),
                         (F.col("steps") + F.coalesce("_s", F.lit(0))).alias("steps")))
        span *= 2
    return state.select("gwcode", F.col("final").alias("final_gwcode"),
                        F.col("steps").cast("int"))


def code_audit(law_survey: DataFrame, governance: DataFrame,
               country_codes: DataFrame) -> DataFrame:
    """Numeric codes of the law and governance sources against the dictionary."""
    codes = (law_survey.select(F.col("ccode").alias("code"))
             .unionAll(governance.select(F.col("cow_code").alias("code")))
             .where(F.col("code").isNotNull())
             .groupBy("code").agg(F.count("*").alias("n_rows")))
    dic = bounded_broadcast(country_codes.where(F.col("cowcode").isNotNull())
                            .groupBy("cowcode")
                            .agg(F.count("*").cast("int").alias("matches"),
                                 F.min("gwcode").alias("_gw")))
    return (codes.join(dic, F.col("code") == F.col("cowcode"), "left")
            .select("code", "n_rows",
                    F.coalesce("matches", F.lit(0)).cast("int").alias("matches"),
                    F.when(F.col("matches") == 1, F.col("_gw")).cast("bigint").alias("gwcode"),
                    F.when(F.col("matches") == 1, F.lit("matched"))
                    .when(F.col("matches") > 1, F.lit("ambiguous"))
                    .otherwise(F.lit("unmatched")).alias("status")))


def source_names(*named: tuple[DataFrame, str]) -> DataFrame:
    """Distinct non-NULL names drawn from several (frame, column) pairs."""
    parts = [df.select(F.col(c).alias("name")) for df, c in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out.where(F.col("name").isNotNull()).distinct()


def name_matches(names: DataFrame, country_codes: DataFrame) -> DataFrame:
    return match_names(names, "name", country_codes).select(
        "name", "n_matches", F.col("gwcode").cast("bigint"))


def exclusion_set(country_codes: DataFrame) -> DataFrame:
    """Long-standing democracies that are not microstates."""
    return (country_codes.where(is_true(F.col("established_democracy"))
                                & ~is_true(F.col("microstate")))
            .select("gwcode", "iso3", "country_name"))


def law_source(law_survey: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Cleans the raw law survey and adds the panel code.

    A latest-year row is a typo when every other row of the same country name
    carries one code and it carries another; it then takes that code. For a
    row with code x this holds exactly when x occurs once for the name and the
    name has two distinct codes. The per-name statistics are windows over the
    country name, a key with a few dozen rows each.
    """
    rows = law_survey.where(F.col("ccode").isNotNull() & (F.col("ccode") != LAW_DROPPED_CODE))
    by_name = Window.partitionBy("country")
    by_name_code = Window.partitionBy("country", "ccode")
    codes = F.array_sort(F.collect_set("ccode").over(by_name))
    other_code = F.when(codes[0] == F.col("ccode"), codes[1]).otherwise(codes[0])
    typo = (is_true(F.col("year") == LAW_REPAIR_YEAR)
            & (F.count(F.lit(1)).over(by_name_code) == 1)
            & (F.size(codes) == 2))
    repaired = rows.withColumn("ccode", F.when(typo, other_code).otherwise(F.col("ccode")))
    out = translate_codes(repaired, "ccode", country_codes, "cowcode", "gwcode", "gwcode",
                          overrides=LAW_CODE_OVERRIDES)
    return out.select("ccode", "country", "year", *LAW_ITEMS, "gwcode")


def _country_years(cc: DataFrame) -> DataFrame:
    """``gwcode, year`` of all countries but microstates and dropped codes."""
    micro = cc.where(is_true(F.col("microstate"))).select("gwcode")
    return (spine(cc)
            .join(bounded_broadcast(micro), "gwcode", "left_anti")
            .where(~F.col("gwcode").isin(SKELETON_DROPPED))
            .where(~((F.col("gwcode") == 340) & (F.col("year") == 2006)))
            .withColumn("gwcode", recode("gwcode", SKELETON_RECODES).cast("bigint")))


def _identified(rows: DataFrame, cc: DataFrame, what: str) -> DataFrame:
    ids = bounded_broadcast(cc.select("gwcode", "cowcode", F.col("country_name").alias("country"),
                                      "iso2", "iso3", "un", "region", "un_region",
                                      "un_subregion"))
    out = (rows.join(ids, "gwcode", "left")
           .select("gwcode", F.col("year").cast("int"),
                   (F.col("year") - 2000).cast("int").alias("year_c"), *IDENTIFIER_COLUMNS))
    return assert_unique(out, ["gwcode", "year"], what)


def world_skeleton(country_codes: DataFrame) -> DataFrame:
    """The country-years of all countries, with identifiers."""
    return _identified(_country_years(country_codes), country_codes, "world skeleton")


def panel_skeleton(country_codes: DataFrame, law: DataFrame) -> DataFrame:
    """The country-years the analysis panel must have, with identifiers."""
    law_codes = law.where(F.col("gwcode").isNotNull()).select("gwcode").distinct()
    kept = (_country_years(country_codes).join(law_codes, "gwcode", "left_semi")
            .join(bounded_broadcast(exclusion_set(country_codes).select("gwcode")), "gwcode", "left_anti"))
    return _identified(kept, country_codes, "panel skeleton")


def skeleton_lookup(skeleton: DataFrame) -> DataFrame:
    return (skeleton.groupBy("gwcode")
            .agg(*[F.first(c, ignorenulls=True).alias(c) for c in IDENTIFIER_COLUMNS],
                 F.count("*").alias("years_included")))
