"""Economy and population: indicator feed, population sheet and real GDP.

All three sources are at area-year (or area-year-item) grain. Long tables are
turned wide with one conditional aggregate over declared codes, so the output
schema is fixed and no extra job is run to discover pivot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.columns import lenient_double, lenient_int, ratio
from panelwright.operators.keys import bounded_broadcast, match_names, unique_code_map
from panelwright.operators.panel import base_period_value, fail_when, patch_values
from panelwright.operators.series import trend_at
from panelwright.sources.files import scan_sheet_export

# Indicator codes of the landed feed and the column each becomes.
INDICATOR_COLUMNS = {
    "gdp_percap": "NY.GDP.PCAP.PP.KD",
    "gdp": "NY.GDP.MKTP.PP.KD",
    "trade_pct_gdp": "NE.TRD.GNFS.ZS",
    "population": "SP.POP.TOTL",
    "infant_mortality": "SP.DYN.IMRT.IN",
    "life_expectancy": "SP.DYN.LE00.IN",
}
DEVELOPMENT_COLUMNS = ["population", "infant_mortality", "life_expectancy"]
FEED_FIRST_YEAR, FEED_LAST_YEAR = 1980, 2025

# A country whose feed rows carry a blank region and no income group.
FEED_PATCH_GWCODE = 343
FEED_PATCH = {"region": "Europe & Central Asia", "income": "Upper middle income"}

# Positional columns of the population sheet export.
SHEET_COLUMNS = ["row_index", "variant", "area", "notes", "location_code", "iso3", "iso2",
                 "area_type", "parent_code", "year", "population_k", "infant_mortality",
                 "life_expectancy"]
SHEET_INTEGER = {"row_index", "location_code", "parent_code"}
SHEET_DECIMAL = {"population_k", "infant_mortality", "life_expectancy"}

# The country missing from the population sheet, taken from the indicator
# feed instead, and the span and target year of its extrapolated values.
FEED_COUNTRY_GWCODE = 347
TREND_FIRST_YEAR, TREND_YEAR = 2008, 2024
LINEAR_SKIP_YEARS = [2020, 2021]

# National-accounts items kept, and the base year of real GDP.
GDP_ITEMS = {
    "gdp": "Gross Domestic Product (GDP)",
    "exports": "Exports of goods and services",
    "imports": "Imports of goods and services",
}
GDP_BASE_YEAR = 2023
FORMER_PREFIX = "Former "


# -- indicator feed --------------------------------------------------------------

def indicator_wide(feed: DataFrame) -> DataFrame:
    ind = F.col("indicator")
    return (feed.groupBy("iso2c", "year")
            .agg(F.first("country", ignorenulls=True).alias("country"),
                 F.first("region", ignorenulls=True).alias("region"),
                 F.first("income", ignorenulls=True).alias("income"),
                 *[F.max(F.when(ind == code, F.col("value"))).alias(name)
                   for name, code in INDICATOR_COLUMNS.items()]))


def development_indicators(feed: DataFrame, skeleton: DataFrame,
                           country_codes: DataFrame) -> DataFrame:
    iso2 = skeleton.select("iso2").where(F.col("iso2").isNotNull()).distinct()
    rows = (feed.where(F.col("year").between(FEED_FIRST_YEAR, FEED_LAST_YEAR))
            .join(iso2, F.col("iso2c") == F.col("iso2"), "left_semi"))
    wide = indicator_wide(rows)
    gw = bounded_broadcast(unique_code_map(country_codes, "iso2", "gwcode"))
    out = wide.join(gw, F.col("iso2c") == F.col("_from"), "left").withColumn("gwcode", F.col("_to"))
    for column, value in FEED_PATCH.items():
        out = patch_values(out, column, [(F.col("gwcode") == FEED_PATCH_GWCODE, value)])
    return out.select("country", F.col("gwcode").cast("bigint"), "year", "region", "income",
                      *DEVELOPMENT_COLUMNS)


# -- population sheet ------------------------------------------------------------

def parse_population_sheet(sheet: DataFrame) -> DataFrame:
    """Typed data rows of the positional sheet: rows whose first cell is an
    integer (the preamble and the 'Index' header row are text)."""
    raw = [f"col_{i:02d}" for i in range(1, 14)]
    cols = []
    for src, name in zip(raw, SHEET_COLUMNS):
        if name in SHEET_INTEGER:
            cols.append(lenient_int(src).alias(name))
        elif name == "year":
            cols.append(lenient_int(src).cast("int").alias(name))
        elif name in SHEET_DECIMAL:
            cols.append(lenient_double(src).alias(name))
        else:
            cols.append(F.col(src).alias(name))
    return sheet.where(lenient_int("col_01").isNotNull()).select(*cols)


# Where the exported population sheet has its values. The headers of the last two go on.
EXPORT_HEADERS = {
    "country": "Region, subregion, country or area *", "un_code": "Location code", "year": "Year",
    "population_k": "Total Population, as of 1 July (thousands)"}
EXPORT_BEGINNINGS = {
    "infant_mortality": "Infant Mortality Rate", "life_expectancy": "Life Expectancy at Birth"}


def population_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed population rows from the sheet's CSV export; malformed numbers are NULL."""
    cells = scan_sheet_export(spark, path, EXPORT_HEADERS, EXPORT_BEGINNINGS)
    return cells.select("country", lenient_int("un_code").alias("un_code"), lenient_int("year").cast("int").alias("year"),
                        *[lenient_double(c).alias(c) for c in ("population_k", "infant_mortality", "life_expectancy")])


def feed_trend_fill(dev: DataFrame, last_year: int | None = TREND_YEAR) -> DataFrame:
    """2024 infant mortality (quadratic trend) and life expectancy (linear
    trend without the pandemic years) per country, fitted to the years from
    2008 to ``last_year`` (None: to the end of the data)."""
    rows = dev.where((F.col("year") >= TREND_FIRST_YEAR) & F.col("gwcode").isNotNull())
    if last_year is not None:
        rows = rows.where(F.col("year") <= last_year)
    quad = trend_at(rows, "gwcode", "year", "infant_mortality", TREND_YEAR, 2, prefix="im_")
    lin = trend_at(rows, "gwcode", "year", "life_expectancy", TREND_YEAR, 1,
                   where=~F.col("year").isin(LINEAR_SKIP_YEARS), prefix="le_")
    ids = rows.select("gwcode").distinct()
    return (ids.join(quad, "gwcode", "left").join(lin, "gwcode", "left")
            .select("gwcode", F.col("im_pred").alias("infant_mortality_2024"),
                    F.col("le_pred").alias("life_expectancy_2024"),
                    F.coalesce("im_n", F.lit(0)).alias("n_infant"),
                    F.coalesce("le_n", F.lit(0)).alias("n_life")))


def population_series(sheet: DataFrame, dev: DataFrame, skeleton: DataFrame,
                      country_codes: DataFrame, keep_observed: bool = False) -> DataFrame:
    """Population, infant mortality and life expectancy per country-year.

    Sheet rows that repeat a country-year with the same figures count once;
    different figures for one country-year all stay, for the panel to reject.
    One country comes from the indicator feed. Its last year is extrapolated
    from its own trend, even where the feed has a value; with ``keep_observed``
    only missing values are.
    """
    parsed = parse_population_sheet(sheet)
    un = skeleton.select("un").where(F.col("un").isNotNull()).distinct()
    gw = bounded_broadcast(unique_code_map(country_codes, "un", "gwcode"))
    from_sheet = (parsed.join(un, F.col("location_code") == F.col("un"), "left_semi")
                  .join(gw, F.col("location_code") == F.col("_from"), "left")
                  .select(F.col("_to").cast("bigint").alias("gwcode"), "year",
                          (F.col("population_k") * 1000).alias("population"),
                          "infant_mortality", "life_expectancy")
                  .distinct())
    feed_rows = dev.where((F.col("gwcode") == FEED_COUNTRY_GWCODE)
                          & (F.col("year") >= TREND_FIRST_YEAR))
    fits = feed_trend_fill(feed_rows, last_year=None)
    extrapolated = {}
    for c in ("infant_mortality", "life_expectancy"):
        trend = F.coalesce(c, f"{c}_2024") if keep_observed else F.col(f"{c}_2024")
        extrapolated[c] = F.when(F.col("year") == TREND_YEAR, trend).otherwise(F.col(c))
    from_feed = (feed_rows.join(fits, "gwcode", "left")
                 .select("gwcode", "year", "population", *[v.alias(c) for c, v in extrapolated.items()]))
    return from_sheet.unionByName(from_feed)


# -- national accounts -----------------------------------------------------------

def gdp_rows(constant: DataFrame, current: DataFrame, country_codes: DataFrame,
             lookup: DataFrame) -> DataFrame:
    """Both price bases stacked, restricted to the kept items, with gwcode.

    Names are matched once per distinct name; the match key is the country's
    iso3, which the skeleton lookup turns into the panel code.
    """
    stacked = (constant.withColumn("basis", F.lit("constant"))
               .unionByName(current.withColumn("basis", F.lit("current")))
               .where(F.col("item").isin(list(GDP_ITEMS.values())))
               .withColumn("_name", F.regexp_replace("country_or_area", f"^{FORMER_PREFIX}", "")))
    matched = match_names(stacked.select("_name"), "_name", country_codes, key_col="iso3")
    iso_to_gw = lookup.select(F.col("iso3").alias("_iso3"), F.col("gwcode").alias("_gw"))
    return (stacked.join(matched, "_name", "left")
            .join(iso_to_gw, F.col("iso3") == F.col("_iso3"), "left")
            .where(F.col("_gw").isNotNull())
            .select(F.col("_gw").alias("gwcode"), "year", "item", "basis", "value",
                    "country_or_area"))


def gdp_duplicate_cells(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("gwcode", "year", "item", "basis")
            .agg(F.count("*").alias("copies"),
                 F.array_sort(F.collect_set("country_or_area")).alias("names"))
            .where(F.col("copies") > 1))


def real_gdp(rows: DataFrame) -> DataFrame:
    """GDP in base-year prices and trade openness per country-year.

    The pivot to (item, basis) cells and the repeated-cell check are one
    aggregate: each cell counts its rows and the job fails on a count above 1.
    """
    cells = {"gdp_current": ("gdp", "current"), "gdp_constant": ("gdp", "constant"),
             "exports_current": ("exports", "current"), "imports_current": ("imports", "current")}
    all_cells = {f"{k}_{b}": (k, b) for k in GDP_ITEMS for b in ("constant", "current")}
    item_of = F.col("item")
    aggs = []
    for name, (key, basis) in all_cells.items():
        hit = (item_of == GDP_ITEMS[key]) & (F.col("basis") == basis)
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"_n_{name}"))
        if name in cells:
            aggs.append(F.max(F.when(hit, F.col("value"))).alias(name))
    wide = rows.groupBy("gwcode", "year").agg(*aggs)
    repeated = F.greatest(*[F.col(f"_n_{n}") for n in all_cells]) > 1
    wide = fail_when(wide, repeated,
                     F.concat(F.lit("national accounts: repeated cell for gwcode "),
                              F.col("gwcode").cast("string"), F.lit(" year "),
                              F.col("year").cast("string")))
    deflator = ratio("gdp_current", "gdp_constant") * F.lit(100.0)
    base = base_period_value("_deflator", "gwcode", "year", GDP_BASE_YEAR)
    return (wide.withColumn("_deflator", deflator)
            .withColumn("_base", base)
            .select("gwcode", "year",
                    ratio(F.col("imports_current") + F.col("exports_current"),
                          F.col("gdp_current")).alias("un_trade_pct_gdp"),
                    ratio(F.col("gdp_current"), ratio("_deflator", "_base")).alias("un_gdp")))
