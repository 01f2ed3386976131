"""Activity-level aid: eligibility, classification, recipients and roll-ups.

The aid activity table is the one fact table that grows with the data, so
every stage here is written to keep Spark's work distributed:

* current versions are found with one shuffle on ``activity_id`` (unique per
  activity, so the hot recipient does not create a hot partition);
* recipient names are matched once per distinct (code, name) pair and the
  small result is joined back; AQE broadcasts it once its runtime size is
  known, so the recipient that holds a tenth of all rows never lands in one
  sort-merge partition;
* every roll-up is one conditional aggregate, so Spark combines map-side
  before the shuffle and a hot group costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import (contains_folded, ends_with_literal,
                                           in_range, is_true, not_in_or_null,
                                           safe_share)
from panelwright.operators.aggregate import conditional_sums, sum_or_zero
from panelwright.operators.keys import bounded_broadcast, match_names
from panelwright.operators.panel import fail_when
from panelwright.operators.versions import latest_version
from panelwright.session import materialize

# Purpose codes that are not aid to a country: administrative costs of donors,
# refugees in donor countries, and promotion of development awareness.
EXCLUDED_PURPOSES = [91010, 93010, 93011, 93012, 93013, 93014, 93015, 93016,
                     93017, 93018, 99820]

# Sector bands: lower bound of the three-digit sector code and band name. A
# code belongs to the band with the greatest lower bound not above it.
SECTOR_BANDS = [
    (100, "social"), (200, "economic"), (300, "production"), (400, "multisector"),
    (500, "commodity"), (600, "debt"), (700, "humanitarian"),
    (910, "administrative"), (930, "refugees"), (998, "unspecified"),
]

# Sectors whose aid counts as contentious: government and civil society (151)
# and conflict, peace and security (152).
CONTENTIOUS_SECTORS = [151, 152]

CSO_CHANNELS = ["cso_unspecified", "cso_international", "cso_donor", "cso_developing"]

TIDY_COLUMNS = ["activity_id", "year", "donor_iso3", "donor_name", "recipient_iso3",
                "recipient_gwcode", "recipient_name", "commitment", "contentious",
                "sector_grouping", "sector_code", "cso_flow", "cso_channels",
                "channel_code", "aid_t"]


# -- expressions ---------------------------------------------------------------

def eligibility(aid_t: str = "aid_t") -> Column:
    """Bilateral ODA to a single recipient country (NULL codes fail)."""
    return (
        is_true(F.col("category") == 10)
        & is_true(F.col("bi_multi") == 1)
        & is_true(~ends_with_literal("de_recipientcode", "_X"))
        & is_true(~contains_folded("recipient_name", "unspecified"))
        & is_true(~contains_folded("recipient_name", "regional"))
        & not_in_or_null("initial_report", [5, 9])
        & (F.col(aid_t).isNull() | ~F.col(aid_t).rlike("^[EGH]"))
        & not_in_or_null("purpose_code", EXCLUDED_PURPOSES)
    )


def sector_band(code: Column | str, bands=SECTOR_BANDS) -> Column:
    """Band with the greatest lower bound not above ``code``; NULL below the first."""
    code = F.col(code) if isinstance(code, str) else code
    out = F.lit(None).cast("string")
    for lower, label in bands:
        out = F.when(code >= F.lit(lower), F.lit(label)).otherwise(out)
    return out


def classification_columns() -> dict[str, Column]:
    channel = F.col("channel_code")
    b01 = is_true(F.col("aid_t") == "B01")
    return {
        "commitment": F.col("usd_commitment_defl") * F.lit(1e6),
        "contentious": F.when(is_true(F.col("sector_code").isin(CONTENTIOUS_SECTORS)),
                              F.lit("high")).otherwise(F.lit("low")),
        "cso_flow": b01 | is_true(in_range(channel, 20000, 30000)),
        "cso_channels": (F.when(is_true(channel == 20000) | b01, F.lit("cso_unspecified"))
                         .when(in_range(channel, 21000, 22000), F.lit("cso_international"))
                         .when(in_range(channel, 22000, 23000), F.lit("cso_donor"))
                         .when(in_range(channel, 23000, 24000), F.lit("cso_developing"))),
        "sector_grouping": sector_band("sector_code"),
    }


# -- stages --------------------------------------------------------------------

# Columns the eligibility rules and the tidy table read; the long free-text
# columns are left out of the version shuffle when they are not needed.
RULE_AND_TIDY_COLUMNS = ["activity_id", "reported_at", "year", "de_donorcode", "donor_name",
                         "de_recipientcode", "recipient_name", "category", "bi_multi",
                         "initial_report", "aid_t", "purpose_code", "sector_code",
                         "channel_code", "usd_commitment_defl"]


NAME_COLUMNS = ["de_recipientcode", "recipient_name"]


def current_versions(aid: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest published version of every activity, repeats counted once."""
    return latest_version(aid, "activity_id", "reported_at", columns)


def eligible(aid: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current versions that pass the eligibility rules.

    The rules are tested before the version shuffle, so an ineligible version
    takes part in it with its key and time only and carries no text. ``columns``
    limits what the result holds; the default is every column.
    """
    carried = [c for c in aid.columns if c != "activity_id" and (columns is None or c in columns)]
    current = F.max_by(F.when(eligibility(), F.struct(*carried)), "reported_at")
    return (aid.groupBy("activity_id").agg(current.alias("_v")).where(F.col("_v").isNotNull())
            .select(*[F.col(c) if c == "activity_id" else F.col(f"_v.{c}").alias(c)
                      for c in aid.columns if c == "activity_id" or c in carried]))


def classify(eligible_rows: DataFrame) -> DataFrame:
    return eligible_rows.withColumns(classification_columns())


def recipient_map(eligible_rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """One row per recipient code with the panel country code it resolves to.

    Each distinct (code, name) pair is resolved by the unique name pattern
    that matches, else by the exact name of a microstate. A code whose names
    resolve to two different countries stops the job.
    """
    pairs = eligible_rows.select("de_recipientcode", "recipient_name").distinct()
    by_pattern = match_names(pairs, "recipient_name", country_codes)
    micro = bounded_broadcast(
        country_codes.where(is_true(F.col("microstate")))
        .groupBy(F.col("country_name").alias("_micro_name"))
        .agg(F.count("*").alias("_n"), F.min("gwcode").alias("_micro_gw"))
        .where(F.col("_n") == 1).drop("_n"))
    resolved = (pairs.join(by_pattern, "recipient_name", "left")
                .join(micro, F.col("recipient_name") == F.col("_micro_name"), "left")
                .select("de_recipientcode",
                        F.coalesce(F.col("gwcode"), F.col("_micro_gw")).alias("gw")))
    per_code = (resolved.groupBy("de_recipientcode")
                .agg(F.min("gw").alias("recipient_gwcode"), F.max("gw").alias("_max_gw")))
    checked = fail_when(
        per_code, F.col("recipient_gwcode") != F.col("_max_gw"),
        F.concat(F.lit("recipient code resolves to two countries: "),
                 F.col("de_recipientcode")))
    return checked.select("de_recipientcode", F.col("recipient_gwcode").cast("bigint"))


def with_recipient(rows: DataFrame, country_codes: DataFrame, code_col: str,
                   names: DataFrame | None = None) -> DataFrame:
    """Adds ``recipient_gwcode`` to rows with ``code_col`` and ``recipient_name``.

    The map has one row per recipient code. It is stored first, so that its
    size is known when the join is planned and the rows, of which one recipient
    may hold a large share, are not shuffled on the code. ``names`` gives the
    same ``NAME_COLUMNS`` as the rows in a cheaper way.
    """
    if names is None:
        names = rows.select(F.col(code_col).alias("de_recipientcode"), "recipient_name")
    codes = materialize(recipient_map(names, country_codes)).withColumnRenamed("de_recipientcode", code_col)
    return rows.join(codes, code_col, "left")


def tidy(aid: DataFrame, country_codes: DataFrame) -> DataFrame:
    """The tidy activity table: one classified row per eligible activity.

    Nothing of the size of the activities is stored: the table is computed
    where it is used. Jobs that need it several times write it first. The
    recipients' names are read in a pass of their own that carries nothing else.
    """
    rows = classify(eligible(aid, RULE_AND_TIDY_COLUMNS))
    return (with_recipient(rows, country_codes, "de_recipientcode", eligible(aid, NAME_COLUMNS))
            .select("activity_id", "year", F.col("de_donorcode").alias("donor_iso3"),
                    "donor_name", F.col("de_recipientcode").alias("recipient_iso3"),
                    "recipient_gwcode", "recipient_name", "commitment", "contentious",
                    "sector_grouping", "sector_code", "cso_flow", "cso_channels",
                    "channel_code", "aid_t"))


def vintages(aid: DataFrame) -> DataFrame:
    """Aid per recipient code and year as it stood at the end of every publication year.

    A version counts from the year it was published until the year before the
    activity's next one. Activities are summed per such span first, so only
    totals are repeated for the years of a span, never activities.
    """
    published = F.year("reported_at")
    ok = F.coalesce(eligibility(), F.lit(False))
    amount = F.col("usd_commitment_defl") * F.lit(1e6)
    yearly = (aid.groupBy("activity_id", published.alias("start"))
              .agg(F.max_by(F.struct(ok.alias("ok"), "de_recipientcode", "year", amount.alias("amount")),
                            "reported_at").alias("v")))
    following = F.lead("start").over(Window.partitionBy("activity_id").orderBy("start"))
    spans = (yearly.withColumn("end", following).where("v.ok")
             .groupBy("start", "end", "v.de_recipientcode", "v.year")
             .agg(F.count("*").alias("n"), F.sum("v.amount").alias("amount")))
    years = aid.groupBy(published.alias("vintage")).agg(F.count("*").alias("_n")).select("vintage")
    return (spans.join(F.broadcast(years), (F.col("vintage") >= F.col("start"))
                       & (F.col("end").isNull() | (F.col("vintage") < F.col("end"))))
            .groupBy("vintage", "de_recipientcode", "year")
            .agg(F.sum("n").alias("n_activities"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_commitment")))


def unmatched_recipients(tidy_rows: DataFrame) -> DataFrame:
    """Eligible aid whose recipient code did not resolve, per code and name as stored."""
    return (tidy_rows.where(F.col("recipient_gwcode").isNull())
            .groupBy(F.col("recipient_iso3").alias("de_recipientcode"), "recipient_name")
            .agg(F.count("*").alias("n_activities"),
                 sum_or_zero("commitment").alias("total_commitment")))


# -- roll-ups over the tidy table ----------------------------------------------

def _resolved(t: DataFrame) -> DataFrame:
    return t.where(F.col("recipient_gwcode").isNotNull() & F.col("year").isNotNull())


def recipient_year_rollup(t: DataFrame, total_through_cso: bool = False) -> DataFrame:
    """Aid per recipient country and year in one conditional aggregate.

    ``oda_cso_total`` sums aid whose ``cso_flow`` is false: the panel keeps
    that definition, so shares built from it measure aid outside civil
    society. With ``total_through_cso`` it sums the aid to and through civil
    society instead.
    """
    c = F.col("commitment")
    return (_resolved(t).groupBy("recipient_gwcode", "year")
            .agg(sum_or_zero(c).alias("total_oda"),
                 *conditional_sums(c, "contentious", {"oda_contentious_high": "high",
                                                       "oda_contentious_low": "low"}),
                 sum_or_zero(c, F.col("cso_flow") == total_through_cso).alias("oda_cso_total"),
                 *conditional_sums(c, "cso_channels",
                                   {f"oda_{k}": k for k in CSO_CHANNELS})))


def yearly_cells(t: DataFrame) -> DataFrame:
    """Commitments summed per donor, recipient, year and class of aid.

    Has the columns that the sums of roll-ups read, and ``n_activities``, so a
    job that needs several of them goes through the activities once. Its size
    depends on how many countries and years there are, not on the activities.
    """
    return (t.groupBy("donor_iso3", "recipient_gwcode", "year", "contentious", "cso_flow", "cso_channels")
            .agg(F.count("*").alias("n_activities"), F.sum("commitment").alias("commitment")))


def donor_recipient_flows(t: DataFrame) -> DataFrame:
    c = F.col("commitment")
    return (_resolved(t).groupBy("donor_iso3", "recipient_gwcode", "year")
            .agg(F.count("*").alias("n_activities"),
                 sum_or_zero(c).alias("total_commitment"),
                 sum_or_zero(c, F.col("cso_flow")).alias("cso_commitment")))


def sector_year_totals(t: DataFrame) -> DataFrame:
    c = F.col("commitment")
    return (t.where(F.col("year").isNotNull()).groupBy("sector_grouping", "year")
            .agg(F.count("*").alias("n_activities"),
                 sum_or_zero(c).alias("total_commitment"),
                 sum_or_zero(c, F.col("contentious") == "high").alias("high_commitment")))


def top_donors(t: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest donors per recipient-year.

    Donor totals are aggregated first (map-side combined), so the ranking
    window only sees one row per donor and recipient-year.
    """
    per_donor = (_resolved(t).groupBy("recipient_gwcode", "year", "donor_iso3")
                 .agg(sum_or_zero("commitment").alias("donor_commitment")))
    w = Window.partitionBy("recipient_gwcode", "year").orderBy(
        F.col("donor_commitment").desc(), F.col("donor_iso3").asc())
    return (per_donor.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("recipient_gwcode", "year", F.col("rank").cast("int"), "donor_iso3",
                    "donor_commitment"))


def top_recipients_by_year(rollup: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("year").orderBy(F.col("total_oda").desc(),
                                           F.col("recipient_gwcode").asc())
    return (rollup.select("year", "recipient_gwcode", "total_oda")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "recipient_gwcode", "total_oda"))


def donor_cso_shares(t: DataFrame) -> DataFrame:
    c = F.col("commitment")
    return (t.where(F.col("year").isNotNull()).groupBy("donor_iso3", "year")
            .agg(sum_or_zero(c).alias("total_commitment"),
                 sum_or_zero(c, F.col("cso_flow")).alias("cso_commitment"))
            .withColumn("cso_share", safe_share("cso_commitment", "total_commitment")))


def regional_aid_shares(t: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Aid per region and year. Aid is summed per country first, so the join
    with the region lookup sees one row per country-year, not per activity."""
    c = F.col("commitment")
    per_country = (_resolved(t).groupBy("recipient_gwcode", "year")
                   .agg(sum_or_zero(c).alias("_t"),
                        sum_or_zero(c, F.col("contentious") == "high").alias("_h")))
    regions = bounded_broadcast(country_codes.select(
        F.col("gwcode").alias("recipient_gwcode"), "region"))
    return (per_country.join(regions, "recipient_gwcode")
            .groupBy("region", "year")
            .agg(F.sum("_t").alias("total_oda"), F.sum("_h").alias("oda_contentious_high"))
            .withColumn("prop_contentious", safe_share("oda_contentious_high", "total_oda")))


def late_reports(eligible_rows: DataFrame) -> DataFrame:
    return (eligible_rows.where(F.col("year").isNotNull())
            .withColumn("delay_years", (F.year("reported_at") - F.col("year")).cast("int"))
            .groupBy("year", "delay_years")
            .agg(F.count("*").alias("n_activities"),
                 sum_or_zero(F.col("usd_commitment_defl") * F.lit(1e6)).alias("total_commitment")))


def approx_distinct_donors(t: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct donors per recipient-year.

    The sketch is merged map-side, so a recipient with many rows costs one
    sketch per task. ``rsd`` 0.01 keeps the error well inside 5%.
    """
    return (_resolved(t).groupBy("recipient_gwcode", "year")
            .agg(F.approx_count_distinct("donor_iso3", rsd).cast("double").alias("approx_donors")))


def commitment_quantiles(t: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of activity size per sector band.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error 1/accuracy), so no group is ever sorted in one task.
    """
    rows = t.where(F.col("commitment").isNotNull())
    q = F.percentile_approx("commitment", [0.5, 0.9], accuracy)
    return (rows.groupBy("sector_grouping")
            .agg(F.count("*").alias("n_activities"), q.alias("_q"))
            .select("sector_grouping", "n_activities",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def five_year_sums(rollup: DataFrame, span: int = 5) -> DataFrame:
    """Rolling calendar-year sums per recipient: a range frame over the year,
    so missing years count as zero instead of stretching the window."""
    w = (Window.partitionBy("recipient_gwcode").orderBy("year")
         .rangeBetween(-(span - 1), 0))
    return rollup.select(
        "recipient_gwcode", "year",
        F.sum("total_oda").over(w).alias("oda_5y"),
        F.count(F.lit(1)).over(w).cast("int").alias("years_with_aid"))


# -- raw-table audits ------------------------------------------------------------

def revision_history(aid: DataFrame) -> DataFrame:
    """Activities published in more than one version, with first and last amounts."""
    versions = aid.select("activity_id", "reported_at", "usd_commitment_defl").dropDuplicates(
        ["activity_id", "reported_at"])
    return (versions.groupBy("activity_id")
            .agg(F.count("reported_at").alias("n_versions"),
                 F.min("reported_at").alias("first_reported_at"),
                 F.max("reported_at").alias("last_reported_at"),
                 F.min_by("usd_commitment_defl", "reported_at").alias("first_amount"),
                 F.max_by("usd_commitment_defl", "reported_at").alias("last_amount"))
            .where(F.col("n_versions") >= 2))


def duplicate_rows(aid: DataFrame) -> DataFrame:
    return (aid.groupBy("activity_id", "reported_at").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def sector_bands(aid: DataFrame) -> DataFrame:
    return (aid.groupBy("sector_code").agg(F.count("*").alias("n_rows"))
            .select("sector_code", sector_band("sector_code").alias("sector_grouping"), "n_rows"))


# Rules checked on raw rows, in order; a row is set aside with the first rule
# it breaks.
def quarantine_reason() -> Column:
    """The first broken rule of a raw row (NULL when it breaks none).

    Expects a ``_known_iso3`` column that is non-NULL when the recipient code
    is a known country code.
    """
    amount = F.col("usd_commitment_defl")
    return (F.when(F.col("year").isNull() | ~F.col("year").between(1960, 2030), F.lit("year"))
            .when(amount.isNull() | F.isnan(amount) | (amount < 0), F.lit("amount"))
            .when(F.col("_known_iso3").isNull()
                  & ~is_true(ends_with_literal("de_recipientcode", "_X")), F.lit("recipient"))
            .when(F.col("aid_t").isNotNull() & ~F.col("aid_t").rlike(r"^[A-H][0-9]{2}\z"),
                  F.lit("aid_type")))


def with_quarantine_reason(aid: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Every raw row with ``reason`` (NULL when the row passes all rules)."""
    iso3 = bounded_broadcast(country_codes.where(F.col("iso3").isNotNull())
                             .select(F.col("iso3").alias("_known_iso3")).distinct())
    return (aid.join(iso3, F.col("de_recipientcode") == F.col("_known_iso3"), "left")
            .withColumn("reason", quarantine_reason()).drop("_known_iso3"))


def quarantine(aid: DataFrame, country_codes: DataFrame) -> DataFrame:
    return (with_quarantine_reason(aid, country_codes).where(F.col("reason").isNotNull())
            .select("activity_id", "reported_at", "reason"))


def split_quarantine(aid: DataFrame, country_codes: DataFrame,
                     quarantine_path: str) -> DataFrame:
    """Writes failing rows with their reason to ``quarantine_path`` and returns
    the passing rows unchanged, ready for the tidy stage."""
    tagged = with_quarantine_reason(aid, country_codes)
    (tagged.where(F.col("reason").isNotNull())
     .select("activity_id", "reported_at", "reason")
     .write.mode("errorifexists").parquet(quarantine_path))
    return tagged.where(F.col("reason").isNull()).drop("reason")
