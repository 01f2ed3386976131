"""Armed conflicts and natural disasters at country-year grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import lenient_int
from panelwright.operators.aggregate import sum_or_zero
from panelwright.operators.keys import bounded_broadcast, unique_code_map, unmatched_keys
from panelwright.operators.versions import latest_versions_all

# Conflict type counted as internal armed conflict.
INTERNAL_CONFLICT_TYPE = 3
SIDE_SEPARATOR = ", "

NATURAL_GROUP = "Natural"
DISASTER_AFTER_YEAR = 1980

# Impact measures of a disaster record and the panel column of their sum.
DISASTER_MEASURES = {
    "natural_dis_deaths": "total_deaths",
    "natural_dis_injured": "no_injured",
    "natural_dis_affected": "no_affected",
    "natural_dis_homeless": "no_homeless",
    "natural_dis_total_affected": "total_affected",
    "natural_dis_total_damage": "total_damage_kusd",
}


def conflict_sides(conflicts: DataFrame) -> DataFrame:
    """One row per side-A country of each conflict-year.

    The list is split on the exact separator; a NULL list gives one row with
    a NULL piece. ``posexplode_outer`` is narrow, so no shuffle happens.
    """
    pieces = F.split(F.col("gwno_a"), SIDE_SEPARATOR)
    return (conflicts.select("conflict_id", "year", "type_of_conflict",
                             F.posexplode_outer(pieces).alias("_pos", "piece"))
            .select("conflict_id", "year",
                    (F.coalesce("_pos", F.lit(0)) + 1).cast("int").alias("position"),
                    "piece", lenient_int("piece").alias("gwcode"), "type_of_conflict"))


def conflict_years(conflicts: DataFrame) -> DataFrame:
    internal = conflicts.where(F.col("type_of_conflict") == INTERNAL_CONFLICT_TYPE)
    return (conflict_sides(internal).select("gwcode", "year").distinct()
            .withColumn("internal_conflict", F.lit(True)))


def disaster_latest_versions(events: DataFrame) -> DataFrame:
    return latest_versions_all(events, "dis_no", "last_update")


def event_year(dis_no: str = "dis_no"):
    """The event year: the first four characters of the event number."""
    return lenient_int(F.substring(F.col(dis_no), 1, 4)).cast("int")


def disaster_years(events: DataFrame, skeleton: DataFrame, country_codes: DataFrame) -> DataFrame:
    latest = disaster_latest_versions(events).where(F.col("disaster_group") == NATURAL_GROUP)
    iso3 = skeleton.select("iso3").where(F.col("iso3").isNotNull()).distinct()
    gw = bounded_broadcast(unique_code_map(country_codes, "iso3", "gwcode"))
    rows = (latest.join(iso3, F.col("iso") == F.col("iso3"), "left_semi")
            .join(gw, F.col("iso") == F.col("_from"), "left")
            .withColumn("gwcode", F.col("_to").cast("bigint"))
            .withColumn("year", event_year())
            .where(F.col("year") > DISASTER_AFTER_YEAR))
    return (rows.groupBy("gwcode", "year")
            .agg(*[sum_or_zero(src).alias(name) for name, src in DISASTER_MEASURES.items()],
                 F.count("*").alias("natural_dis_count")))


def unmatched_countries(events: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Country codes of current natural-disaster records that the dictionary
    cannot translate, with their record counts. Such countries would otherwise
    read as having no disasters at all."""
    latest = disaster_latest_versions(events).where(F.col("disaster_group") == NATURAL_GROUP)
    return (unmatched_keys(latest, "iso", country_codes, "iso3")
            .select("iso", F.col("n_rows").alias("n_records")))
