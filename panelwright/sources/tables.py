"""Declared schemas and readers for the raw source tables.

Every source is read with its schema spelled out, so a drifting file fails at
the scan instead of silently changing a type further down the plan. Readers
return lazy DataFrames; Catalyst prunes the columns a job does not use and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GOVERNANCE_INDICATORS = [
    "v2cseeorgs", "v2csreprss", "v2cscnsult", "v2csprtcpt", "v2csgender",
    "v2csantimv", "v2xcs_ccsi", "v2x_corr", "v2x_rule", "v2x_civlib",
    "v2x_clphy", "v2x_clpriv", "v2x_clpol", "v2x_polyarchy", "v2x_regime_amb",
    "v2peedueq", "v2pehealth",
]

LAW_ITEMS = ["q2a", "q2b", "q2c", "q2d", "q3a", "q3b", "q3c", "q3d", "q3e",
             "q3f", "q4a", "q4c"]

SCHEMAS: dict[str, str] = {
    "aid_activities": (
        "activity_id BIGINT, reported_at TIMESTAMP_NTZ, year INT, "
        "de_donorcode STRING, donor_name STRING, de_recipientcode STRING, "
        "recipient_name STRING, category INT, bi_multi INT, initial_report INT, "
        "aid_t STRING, purpose_code INT, sector_code INT, channel_code INT, "
        "usd_commitment_defl DOUBLE, project_title STRING, long_description STRING"),
    "disaster_events": (
        "dis_no STRING, iso STRING, country STRING, disaster_group STRING, "
        "disaster_subgroup STRING, disaster_type STRING, start_year INT, "
        "start_month INT, total_deaths DOUBLE, no_injured DOUBLE, "
        "no_affected DOUBLE, no_homeless DOUBLE, total_affected DOUBLE, "
        "total_damage_kusd DOUBLE, entry_date TIMESTAMP_NTZ, last_update TIMESTAMP_NTZ"),
    "armed_conflicts": (
        "conflict_id BIGINT, year INT, type_of_conflict INT, intensity_level INT, "
        "side_a STRING, gwno_a STRING, side_b STRING, gwno_b STRING, "
        "location STRING, start_date TIMESTAMP_NTZ"),
    "country_codes": (
        "gwcode BIGINT, cowcode BIGINT, iso2 STRING, iso3 STRING, un BIGINT, "
        "country_name STRING, name_pattern STRING, region STRING, "
        "un_region STRING, un_subregion STRING, start_year INT, end_year INT, "
        "successor_gwcode BIGINT, microstate BOOLEAN, established_democracy BOOLEAN"),
    "law_survey": (
        "ccode BIGINT, country STRING, year INT, "
        + ", ".join(f"{q} DOUBLE" for q in LAW_ITEMS)),
    "governance_scores": (
        "country_name STRING, country_text_id STRING, year INT, cow_code BIGINT, "
        + ", ".join(f"{c} DOUBLE" for c in GOVERNANCE_INDICATORS)),
    "gdp_constant_prices": "country_or_area STRING, year INT, item STRING, value DOUBLE",
    "gdp_current_prices": "country_or_area STRING, year INT, item STRING, value DOUBLE",
    "population_sheet": ", ".join(f"col_{i:02d} STRING" for i in range(1, 14)),
    "indicator_feed": (
        "iso2c STRING, country STRING, year INT, indicator STRING, value DOUBLE, "
        "region STRING, income STRING"),
    "rating_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "map_shapes": (
        "iso_a3 STRING, iso_a3_eh STRING, name STRING, continent STRING, geometry BINARY"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Sources:
    """Lazy access to the source tables under one folder.

    ``Sources(spark, root).aid_activities`` is a DataFrame; nothing is read
    until an action runs. Keeping the reads in one place lets a pipeline hand
    the same scan to several stages, and lets tests swap in small frames.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.root, name)
