"""Builds all tables of the study in one run.

Every build writes to a folder of its own and adds its report last. Readers
take the newest build that has a report, so a build replaces the one before
it as a whole, and one that fails changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.panel import sort_panel
from panelwright.plans import aid, countries, economy, governance, panel, ratings
from panelwright.sources.files import write_stage
from panelwright.sources.tables import Sources


def build(s: Sources, folder: str, definitions: panel.Definitions = panel.STUDY) -> DataFrame:
    """Writes the tables below ``folder``; returns ``table_name, n_rows`` of each."""
    spark, cc = s.spark, s.country_codes
    name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    counts = []

    def store(table: str, df: DataFrame) -> DataFrame:
        write_stage(df, f"{folder}/{name}/{table}")
        stored = spark.read.schema(df.schema).parquet(f"{folder}/{name}/{table}")
        counts.append(stored.agg(F.lit(table).alias("table_name"), F.count("*").alias("n_rows")))
        return stored

    tidy = store("aid_tidy", aid.tidy(s.aid_activities, cc))
    inputs = panel.build_inputs(s, tidy=tidy, definitions=definitions)
    full = store("aid_panel", sort_panel(panel.aid_panel(inputs, definitions)))
    store("analysis_panel", sort_panel(panel.analysis_panel(full)))

    store("law_source", countries.law_source(s.law_survey, cc))
    store("exclusion_set", countries.exclusion_set(cc))
    store("world_skeleton", countries.world_skeleton(cc))
    skeleton = store("panel_skeleton", inputs.skeleton)
    lookup = store("skeleton_lookup", countries.skeleton_lookup(skeleton))
    store("restriction_index", inputs.restrictions)
    indicators = store("governance_indicators", inputs.governance)
    store("regime_class", governance.regime_class(indicators, lookup))
    store("development_indicators", economy.development_indicators(s.indicator_feed, skeleton, cc))
    store("population_series", inputs.population)
    store("real_gdp", inputs.real_gdp)
    store("conflict_years", inputs.conflicts)
    store("disaster_years", inputs.disasters)

    shapes = store("map_features", ratings.map_features(s.map_shapes))
    rated = store("civic_ratings", ratings.civic_ratings(s.rating_pages, cc))
    store("rated_map", ratings.rated_map(shapes, rated))

    report = f"{folder}/reports/build={name}"
    write_stage(reduce(DataFrame.unionByName, counts).coalesce(1), report)
    return spark.read.parquet(report)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the newest finished build below ``folder``."""
    newest = spark.read.parquet(f"{folder}/reports").agg(F.max("build")).first()[0]
    return spark.read.parquet(f"{folder}/{newest}/{table}")
