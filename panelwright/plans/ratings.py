"""Civic-space ratings from fetched pages, and the rated country map.

Pages are parsed by ``panelwright.sources.html`` with Spark's regular-expression
functions, page by page in the task that reads them. Country names are matched
to codes once per distinct name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import leading_number, rank_of
from panelwright.operators.keys import match_names
from panelwright.sources.html import holds_table, html_table_rows

CONTAINER_ID = "countries-list-container"

# Rating labels from most to least restricted; the rank is the position.
RATING_LEVELS = ["Closed", "Repressed", "Obstructed", "Narrowed", "Open"]

# Code of the polar polygon left off the map.
POLAR_ISO3 = "ATA"


def table_rows(pages: DataFrame) -> DataFrame:
    """Body rows of the ratings table of every page that holds one."""
    rows = html_table_rows(pages, "html", CONTAINER_ID, ["page_id", "fetched_at"])
    return rows.select("page_id", "fetched_at", "row_number",
                       F.col("cells")[0].alias("country"), F.col("cells")[1].alias("rating"),
                       F.col("cells")[2].alias("score_text"))


def rating_changes(rows: DataFrame) -> DataFrame:
    """Every change of rating between consecutive snapshots listing a country."""
    keyed = rows.withColumn("country_key", F.lower("country"))
    w = Window.partitionBy("country_key").orderBy("fetched_at")
    return (keyed.select("country_key", "fetched_at", "rating",
                         F.lag("fetched_at").over(w).alias("from_fetched_at"),
                         F.lag("rating").over(w).alias("from_rating"))
            .where(F.col("from_fetched_at").isNotNull()
                   & ~F.col("rating").eqNullSafe(F.col("from_rating")))
            .select("country_key", "from_fetched_at", F.col("fetched_at").alias("to_fetched_at"),
                    "from_rating", F.col("rating").alias("to_rating")))


def civic_ratings(pages: DataFrame, country_codes: DataFrame) -> DataFrame:
    """The ratings of the latest page with a table, with numeric score, rating rank and iso3.

    Only that page is parsed. A table without rows means no ratings, not older ones.
    """
    latest_at = pages.where(holds_table("html", CONTAINER_ID)).select(F.max("fetched_at")).scalar()
    latest = table_rows(pages.where(F.col("fetched_at") == latest_at))
    codes = match_names(latest.select("country"), "country", country_codes, key_col="iso3")
    return (latest.join(codes, "country", "left")
            .select("country", "rating", leading_number("score_text").alias("score"),
                    rank_of("rating", RATING_LEVELS).alias("rating_rank"), "iso3"))


def map_features(shapes: DataFrame, patches: Mapping[str, str] | None = None) -> DataFrame:
    """Polygons keyed by their usable code, without the polar continent.

    ``patches`` maps a code to the code it should take (none are needed for
    the shipped shapes).
    """
    iso3 = F.col("iso_a3_eh")
    for old, new in (patches or {}).items():
        iso3 = F.when(F.col("iso_a3_eh") == old, F.lit(new)).otherwise(iso3)
    return (shapes.where(F.col("iso_a3") != POLAR_ISO3)
            .select(iso3.alias("iso3"), "name", "continent", "geometry"))


def rated_map(features: DataFrame, ratings: DataFrame) -> DataFrame:
    r = ratings.where(F.col("iso3").isNotNull()).select(
        F.col("iso3").alias("_iso3"), "rating", "score", "rating_rank")
    return (features.join(r, F.col("iso3") == F.col("_iso3"), "left")
            .select("iso3", "name", "continent", "geometry", "rating", "score", "rating_rank"))
