"""Streaming natural-disaster counts and deaths per country code and event year.

Disaster records are re-issued under the same event number with a later
``last_update``, years after the event or out of order. The stream lands them as
Parquet, exactly once, through Spark's file sink and keeps no state. Which rows are
current is decided when they are read, by the same rule as for the whole table: all
different rows with the greatest ``last_update`` of their event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwright.operators.versions import latest_versions_all
from panelwright.plans.shocks import NATURAL_GROUP, event_year
from panelwright.sources.files import land_stream
from panelwright.sources.tables import SCHEMAS

SCHEMA = SCHEMAS["disaster_events"]


def start(spark: SparkSession, input_path: str, landed_path: str, checkpoint_path: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts (or resumes, from ``checkpoint_path``) the stream."""
    return land_stream(spark, SCHEMA, input_path, lambda rows: rows, landed_path, checkpoint_path,
                       max_files_per_trigger, available_now)


def totals(spark: SparkSession, landed_path: str) -> DataFrame:
    """Events and deaths per (iso, year) over the current rows."""
    landed = spark.read.schema(SCHEMA).parquet(landed_path)
    natural = latest_versions_all(landed, "dis_no", "last_update").where(F.col("disaster_group") == NATURAL_GROUP)
    return (natural.groupBy("iso", event_year().alias("year"))
            .agg(F.countDistinct("dis_no").alias("n_events"),
                 F.coalesce(F.sum("total_deaths"), F.lit(0.0)).alias("total_deaths")))
