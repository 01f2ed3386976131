"""Streaming aid totals per recipient country and year.

Activity versions arrive as files. The stream lands what the totals need of each
version as Parquet, exactly once, through Spark's file sink. It keeps no state and
has no watermark, so versions may be of any age and come in any order. ``totals``
takes the newest version of every activity, with one aggregate that is combined
before the shuffle, and rolls the eligible ones up. Recipient codes are translated
then, so a name seen later still moves earlier activities of its code to the right
country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwright.operators.versions import latest_version
from panelwright.plans import aid
from panelwright.sources.files import land_stream
from panelwright.sources.tables import SCHEMAS

LANDED_SCHEMA = ("activity_id BIGINT, reported_at TIMESTAMP_NTZ, de_recipientcode STRING, "
                 "recipient_name STRING, year INT, eligible BOOLEAN, commitment DOUBLE")


def start(spark: SparkSession, input_path: str, landed_path: str, checkpoint_path: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts (or resumes, from ``checkpoint_path``) the stream."""
    versions = lambda rows: rows.select(
        "activity_id", "reported_at", "de_recipientcode", "recipient_name", "year",
        F.coalesce(aid.eligibility(), F.lit(False)).alias("eligible"),
        (F.col("usd_commitment_defl") * F.lit(1e6)).alias("commitment"))
    return land_stream(spark, SCHEMAS["aid_activities"], input_path, versions, landed_path, checkpoint_path,
                       max_files_per_trigger, available_now)


def totals(spark: SparkSession, landed_path: str, country_codes: DataFrame) -> DataFrame:
    """Current totals per (recipient_gwcode, year); NULL country and NULL year
    are groups of their own."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(landed_path)
    live = latest_version(landed, "activity_id", "reported_at").where("eligible")
    rmap = aid.recipient_map(live, country_codes)
    by_code = (live.groupBy("de_recipientcode", "year")
               .agg(F.sum("commitment").alias("_t"), F.count(F.lit(1)).alias("_n")))
    return (by_code.join(rmap, "de_recipientcode", "left")
            .groupBy("recipient_gwcode", "year")
            .agg(F.coalesce(F.sum("_t"), F.lit(0.0)).cast("double").alias("total_oda"),
                 F.sum("_n").cast("bigint").alias("n_activities")))
