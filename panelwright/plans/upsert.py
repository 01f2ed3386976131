"""The tidy aid table kept current by merging newly published activity versions.

Every merge writes the whole table anew, as Parquet in a folder of its own, and
then names that folder in the list of versions. A merge that fails before that
changes nothing, and nothing is overwritten or deleted. Merge one batch at a
time; where several writers share a table, or batches are small beside it, keep
the rows of ``merged`` in a table format with transactions instead.

Every activity keeps one row: its newest version, with the tidy columns when
that version is eligible, or only its key and time when it is not, so an older
version arriving later cannot bring a deleted activity back. Recipient countries
are attached when the table is read, from the names of all eligible rows, because
a newly seen name can resolve the code of activities that did not change.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.plans import aid
from panelwright.sources.files import write_stage

STATE_COLUMNS = ["activity_id", "_reported_at", "_eligible", "year", "donor_iso3",
                 "donor_name", "recipient_iso3", "recipient_name", "commitment",
                 "contentious", "sector_grouping", "sector_code", "cso_flow",
                 "cso_channels", "channel_code", "aid_t"]


def state_rows(activities: DataFrame) -> DataFrame:
    """Raw activity rows as stored rows: tidy columns plus version and eligibility."""
    eligible = F.coalesce(aid.eligibility(), F.lit(False))
    cls = aid.classification_columns()
    keep = {
        "year": F.col("year"), "donor_iso3": F.col("de_donorcode"),
        "donor_name": F.col("donor_name"), "recipient_iso3": F.col("de_recipientcode"),
        "recipient_name": F.col("recipient_name"), "commitment": cls["commitment"],
        "contentious": cls["contentious"], "sector_grouping": cls["sector_grouping"],
        "sector_code": F.col("sector_code"), "cso_flow": cls["cso_flow"],
        "cso_channels": cls["cso_channels"], "channel_code": F.col("channel_code"),
        "aid_t": F.col("aid_t"),
    }
    return activities.select(
        "activity_id", F.col("reported_at").alias("_reported_at"), eligible.alias("_eligible"),
        *[F.when(eligible, expr).alias(name) for name, expr in keep.items()])


def merged(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The newest of the stored and the incoming row of every activity.

    ``_new`` says whether it came in now. On a tie the stored row stays. This is
    an aggregate, combined before the shuffle, so an activity that was published
    very often never gathers in one task.
    """
    rows = incoming.withColumn("_new", F.lit(True))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_new", F.lit(False)))
    carried = [c for c in rows.columns if c != "activity_id"]
    newest = F.max_by(F.struct(*carried), F.struct("_reported_at", ~F.col("_new")))
    return rows.groupBy("activity_id").agg(newest.alias("_v")).select("activity_id", "_v.*")


class TidyAidTable:
    def __init__(self, spark: SparkSession, path: str, country_codes: DataFrame):
        self.spark = spark
        self.path = path.rstrip("/")
        self.country_codes = country_codes
        self._versions = "version INT, folder STRING"

    def _newest(self) -> tuple[int, str] | None:
        try:
            listed = self.spark.read.schema(self._versions).parquet(f"{self.path}/versions")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return listed.orderBy(F.desc("version")).first()

    def current_version(self) -> int | None:
        newest = self._newest()
        return newest and newest[0]

    def stored(self) -> DataFrame | None:
        """All stored rows, those of deleted activities included."""
        newest = self._newest()
        return newest and self.spark.read.parquet(newest[1]).select(*STATE_COLUMNS)

    def read(self) -> DataFrame:
        """The tidy table: eligible activities with their recipient country."""
        rows = self.stored()
        if rows is None:
            return self.spark.createDataFrame([], _TIDY_SCHEMA)
        live = rows.where("_eligible")
        return aid.with_recipient(live, self.country_codes, "recipient_iso3").select(*aid.TIDY_COLUMNS)

    def merge(self, activities: DataFrame) -> int | None:
        """Merges raw activity rows; returns the new version (None if nothing changed)."""
        newest = self._newest()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        write_stage(merged(self.stored(), state_rows(activities)), folder)
        if self.spark.read.parquet(folder).where("_new").isEmpty():
            return None
        version = newest[0] + 1 if newest else 0
        write_stage(self.spark.createDataFrame([(version, folder)], self._versions).coalesce(1),
                    f"{self.path}/versions", mode="append")
        return version


_TIDY_SCHEMA = ("activity_id BIGINT, year INT, donor_iso3 STRING, donor_name STRING, "
                "recipient_iso3 STRING, recipient_gwcode BIGINT, recipient_name STRING, "
                "commitment DOUBLE, contentious STRING, sector_grouping STRING, "
                "sector_code INT, cso_flow BOOLEAN, cso_channels STRING, channel_code INT, "
                "aid_t STRING")
