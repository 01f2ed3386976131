"""Ranges of periods: rules that exclude them, runs of consecutive ones, overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclude_listed_periods(df: DataFrame, rules: DataFrame, on: Sequence[str] = ("gwcode",),
                           period: str = "year", first: str = "first_year", last: str = "last_year",
                           width: int = 10) -> DataFrame:
    """Drops rows whose period lies in a range that a table of rules excludes for their key.

    ``rules`` has the key columns ``on`` and both ends of the range, each
    included; a NULL end is open, and a rule with two open ends drops the key
    altogether. Rows with a NULL in their key stay, and so do those with a NULL
    period unless the whole key is dropped. Ranges that end before they begin
    exclude nothing.

    Closed ranges are cut at multiples of ``width`` periods, so a row is only
    compared with the rules of its key that reach into its own stretch, however
    many rules there are. Of the open ranges of a key only the widest count.
    """
    lo, hi, at = F.col(first), F.col(last), F.col(period)
    keys = [F.col(c).alias(f"_{c}") for c in on]
    same = [F.col(c) == F.col(f"_{c}") for c in on]
    closed = (rules.where(lo <= hi)
              .select(*keys, lo.alias("_lo"), hi.alias("_hi"),
                      F.explode(F.sequence(F.floor(lo / width), F.floor(hi / width))).alias("_stretch")))
    opened = (rules.where(lo.isNull() | hi.isNull()).groupBy(*keys)
              .agg(F.max(F.when(lo.isNull(), hi)).alias("_until"), F.min(F.when(hi.isNull(), lo)).alias("_from"),
                   F.max(lo.isNull() & hi.isNull()).alias("_all")))
    return (df.join(closed, [*same, F.floor(at / width) == F.col("_stretch"), at.between(F.col("_lo"), F.col("_hi"))],
                    "left_anti")
            .join(opened, [*same, F.col("_all") | (at <= F.col("_until")) | (at >= F.col("_from"))], "left_anti"))


def spells(df: DataFrame, keys: Sequence[str], period: str = "year", first: str = "first_year",
           last: str = "last_year") -> DataFrame:
    """The longest runs of consecutive periods in which each key occurs.

    Returns ``keys, first, last``. A missing period ends a run; repeats count
    once; rows with a NULL period are left out.
    """
    rows = df.where(F.col(period).isNotNull()).select(*keys, period).distinct()
    # Within a run the period and its place in the order grow together.
    run = F.col(period) - F.row_number().over(Window.partitionBy(*keys).orderBy(period))
    return (rows.withColumn("_run", run).groupBy(*keys, "_run")
            .agg(F.min(period).alias(first), F.max(period).alias(last)).drop("_run"))
