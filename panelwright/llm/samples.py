"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class(rows: DataFrame, label: str, size: int, *identity: str) -> DataFrame:
    """About ``size`` rows of every class of ``label``, all of a smaller class.

    Rows are chosen by a hash of the ``identity`` columns, so equal rows are
    chosen together and a run can be repeated. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    large = rows.groupBy(label).agg(F.count("*").alias("n")).where(F.col("n") > size).collect()
    if not large:
        return rows
    share = F.create_map(*[F.lit(x) for r in large for x in (r[label], size / r["n"])])
    point = F.pmod(F.xxhash64(F.lit("sample"), *identity), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(point < F.coalesce(F.try_element_at(share, F.col(label)), F.lit(1.0)))
