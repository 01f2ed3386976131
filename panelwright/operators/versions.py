"""Current versions of re-published records.

Sources re-issue a record under the same key with a later timestamp. The
current version is the row with the greatest timestamp per key; exact repeats
of a row count once.

Both operators are written as aggregates rather than windows over the key:
an aggregate is combined map-side before the shuffle, so even a key that
holds a large share of all rows (one record re-issued many times) reaches the
reduce side as one partial row per task, where a window would have to sort
all of that key's rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_version(df: DataFrame, key: str | Sequence[str], version_col: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows that share a key and version are copies of one another, so keeping
    any one of them keeps the record whole. ``columns`` limits the carried
    columns (keys and the version column are always kept) so wide text
    columns a caller does not need never enter the shuffle. Output columns
    keep the input order.
    """
    keys = _keys(key)
    wanted = set(columns) if columns is not None else set(df.columns)
    carried = [c for c in df.columns if c not in keys and (c in wanted or c == version_col)]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*carried), version_col).alias("_v"))
            .select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c)
                      for c in df.columns if c in keys or c in carried]))


def latest_versions_all(df: DataFrame, key: str | Sequence[str], version_col: str) -> DataFrame:
    """Every distinct row that carries the greatest ``version_col`` of its key.

    Unlike ``latest_version`` this keeps ties between different rows. The
    greatest version per key is a partial-then-final aggregate joined back
    (AQE splits a skewed key on that join), and exact copies are removed with
    a ``distinct`` that is also combined map-side.
    """
    keys = _keys(key)
    tops = df.groupBy(*keys).agg(F.max(version_col).alias("_top"))
    return (df.join(tops, keys).where(F.col(version_col) == F.col("_top")).drop("_top")
            .select(*df.columns).distinct())
