"""Aggregates with explicit missing-value rules.

Spark's ``sum`` returns NULL for an all-NULL group and skips NULLs otherwise;
panels need either "0 when there is nothing to sum" or "NULL when any input is
NULL". Both are written as ordinary aggregate expressions, so Spark still runs
a partial (map-side) aggregate before the shuffle and a hot key costs one
partial row per task, not its whole row count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_or_zero(c: Column | str, where: Column | None = None) -> Column:
    """Sum skipping NULLs; 0 when the group has nothing to sum.

    With ``where``, only rows where the condition is true contribute.
    """
    v = _c(c) if where is None else F.when(where, _c(c))
    return F.coalesce(F.sum(v), F.lit(0.0)).cast("double")


def sum_strict(c: Column | str) -> Column:
    """Sum that is NULL as soon as any input is NULL."""
    c = _c(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def conditional_sums(value: Column | str, label: Column | str,
                     columns: Mapping[str, object]) -> list[Column]:
    """One zero-filled sum per declared label, e.g. a pivot with known values.

    ``columns`` maps output name to the label value. Declaring the labels keeps
    the output schema fixed and avoids the extra job ``pivot`` runs to discover
    them; a NULL label contributes to no column.
    """
    lab = _c(label)
    return [sum_or_zero(value, lab == F.lit(v)).alias(name) for name, v in columns.items()]
