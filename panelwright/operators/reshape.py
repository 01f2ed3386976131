"""Long and wide forms of entity x period tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.panel import fail_when


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str],
            name_col: str = "name", value_col: str = "value") -> DataFrame:
    """Wide to long, one row per id and value column; NULL values are kept."""
    return df.unpivot(list(ids), list(values), name_col, value_col)


def to_wide(df: DataFrame, ids: Sequence[str], name_col: str, value_col: str,
            names: Mapping[str, object] | Sequence[str]) -> DataFrame:
    """Long to wide over declared names (output column -> label); absent cells are NULL.

    One conditional aggregate per declared column, so the schema is fixed and
    no job runs to discover the labels. A cell given twice fails the job
    rather than silently keeping one value.
    """
    mapping = dict(names) if isinstance(names, Mapping) else {n: n for n in names}
    label = F.col(name_col)
    aggs, counts = [], []
    for out, lab in mapping.items():
        hit = label == F.lit(lab)
        aggs.append(F.max(F.when(hit, F.col(value_col))).alias(out))
        counts.append(F.count(F.when(hit, F.lit(1))))
    wide = df.groupBy(*ids).agg(*aggs, F.greatest(*counts, F.lit(0)).alias("_cells"))
    return fail_when(wide, F.col("_cells") > 1,
                     F.concat(F.lit("to_wide: a cell is given twice for "),
                              F.concat_ws(", ", *[F.col(i).cast("string") for i in ids])
                              )).drop("_cells")
