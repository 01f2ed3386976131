"""Per-entity time-series operators: fills, rolling flags, trend extrapolation.

Windows here are partitioned by the entity of an entity x period panel, so a
partition holds one country's years: tens of rows whatever the size of the
fact tables the panel was built from. Operators whose input can be
fact-sized (the trend fits, group means) are written as grouped aggregates
instead, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, entity: str | Sequence[str], order: str,
                 columns: Sequence[str]) -> DataFrame:
    """Carries each column's last non-NULL value forward within the entity.

    Leading NULLs stay NULL. All columns share one window, so Spark sorts each
    entity once for the lot.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def rolling_any(flag: Column | str, entity: str, order: str, rows: int) -> Column:
    """True if the flag is true in any of the last ``rows`` rows (partial
    frames at the start count). Frames count rows, not periods."""
    w = Window.partitionBy(entity).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.bool_or(f).over(w), F.lit(False))


def rolling_sum_at_least(value: Column | str, entity: str, order: str, rows: int,
                         threshold: float) -> Column:
    """True if the last ``rows`` rows sum to at least ``threshold``."""
    w = Window.partitionBy(entity).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(w) >= F.lit(threshold)


def group_mean_fill(df: DataFrame, entity: str, columns: Sequence[str],
                    scope: Column | None = None) -> DataFrame:
    """Fills NULLs with the entity's own mean of that column.

    The means are one grouped aggregate (partial, then final, so a large
    entity is never gathered in one task) joined back on the entity; the
    means table has one row per entity. ``scope`` limits which rows are
    filled. Rows with a NULL entity are left as they are.
    """
    means = (df.where(F.col(entity).isNotNull()).groupBy(entity)
             .agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns]))
    joined = df.join(means, entity, "left")
    cond = F.lit(True) if scope is None else scope
    filled = {c: F.when(F.col(c).isNull() & cond, F.col(f"_mean_{c}")).otherwise(F.col(c))
              for c in columns}
    return joined.withColumns(filled).drop(*[f"_mean_{c}" for c in columns])


def trend_fit(df: DataFrame, entity: str, x: str, y: str, origin: float, degree: int,
              where: Column | None = None, prefix: str = "") -> DataFrame:
    """Least-squares polynomial trend of ``y`` on ``x``, one row per entity.

    Returns the coefficients ``{prefix}b0``, ``{prefix}b1`` and ``{prefix}b2``
    (0 for a line) of the powers of ``x - origin``, and ``{prefix}n`` (points
    used). They come from closed-form moments of the centred variable, all
    computed in one grouped aggregate: the data never has to be gathered per
    entity. The coefficients are NULL with fewer distinct ``x`` than
    coefficients.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    if where is not None:
        rows = rows.where(where)
    t = (F.col(x) - F.lit(origin)).cast("double")
    v = F.col(y).cast("double")
    rows = rows.select(entity, t.alias("_t"), (t * t).alias("_z"), v.alias("_y"))
    aggs = [F.count("*").cast("int").alias(f"{prefix}n"),
            F.countDistinct("_t").alias("_k"),
            F.avg("_t").alias("_mt"), F.avg("_z").alias("_mz"), F.avg("_y").alias("_my"),
            F.var_pop("_t").alias("_vt"), F.var_pop("_z").alias("_vz"),
            F.covar_pop("_t", "_z").alias("_ctz"), F.covar_pop("_t", "_y").alias("_cty"),
            F.covar_pop("_z", "_y").alias("_czy")]
    g = rows.groupBy(entity).agg(*aggs)
    if degree == 1:
        b1 = F.try_divide(F.col("_cty"), F.col("_vt"))
        b2 = F.lit(0.0)
    elif degree == 2:
        det = F.col("_vt") * F.col("_vz") - F.col("_ctz") * F.col("_ctz")
        b1 = F.try_divide(F.col("_cty") * F.col("_vz") - F.col("_czy") * F.col("_ctz"), det)
        b2 = F.try_divide(F.col("_czy") * F.col("_vt") - F.col("_cty") * F.col("_ctz"), det)
    else:
        raise ValueError("degree must be 1 or 2")
    b0 = F.col("_my") - b1 * F.col("_mt") - b2 * F.col("_mz")
    enough = F.col("_k") > degree
    return g.select(entity, *[F.when(enough, b).alias(f"{prefix}b{i}") for i, b in enumerate((b0, b1, b2))],
                    f"{prefix}n")


def trend_at(df: DataFrame, entity: str, x: str, y: str, target: float, degree: int,
             where: Column | None = None, prefix: str = "") -> DataFrame:
    """The trend of ``trend_fit`` at ``target``: ``{prefix}pred`` and ``{prefix}n`` per entity.

    With ``target`` as the origin, the prediction is the intercept.
    """
    fit = trend_fit(df, entity, x, y, target, degree, where, prefix)
    return fit.select(entity, F.col(f"{prefix}b0").alias(f"{prefix}pred"), f"{prefix}n")


def trend_value(x: Column | str, origin: float, prefix: str = "") -> Column:
    """The fitted value at ``x`` in rows that carry the coefficients of ``trend_fit``."""
    t = (F.col(x) if isinstance(x, str) else x) - F.lit(origin)
    return F.col(f"{prefix}b0") + F.col(f"{prefix}b1") * t + F.col(f"{prefix}b2") * t * t
