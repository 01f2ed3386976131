"""Entity x period panels: spines, joins onto them and row-count guards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_spine(spells: DataFrame, lo: int, hi: int, entity: str = "gwcode",
                 start: str = "start_year", end: str = "end_year",
                 period: str = "year") -> DataFrame:
    """One row per entity and period in ``[lo, hi]`` in which it existed.

    Each spell is clipped to the range (a NULL end means "still exists"), empty
    spells are dropped before ``sequence`` (which would otherwise count down),
    and the result is made distinct in case an entity has overlapping spells.
    The explode is a narrow operation: no shuffle until the ``distinct``.
    """
    first = F.greatest(F.col(start), F.lit(lo))
    last = F.least(F.coalesce(F.col(end), F.lit(hi)), F.lit(hi))
    return (spells.select(F.col(entity), first.alias("_lo"), last.alias("_hi"))
            .where(F.col("_lo") <= F.col("_hi"))
            .select(entity, F.explode(F.sequence("_lo", "_hi")).alias(period))
            .withColumn(period, F.col(period).cast("int"))
            .distinct())


def expand_grid(entities: DataFrame, entity: str, periods: Sequence[int],
                period: str = "year") -> DataFrame:
    """Every distinct entity crossed with a short, literal list of periods.

    The period list is a literal array exploded per entity, so no cross join
    is planned.
    """
    return (entities.select(entity).distinct()
            .select(entity, F.explode(F.array(*[F.lit(int(p)) for p in periods])).alias(period)))


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fails the job when a key tuple occurs twice.

    The check is part of the plan (``raise_error`` inside a projection), so it
    runs where the data is, on the same pass as the job's own work, and costs
    one shuffle on the keys.
    """
    counted = df.withColumn("_dup", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    msg = F.concat(F.lit(f"{what}: repeated key ("),
                   F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]), F.lit(")"))
    return fail_when(counted, F.col("_dup") > 1, msg).drop("_dup")


def fail_when(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Passes ``df`` through, raising inside the plan for any row meeting ``condition``."""
    msg = F.lit(message) if isinstance(message, str) else message
    # A filter, not a projected column: an unused column would be pruned away
    # together with its check.
    return df.where(F.when(condition, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))


def base_period_value(value: Column | str, entity: str, period: str, base) -> Column:
    """The entity's value in the base period, repeated on all its rows (NULL
    when the entity has no base-period row). A window over one entity's
    periods, so no self-join is planned."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(F.col(period) == F.lit(base), v)).over(Window.partitionBy(entity))


def exclude_periods(df: DataFrame, rules: Sequence[tuple], entity: str = "gwcode",
                    period: str = "year") -> DataFrame:
    """Drops the periods in which an entity is not valid.

    ``rules`` holds ``(entity, first_excluded, last_excluded)``; either bound
    may be None for an open end. The rules fold into one filter, which Spark
    pushes towards the scan.
    """
    keep = F.lit(True)
    for ent, lo, hi in rules:
        cond = F.col(entity) == F.lit(ent)
        if lo is not None:
            cond = cond & (F.col(period) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(period) <= F.lit(hi))
        keep = keep & ~F.coalesce(cond, F.lit(False))
    return df.where(keep)


def patch_values(df: DataFrame, column: str, rules: Sequence[tuple[Column, object]]) -> DataFrame:
    """Replaces known-bad cells: the first rule whose condition holds sets the
    value, other rows keep theirs. ``rules`` is a list of (condition, value)."""
    out = F.col(column)
    for cond, value in reversed(list(rules)):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(out)
    return df.withColumn(column, out)


def sort_panel(df: DataFrame, keys: Sequence[str] = ("gwcode", "year")) -> DataFrame:
    """Final ascending sort with NULLs last (Spark sorts NULLs first by default).

    A global sort is a range-partitioned shuffle; use it on final outputs only.
    """
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def coverage_flag(period: str, first: int, last: int, late_starts: dict | None = None,
                  entity: str = "gwcode") -> Column:
    """True for periods a source covers: ``first``..``last``, except that an
    entity listed in ``late_starts`` is not covered up to its given period."""
    flag = F.col(period).between(first, last)
    for ent, upto in (late_starts or {}).items():
        flag = F.when((F.col(entity) == F.lit(ent)) & (F.col(period) <= F.lit(upto)),
                      F.lit(False)).otherwise(flag)
    return flag


def check_row_count(panel: DataFrame, spine: DataFrame) -> DataFrame:
    """Fails the job when ``panel`` and ``spine`` differ in row count.

    Both counts are scalar subqueries of the plan, so the check costs two
    partial-then-final counts and no collect.
    """
    n_spine = spine.select(F.count(F.lit(1))).scalar()
    n_panel = panel.select(F.count(F.lit(1))).scalar()
    return fail_when(panel, n_spine != n_panel,
                     F.concat(F.lit("panel joins changed the row count: "),
                              n_panel.cast("string"), F.lit(" rows for "),
                              n_spine.cast("string"), F.lit(" spine rows")))
