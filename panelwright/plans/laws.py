"""NGO-law restriction index from the law survey.

The survey is at country-year grain (a few thousand rows per decade of
coverage), so the index is computed wide: one window per country fills all
items at once, instead of unpivoting to long form and pivoting back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import replace_value, rescale
from panelwright.operators.series import forward_fill
from panelwright.session import materialize
from panelwright.sources.tables import LAW_ITEMS

# Survey questions: (question, barrier, clean name, left out of the index).
# The index counts ten of them; q2a and q3a are descriptive only.
QUESTION_CATALOG = [
    ("q2a", "entry", "ngo_register", True),
    ("q2b", "entry", "ngo_register_burden", False),
    ("q2c", "entry", "ngo_register_appeal", False),
    ("q2d", "entry", "ngo_barrier_foreign_funds", False),
    ("q3a", "funding", "ngo_disclose_funds", True),
    ("q3b", "funding", "ngo_foreign_fund_approval", False),
    ("q3c", "funding", "ngo_foreign_fund_channel", False),
    ("q3d", "funding", "ngo_foreign_fund_restrict", False),
    ("q3e", "funding", "ngo_foreign_fund_prohibit", False),
    ("q3f", "funding", "ngo_type_foreign_fund_prohibit", False),
    ("q4a", "advocacy", "ngo_politics", False),
    ("q4c", "advocacy", "ngo_politics_foreign_fund", False),
]

BARRIERS = ["entry", "funding", "advocacy"]

# Country-years missing from the survey for which every barrier is known to
# be zero: Russia in 1990 and 1991, Ivory Coast in 1990.
ZERO_FIX_ROWS = [(365, 1990), (365, 1991), (437, 1990)]

INDEX_LAST_YEAR = 2024


def clean_name(question: str) -> str:
    return next(c for q, _, c, _ in QUESTION_CATALOG if q == question)


def _dedupe_country_years(law: DataFrame) -> DataFrame:
    """Adds an empty last-year row per country and keeps one row per
    country-year: real rows before the filler, then the least answers."""
    real = law.where(F.col("gwcode").isNotNull()).select(
        "gwcode", "year", *LAW_ITEMS, F.lit(0).alias("_filler"))
    filler = (real.select("gwcode").distinct()
              .select("gwcode", F.lit(INDEX_LAST_YEAR).alias("year"),
                      *[F.lit(None).cast("double").alias(q) for q in LAW_ITEMS],
                      F.lit(1).alias("_filler")))
    w = Window.partitionBy("gwcode", "year").orderBy(
        "_filler", *[F.col(q).asc_nulls_last() for q in LAW_ITEMS])
    return (real.unionByName(filler).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn", "_filler"))


def restriction_index(law: DataFrame) -> DataFrame:
    """Barrier scores per country-year, filled forward and scaled by their maxima.

    ``law`` is the cleaned survey with a ``gwcode`` column.
    """
    rows = _dedupe_country_years(law)
    rows = rows.withColumns({
        "q2c": F.lit(1.0) - F.col("q2c"),
        "q3e": rescale("q3e", (0, 1), (0, 2)),
        "q3f": rescale("q3f", (0, 1), (0, 2)),
        "q4a": rescale("q4a", (0, 1), (0, 2)),
        "q2d": replace_value("q2d", -1.0, 0.0),
        "q4c": replace_value("q4c", -1.0, 0.0),
    })
    filled = forward_fill(rows, "gwcode", "year", LAW_ITEMS)
    # A country with no answer at all keeps NULLs; others read a never-answered
    # item as "no restriction".
    answered = F.max(F.greatest(*[F.col(q).isNotNull() for q in LAW_ITEMS])).over(
        Window.partitionBy("gwcode"))
    filled = filled.withColumn("_answered", answered).withColumns(
        {q: F.when(F.col("_answered"), F.coalesce(F.col(q), F.lit(0.0))) for q in LAW_ITEMS})
    scores = {b: _strict_row_sum([q for q, bb, _, ignore in QUESTION_CATALOG
                                  if bb == b and not ignore]) for b in BARRIERS}
    # The scores feed both the maxima and the rows, so they are computed once
    # and stored in the shared checkpoint folder.
    scored = materialize(filled.withColumns(scores))
    # One scalar subquery for all three maxima (partial max per task, one
    # final row), so the scores are computed once more, not once per barrier.
    maxima = scored.select(F.struct(*[F.max(b).alias(b) for b in BARRIERS])).scalar()
    scored = scored.withColumns({f"{b}_std": F.try_divide(F.col(b), maxima.getField(b))
                                 for b in BARRIERS})
    scored = scored.withColumns({
        "barriers_total": F.col("advocacy") + F.col("entry") + F.col("funding"),
        "barriers_total_std": F.col("advocacy_std") + F.col("entry_std") + F.col("funding_std"),
    })
    out_cols = (["gwcode", "year"] + BARRIERS + [f"{b}_std" for b in BARRIERS]
                + ["barriers_total", "barriers_total_std"])
    result = scored.select(*out_cols, *[F.col(q).alias(clean_name(q)) for q in LAW_ITEMS])
    spark = law.sparkSession
    fixes = spark.createDataFrame(ZERO_FIX_ROWS, "gwcode BIGINT, year INT").select(
        "gwcode", "year",
        *[F.lit(0.0).alias(c) for c in out_cols[2:]],
        *[F.lit(None).cast("double").alias(clean_name(q)) for q in LAW_ITEMS])
    return result.unionByName(fixes)


def _strict_row_sum(cols: list[str]):
    """Row-wise sum that is NULL when any term is NULL."""
    out = F.col(cols[0])
    for c in cols[1:]:
        out = out + F.col(c)
    return out


def duplicate_cells(law: DataFrame) -> DataFrame:
    """Country-years given more than once, and whether the copies disagree."""
    return (law.where(F.col("gwcode").isNotNull()).groupBy("gwcode", "year")
            .agg(F.count("*").alias("n_rows"),
                 F.countDistinct(F.struct(*LAW_ITEMS)).alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflicting", F.col("n_versions") > 1))


def restriction_changes(index: DataFrame) -> DataFrame:
    """Years in which a country's restriction total changes: law adoption
    and repeal events for event-study models.

    Consecutive index rows of a country (by year) are compared; a row is an
    event when both totals are known and differ. The window is partitioned by
    country, whose rows number a few dozen.
    """
    w = Window.partitionBy("gwcode").orderBy(
        "year", F.col("barriers_total").asc_nulls_first(), "entry", "funding", "advocacy")
    prev = {c: F.lag(c).over(w) for c in ["year", "barriers_total", *BARRIERS]}
    return (index.select("gwcode", "year", "barriers_total", *BARRIERS,
                         *[v.alias(f"_prev_{c}") for c, v in prev.items()])
            .where(F.col("_prev_barriers_total").isNotNull() & F.col("barriers_total").isNotNull()
                   & (F.col("_prev_barriers_total") != F.col("barriers_total")))
            .select("gwcode", "year", F.col("_prev_year").alias("previous_year"),
                    F.col("_prev_barriers_total").alias("barriers_before"),
                    F.col("barriers_total").alias("barriers_after"),
                    *[(F.col(b) - F.col(f"_prev_{b}")).alias(f"{b}_change") for b in BARRIERS]))
