"""How sure the study's associations are: resampled countries, and parts of the panel left out.

Both fit the same model as ``panel.within_fit``, a slope within countries. Its
sums can be added up country by country, so thousands of fits need one pass over
the panel and then only joins of country sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import safe_share
from panelwright.operators.ranges import exclude_listed_periods
from panelwright.plans.shocks import INTERNAL_CONFLICT_TYPE
from panelwright.session import materialize
from panelwright.sources.files import write_stage

REPLICATES = 1000
OUTCOMES = ["total_oda_log", "prop_contentious", "prop_cso_developing"]
PREDICTORS = ["entry_std", "funding_std", "advocacy_std", "barriers_total_std"]


def country_sums(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by, gwcode, n, sxx, sxy``: each country's part of the slope of ``y`` on ``x``, for every group."""
    country = Window.partitionBy(*by, "gwcode")
    x, y = (F.col(c) - F.avg(c).over(country) for c in ("x", "y"))
    return (rows.where(F.col("gwcode").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
            .select(*by, "gwcode", x.alias("x"), y.alias("y"))
            .groupBy(*by, "gwcode")
            .agg(F.count("*").alias("n"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
                 F.sum(F.col("x") * F.col("y")).alias("sxy")))


def _slope() -> Column:
    """The slope from country sums; NULL where ``x`` never varies within a country."""
    return F.try_divide(F.sum("sxy"), F.nullif(F.sum("sxx"), F.lit(0.0)))


def restriction_bootstrap(analysis: DataFrame, replicates: int = REPLICATES,
                          outcomes: Sequence[str] = OUTCOMES, predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """Slope of every outcome on every predictor with standard error and 95 % interval.

    Countries are drawn with replacement, each with all its years. Which country
    a draw picks is a hash of the replicate and the draw's number, so a run can be
    repeated exactly. Slopes that cannot be computed are skipped.
    """
    pair = ["outcome", "predictor"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(y).alias("outcome"), F.lit(x).alias("predictor"),
                 F.col(y).alias("y"), F.col(x).alias("x")) for y in outcomes for x in predictors]))
    analysis = analysis.withColumn("prop_cso_developing", safe_share("oda_cso_developing", "total_oda"))
    sums = materialize(country_sums(analysis.select("gwcode", pairs.alias("p")).select("gwcode", "p.*"), pair)
                       .withColumn("place", F.row_number().over(Window.partitionBy(*pair).orderBy("gwcode")) - 1))
    fits = sums.groupBy(*pair).agg(_slope().alias("slope"), F.sum("n").alias("n_obs"), F.count("*").alias("n_countries"))
    draws = (fits.select(*pair, "n_countries", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("n_countries"))).alias("draw"))
             .select(*pair, "replicate", F.pmod(F.xxhash64("replicate", "draw"), "n_countries").cast("int").alias("place")))
    bounds = F.percentile("drawn", F.array(F.lit(0.025), F.lit(0.975)))
    spread = (draws.join(sums, [*pair, "place"]).groupBy(*pair, "replicate").agg(_slope().alias("drawn"))
              .groupBy(*pair).agg(F.stddev_samp("drawn").alias("std_error"), bounds.alias("bounds")))
    wanted = analysis.sparkSession.createDataFrame([(y, x) for y in outcomes for x in predictors],
                                                   "outcome string, predictor string")
    known = F.col("slope").isNotNull()
    return (wanted.join(fits, pair, "left").join(spread, pair, "left")
            .select(*pair, "slope", F.when(known, F.col("std_error")).alias("std_error"),
                    F.when(known, F.col("bounds")[0]).alias("ci_low"), F.when(known, F.col("bounds")[1]).alias("ci_high"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_obs", "n_countries")]))


def exclusions(analysis: DataFrame, conflict_sides: DataFrame) -> DataFrame:
    """``kind, left_out, gwcode, first_year, last_year``: what each fit does without.

    A NULL year is an open end. A conflict counts from its first to its last
    year in a country, quiet years between included.
    """
    def rows(source: DataFrame, kind: str, left_out: Column, first: Column, last: Column) -> DataFrame:
        return source.select(F.lit(kind).alias("kind"), left_out.cast("string").alias("left_out"),
                             F.col("gwcode").cast("bigint").alias("gwcode"),
                             first.cast("int").alias("first_year"), last.cast("int").alias("last_year")).distinct()

    always = F.lit(None)
    conflicts = (conflict_sides.where((F.col("type_of_conflict") == INTERNAL_CONFLICT_TYPE) & F.col("gwcode").isNotNull())
                 .groupBy("conflict_id", "gwcode").agg(F.min("year").alias("_from"), F.max("year").alias("_to")))
    return (rows(analysis, "country", F.col("gwcode"), always, always)
            .union(rows(analysis.where("region is not null"), "region", F.col("region"), always, always))
            .union(rows(analysis, "year", F.col("year"), F.col("year"), F.col("year")))
            .union(rows(conflicts, "conflict", F.lit(""), F.col("_from"), F.col("_to"))))


def restriction_sensitivity(analysis: DataFrame, conflict_sides: DataFrame, path: str) -> DataFrame:
    """The study's main slope with nothing, each country, region and year, and all conflicts left out.

    Writes the table of exclusions to ``path``. The panel has at most one row per
    country and year, so a copy of it per fit stays small whatever the aid data.
    """
    write_stage(exclusions(analysis, conflict_sides), path)
    rules = analysis.sparkSession.read.parquet(path)
    fit = ["kind", "left_out"]
    always = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit("").alias("left_out")) for kind in ("none", "conflict")])
    listed = F.array_union(always, rules.select(F.collect_set(F.struct(*fit))).scalar())
    rows = analysis.select("gwcode", "year", F.col("barriers_total_std").alias("x"), F.col("total_oda_log").alias("y"),
                           F.explode(listed).alias("fit")).select("fit.*", "gwcode", "year", "x", "y")
    kept = exclude_listed_periods(rows, rules, [*fit, "gwcode"])
    found = (country_sums(kept, fit).groupBy(*fit)
             .agg(_slope().alias("slope"), F.sum("n").alias("n_obs"), F.count("*").alias("n_countries")))
    return (rows.select(*fit).distinct().join(found, fit, "left")
            .select(*fit, "slope", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_obs", "n_countries")]))
