"""Aid levels beside what they might have been: synthetic comparison countries and breaks in level.

Both take the country-year panel and work country by country on a few dozen
yearly values each, so the groups that reach Python stay small whatever the
number of activities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.plans.panel import analysis_panel
from panelwright.plans.responses import event_years, tightenings
from panelwright.session import materialize
from panelwright.sources.files import write_stage

# The years before and after a tightening of laws that are compared. Countries
# that tightened theirs before the last of these years cannot stand in for others.
YEARS_BEFORE, YEARS_AFTER = 10, 5

LEAST_SEGMENT = 3          # values between two breaks
TIE = 1e-6                 # totals this close are equal


def mix_weights(target: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``others`` whose mean comes closest to ``target``.

    They are not negative, sum to 1 and make the sum of squared differences plus
    the sum of squared weights as small as possible. Up to a factor they are the
    solution of a least-squares problem without the condition on the sum: columns
    enter one at a time while that helps and leave when their weight would fall
    below 0, which ends at the exact solution.
    """
    apart = target[:, None] - others
    products = apart.T @ apart + np.eye(others.shape[1])
    weight, used = np.zeros(len(products)), np.zeros(len(products), dtype=bool)
    while True:
        gain = np.where(used, -np.inf, 1 - products @ weight)
        if gain.max() <= 1e-12:
            return weight / weight.sum()
        used[gain.argmax()] = True
        while True:
            wanted = np.zeros_like(weight)
            wanted[used] = np.linalg.solve(products[np.ix_(used, used)], np.ones(used.sum()))
            below = used & (wanted <= 0)
            if not below.any():
                break
            step = (weight[below] / (weight[below] - wanted[below])).min()
            weight = weight + step * (wanted - weight)
            used &= weight > 1e-15
            weight[~used] = 0
        weight = wanted


def _weights(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("comparison")
    before = np.stack(frame["others"])[:, :YEARS_BEFORE].T
    return frame[["gwcode", "event_year", "comparison"]].assign(
        weight=mix_weights(frame["own"].iloc[0][:YEARS_BEFORE], before))


def synthetic_control(full: DataFrame, path: str) -> DataFrame:
    """Each country's aid around its first tightening of laws, beside a mix of other countries' aid.

    Writes ``gwcode, event_year, comparison, weight`` to ``path``. Countries
    without aid values in all the years, or without any country to compare them
    with, are left out.
    """
    analysis = analysis_panel(full)
    events = materialize(event_years(analysis))
    values = full.where("total_oda_log is not null").select("gwcode", "year", "total_oda_log")
    since = F.col("year") - F.col("event_year")
    complete = materialize(
        values.join(F.broadcast(events.select("event_year").distinct()), since.between(-YEARS_BEFORE, YEARS_AFTER))
        .groupBy("event_year", "gwcode").agg(F.array_sort(F.collect_list(F.struct("year", "total_oda_log"))).alias("v"))
        .where(F.size("v") == YEARS_BEFORE + YEARS_AFTER + 1)
        .select("event_year", "gwcode", F.col("v.total_oda_log").alias("aid")))
    targets = complete.join(events, ["gwcode", "event_year"])
    surveyed = analysis.where("barriers_total is not null").select("gwcode", F.col("year").alias("event_year"))
    own = events.withColumnRenamed("event_year", "own_event")
    comparisons = (complete.join(surveyed, ["gwcode", "event_year"], "left_semi").join(own, "gwcode", "left")
                   .where(F.col("own_event").isNull() | (F.col("own_event") > F.col("event_year") + YEARS_AFTER))
                   .select(F.col("gwcode").alias("comparison"), "event_year", F.col("aid").alias("others")))
    pairs = (targets.withColumnRenamed("aid", "own").join(comparisons, "event_year")
             .where("gwcode <> comparison"))
    write_stage(pairs.groupBy("gwcode").applyInPandas(
        _weights, "gwcode bigint, event_year int, comparison bigint, weight double"), path)
    weights = full.sparkSession.read.parquet(path)
    mixed = (weights.join(comparisons, ["comparison", "event_year"])
             .select("gwcode", "weight", F.posexplode("others").alias("place", "value"))
             .groupBy("gwcode", "place").agg(F.sum(F.col("weight") * F.col("value")).alias("synthetic"),
                                             F.count("*").alias("n_comparison")))
    return (targets.select("gwcode", "event_year", F.posexplode("aid").alias("place", "actual"))
            .join(mixed, ["gwcode", "place"])
            .select("gwcode", (F.col("place") - YEARS_BEFORE).alias("relative_year"),
                    (F.col("event_year") + F.col("place") - YEARS_BEFORE).alias("year"),
                    "actual", "synthetic", "n_comparison"))


def best_cuts(values: np.ndarray) -> list[int]:
    """Where the level of a series breaks: the first place of every segment but the first.

    Segments have three values or more. The cuts minimise the squared deviations
    from the segments' means plus a penalty per cut that grows with the noise
    between neighbouring values. Of equally good choices the one with fewer cuts
    wins, then the one that cuts earlier.
    """
    n = len(values)
    if n < 2 * LEAST_SEGMENT:
        return []
    penalty = math.log(n) * float(np.mean(np.diff(values) ** 2))
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(c)]) for c in (centred, centred ** 2))

    def deviation(start: int, ends: np.ndarray | int):
        return np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start), 0)

    # rest[k][i]: least deviation of the values from i on, cut k times.
    places = np.arange(n + 1)
    rest = [np.array([deviation(i, n) if n - i >= LEAST_SEGMENT else np.inf for i in places])]
    for k in range(1, n // LEAST_SEGMENT):
        rest.append(np.full(n + 1, np.inf))
        for i in range(n - (k + 1) * LEAST_SEGMENT + 1):
            ends = places[i + LEAST_SEGMENT:n]
            rest[k][i] = (deviation(i, ends) + rest[k - 1][ends]).min()
    totals = np.array([r[0] for r in rest]) + penalty * np.arange(len(rest))
    enough = totals.min() + TIE
    left = int(np.flatnonzero(totals <= enough)[0])
    cuts, at, spent = [], 0, penalty * left
    while left:
        ends = places[at + LEAST_SEGMENT:n]
        total = spent + deviation(at, ends) + rest[left - 1][ends]
        # Rounding may put even the best choice a little above the bound.
        cut = int(ends[np.flatnonzero(total <= max(enough, total.min()))[0]])
        spent += float(deviation(at, cut))
        cuts.append(cut)
        at, left = cut, left - 1
    return cuts


def _breaks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for gwcode, years, values in zip(frame["gwcode"], frame["years"], frame["aid"]):
            edges = [0, *best_cuts(np.asarray(values)), len(values)]
            means = [float(np.mean(values[a:b])) for a, b in zip(edges, edges[1:])]
            rows += [(gwcode, years[cut], *both) for cut, *both in zip(edges[1:-1], means, means[1:])]
        yield pd.DataFrame(rows, columns=["gwcode", "year", "mean_before", "mean_after"])


def aid_change_points(full: DataFrame) -> DataFrame:
    """Years in which a country's aid level breaks, with its latest tightening of laws until then."""
    series = (full.where("total_oda_log is not null").groupBy("gwcode")
              .agg(F.array_sort(F.collect_list(F.struct("year", "total_oda_log"))).alias("v"))
              .select("gwcode", F.col("v.year").alias("years"), F.col("v.total_oda_log").alias("aid")))
    found = materialize(series.mapInPandas(_breaks, "gwcode bigint, year int, mean_before double, mean_after double"))
    both = found.unionByName(tightenings(full).select("gwcode", "year", F.col("year").alias("tightened")),
                             allowMissingColumns=True)
    until = Window.partitionBy("gwcode").orderBy("year").rangeBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("last_tightening", F.max("tightened").over(until)).where("mean_before is not null")
            .drop("tightened"))
