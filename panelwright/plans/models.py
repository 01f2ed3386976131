"""Models of how legal restrictions on NGOs relate to foreign aid.

Each model is a linear regression with country fixed effects (the within
estimator): every variable is centred on its country mean, then ordinary
least squares is solved from the cross-product moments. Spark computes the
country means (one grouped aggregate) and all moments of all models (one
global aggregate with partial aggregation), so only a k x k matrix per model
reaches the driver, where it is solved.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import log1p_or_null, safe_share
from panelwright.plans import aid, countries, governance, laws
from panelwright.session import materialize
from panelwright.sources.tables import Sources

OUTCOMES = ["total_oda_log", "prop_contentious", "prop_cso"]
TERMS = ["barriers_total_std_lag1", "v2x_polyarchy", "v2x_corr", "year_c"]
MODEL_FIRST_YEAR, MODEL_END_YEAR = 1990, 2024


def model_frame(s: Sources) -> DataFrame:
    """Country-years with aid outcomes, lagged restrictions and controls.

    Uses the aid, law and governance sources only; every input is at
    country-year grain before the joins.
    """
    cc = s.country_codes
    law = countries.law_source(s.law_survey, cc)
    skeleton = countries.panel_skeleton(cc, law)
    restrictions = laws.restriction_index(law).select(
        "gwcode", (F.col("year") + 1).alias("year"),
        F.col("barriers_total_std").alias("barriers_total_std_lag1"))
    rollup = (aid.recipient_year_rollup(aid.tidy(s.aid_activities, cc))
              .withColumnRenamed("recipient_gwcode", "gwcode"))
    gov = governance.indicators(s.governance_scores, cc).where(
        F.col("gwcode").isNotNull()).select("gwcode", "year", "v2x_polyarchy", "v2x_corr")
    df = (skeleton.select("gwcode", "year", "year_c")
          .where((F.col("year") >= MODEL_FIRST_YEAR) & (F.col("year") < MODEL_END_YEAR))
          .join(rollup, ["gwcode", "year"], "left")
          .fillna(0.0, subset=["total_oda", "oda_contentious_high", "oda_cso_total"])
          .join(restrictions, ["gwcode", "year"], "left")
          .join(gov, ["gwcode", "year"], "left"))
    return df.select("gwcode", "year", F.col("year_c").cast("double"),
                     log1p_or_null("total_oda").alias("total_oda_log"),
                     safe_share("oda_contentious_high", "total_oda").alias("prop_contentious"),
                     safe_share("oda_cso_total", "total_oda").alias("prop_cso"),
                     "barriers_total_std_lag1", "v2x_polyarchy", "v2x_corr")


def within_moments(df: DataFrame, ys: Sequence[str], xs: Sequence[str],
                   entity: str = "gwcode") -> dict[str, dict]:
    """Cross-product moments of country-centred outcomes and regressors.

    Each outcome uses the rows where it and every regressor are present, so
    the models may differ in their rows; all of them are still computed in
    two passes: one grouped aggregate for the per-country means (masked per
    outcome) and one global aggregate for every moment of every model.
    """
    rows = df.where(F.col(entity).isNotNull())

    def present(c):
        return F.col(c).isNotNull() & ~F.isnan(c)
    masks = {}
    for y in ys:
        m = present(y)
        for x in xs:
            m = m & present(x)
        masks[y] = m
    means = rows.groupBy(entity).agg(*[
        F.avg(F.when(masks[y], F.col(c))).alias(f"_m_{i}_{c}")
        for i, y in enumerate(ys) for c in [y, *xs]])
    centred = rows.join(means, entity).select(entity, *[
        F.when(masks[y], F.col(c) - F.col(f"_m_{i}_{c}")).alias(f"_c_{i}_{c}")
        for i, y in enumerate(ys) for c in [y, *xs]])
    aggs = []
    for i, y in enumerate(ys):
        cols = [y, *xs]
        first = F.col(f"_c_{i}_{y}")
        aggs += [F.count(first).alias(f"{i}|n"),
                 F.countDistinct(F.when(first.isNotNull(), F.col(entity))).alias(f"{i}|g")]
        for j, a in enumerate(cols):
            for b in cols[j:]:
                aggs.append(F.sum(F.col(f"_c_{i}_{a}") * F.col(f"_c_{i}_{b}"))
                            .alias(f"{i}|{a}__{b}"))
    row = centred.agg(*aggs).first().asDict()
    out = {}
    for i, y in enumerate(ys):
        prefix = f"{i}|"
        out[y] = {k[len(prefix):]: v for k, v in row.items() if k.startswith(prefix)}
    return out


def solve_within(m: dict, y: str, xs: Sequence[str]) -> list[dict]:
    """OLS coefficients and classical standard errors from the moments."""
    k = len(xs)
    n, g = int(m["n"] or 0), int(m["g"] or 0)

    def mom(a, b):
        return m.get(f"{a}__{b}", m.get(f"{b}__{a}")) or 0.0
    xtx = np.array([[mom(a, b) for b in xs] for a in xs], dtype=float)
    xty = np.array([mom(a, y) for a in xs], dtype=float)
    yty = mom(y, y)
    dof = n - g - k
    out = []
    if n == 0 or dof <= 0 or np.linalg.matrix_rank(xtx) < k:
        return [dict(term=t, estimate=None, std_error=None, t_value=None, n_obs=n,
                     n_countries=g, r2_within=None) for t in xs]
    inv = np.linalg.inv(xtx)
    beta = inv @ xty
    rss = max(yty - float(beta @ xty), 0.0)
    sigma2 = rss / dof
    r2 = 1.0 - rss / yty if yty > 0 else None
    for i, t in enumerate(xs):
        se = math.sqrt(max(sigma2 * inv[i, i], 0.0))
        out.append(dict(term=t, estimate=float(beta[i]), std_error=se,
                        t_value=float(beta[i]) / se if se > 0 else None,
                        n_obs=n, n_countries=g, r2_within=r2))
    return out


MODEL_SCHEMA = ("outcome STRING, term STRING, estimate DOUBLE, std_error DOUBLE, "
                "t_value DOUBLE, n_obs BIGINT, n_countries BIGINT, r2_within DOUBLE")


def restriction_effect_model(s: Sources, outcomes: Sequence[str] = OUTCOMES,
                             terms: Sequence[str] = TERMS) -> DataFrame:
    """One row per outcome and term of the fixed-effects models."""
    # The frame is at country-year grain (small whatever the activity volume)
    # and is read twice, for the means and for the moments, so it is stored.
    moments = within_moments(materialize(model_frame(s)), outcomes, terms)
    rows = []
    for y in outcomes:
        for r in solve_within(moments[y], y, terms):
            rows.append((y, r["term"], r["estimate"], r["std_error"], r["t_value"],
                         r["n_obs"], r["n_countries"], r["r2_within"]))
    return s.spark.createDataFrame(rows, MODEL_SCHEMA)
