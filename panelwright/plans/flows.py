"""Aid flows seen as a whole: totals at every level of detail, and the network of donors and recipients."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.aggregate import sum_or_zero
from panelwright.operators.keys import bounded_broadcast
from panelwright.session import materialize

LEVELS = {"region": "by_region", "sector_grouping": "by_sector", "year": "by_year"}
PASSED_ON = 0.85             # of a member's influence; the rest is spread evenly


def aid_cube(tidy_rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Aid by every combination of region, sector band and year, subtotals included.

    ``by_region``, ``by_sector`` and ``by_year`` say which of the columns a row is
    about; the others are NULL. Activities are summed per donor and recipient
    first, so only these sums are repeated for the eight levels, and the numbers
    of distinct donors and recipients are counted on them.
    """
    cells = (tidy_rows.where("recipient_gwcode is not null and year is not null")
             .groupBy("donor_iso3", "recipient_gwcode", "sector_grouping", "year")
             .agg(F.count("*").alias("n"), F.sum("commitment").alias("_all"),
                  F.sum(F.when(F.col("cso_flow"), F.col("commitment"))).alias("_cso")))
    regions = bounded_broadcast(country_codes.select(F.col("gwcode").alias("recipient_gwcode"), "region"))
    return (cells.join(regions, "recipient_gwcode", "left").cube(*LEVELS)
            .agg(*[(F.grouping(c) == 0).alias(name) for c, name in LEVELS.items()],
                 F.sum("n").alias("n_activities"), F.count_distinct("donor_iso3").alias("n_donors"),
                 F.count_distinct("recipient_gwcode").alias("n_recipients"),
                 sum_or_zero("_all").alias("total_commitment"), sum_or_zero("_cso").alias("cso_commitment"))
            .where("n_activities > 0")
            .select(*LEVELS.values(), *LEVELS, "n_activities", "n_donors", "n_recipients",
                    "total_commitment", "cso_commitment"))


def _influence(frame: pd.DataFrame) -> pd.DataFrame:
    """Solves for the influence of all members of a year at once."""
    members = [frame[role].astype("category") for role in ("donor", "recipient")]
    n_donors, n = len(members[0].cat.categories), sum(len(m.cat.categories) for m in members)
    strength = np.zeros((n, n))
    strength[members[0].cat.codes, members[1].cat.codes.to_numpy(dtype=int) + n_donors] = frame["strength"] / frame["strength"].max()
    strength += strength.T
    share = strength / strength.sum(axis=0)
    return pd.DataFrame({"year": frame["year"].iloc[0],
                         "role": ["donor"] * n_donors + ["recipient"] * (n - n_donors),
                         "code": [*members[0].cat.categories, *members[1].cat.categories],
                         "n_ties": (strength > 0).sum(axis=0),
                         "influence": np.linalg.solve(np.eye(n) - PASSED_ON * share, np.full(n, (1 - PASSED_ON) / n))})


def aid_network_rank(tidy_rows: DataFrame) -> DataFrame:
    """How influential every donor and recipient is in the aid network of each year.

    A member passes most of its influence on to those it is tied to, in
    proportion to the aid between them. Activities are summed to one tie per
    donor, recipient and year first; a year's ties are as many as there are pairs
    of country codes at most, and are solved for together.
    """
    ties = (tidy_rows.where("year is not null")
            .groupBy("year", F.col("donor_iso3").alias("donor"), F.col("recipient_iso3").alias("recipient"))
            .agg(F.sum("commitment").alias("strength")).where("strength > 0"))
    return materialize(ties.groupBy("year").applyInPandas(
        _influence, "year int, role string, code string, n_ties bigint, influence double"))
