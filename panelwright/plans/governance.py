"""Governance indicators in the panel code scheme, and regime classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import round_half_even
from panelwright.operators.keys import translate_codes
from panelwright.operators.series import group_mean_fill
from panelwright.sources.tables import GOVERNANCE_INDICATORS

FIRST_YEAR = 1980

# East Germany, left out of every panel.
DROPPED_CODE = 265

# Governance codes (COW scheme) whose panel code is fixed by hand.
CODE_OVERRIDES = {403: 403, 591: 591, 679: 678, 935: 935, 816: 816, 260: 260, 315: 316}

# The one country whose corruption index has gaps that are filled with the
# country's own mean.
CORRUPTION_FILL_GWCODE = 692

# Regime classes run 0-9; a country whose mean class rounds to this or less
# counts as an autocracy.
AUTOCRACY_MAX_CLASS = 4


def indicators(governance: DataFrame, country_codes: DataFrame) -> DataFrame:
    rows = governance.where((F.col("year") >= FIRST_YEAR) & F.col("cow_code").isNotNull()
                            & (F.col("cow_code") != DROPPED_CODE))
    coded = translate_codes(rows, "cow_code", country_codes, "cowcode", "gwcode", "gwcode",
                            overrides=CODE_OVERRIDES)
    out = coded.select("gwcode", "year", *GOVERNANCE_INDICATORS)
    return group_mean_fill(out, "gwcode", ["v2x_corr"],
                           scope=F.col("gwcode") == CORRUPTION_FILL_GWCODE)


def mean_fill_all(indicator_rows: DataFrame) -> DataFrame:
    """Every indicator gap filled with the same country's mean of that indicator."""
    return group_mean_fill(indicator_rows, "gwcode", GOVERNANCE_INDICATORS)


def regime_class(indicator_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    means = (indicator_rows.where(F.col("gwcode").isNotNull()).groupBy("gwcode")
             .agg(F.avg("v2x_regime_amb").alias("avg_row")))
    return (lookup.select("gwcode").join(means, "gwcode", "left")
            .select("gwcode", "avg_row",
                    (round_half_even("avg_row") <= AUTOCRACY_MAX_CLASS).alias("autocracy")))
