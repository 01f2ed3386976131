"""Key harmonisation: code translation, name matching, lookups.

Dimension tables here (the country code dictionary and things derived from
it) hold one row per country, so they are broadcast once their size has been
checked. Fact-sized inputs are first reduced to their distinct keys, matched,
and joined back, so the expensive match runs once per distinct value rather
than once per fact row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimensions larger than this are not broadcast; the join is left to Spark's
# planner (sort-merge, or a broadcast chosen by AQE from runtime sizes).
MAX_BROADCAST_ROWS = 100_000


_checked_sizes: dict[tuple[int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first.

    The check reads at most ``max_rows + 1`` rows of the dimension, once per
    distinct plan in this process. A larger dimension is returned without the
    hint, so Spark falls back to a shuffled join (or to a broadcast that AQE
    chooses from the runtime size) instead of shipping an unbounded table to
    every executor. Use it for dictionary tables; frames derived from fact
    tables are left to AQE, which sees their real size after the shuffle.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _checked_sizes:
        _checked_sizes[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _checked_sizes[key] else df


def case_insensitive_pattern(pattern: Column) -> Column:
    """Java regex flags: case-insensitive for every letter, accented ones too."""
    return F.concat(F.lit("(?iU)"), pattern)


def match_names(names: DataFrame, name_col: str, dictionary: DataFrame,
                pattern_col: str = "name_pattern", key_col: str = "gwcode",
                max_dictionary_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Matches free-text names against a dictionary of regular expressions.

    Returns one row per distinct name with ``n_matches`` (how many dictionary
    rows match somewhere in the name, ignoring case) and ``key_col`` (the key
    of the only match, else NULL). ``names`` is reduced to distinct values
    before the match; the dictionary is broadcast behind a size check and
    joined on the regex condition, so only matching pairs are produced.
    """
    distinct_names = names.select(F.col(name_col).alias("_name")).where(
        F.col("_name").isNotNull()).distinct()
    dic = bounded_broadcast(
        dictionary.select(F.col(pattern_col).alias("_pattern"), F.col(key_col).alias("_key"))
        .where(F.col("_pattern").isNotNull()),
        max_dictionary_rows)
    hits = distinct_names.join(
        dic, F.rlike(F.col("_name"), case_insensitive_pattern(F.col("_pattern"))), "left")
    return (hits.groupBy("_name")
            .agg(F.count("_key").cast("int").alias("n_matches"),
                 F.min("_key").alias("_k"))
            .select(F.col("_name").alias(name_col), "n_matches",
                    F.when(F.col("n_matches") == 1, F.col("_k")).alias(key_col)))


def unique_code_map(dictionary: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """``from -> to`` for codes carried by exactly one dictionary row.

    Codes shared by several rows map to NULL (ambiguous) rather than to an
    arbitrary choice, and NULL codes are dropped.
    """
    return (dictionary.where(F.col(from_col).isNotNull())
            .groupBy(from_col)
            .agg(F.count("*").alias("_n"), F.min(to_col).alias("_to"))
            .select(F.col(from_col).alias("_from"),
                    F.when(F.col("_n") == 1, F.col("_to")).alias("_to")))


def translate_codes(df: DataFrame, code_col: str, dictionary: DataFrame, from_col: str,
                    to_col: str, out_col: str,
                    overrides: Mapping | None = None) -> DataFrame:
    """Adds ``out_col`` translating ``code_col`` through a code dictionary.

    An override wins; otherwise the ``to_col`` of the only dictionary row whose
    ``from_col`` equals the code; NULL when there is none or several. The
    override table is a literal map, the dictionary a checked broadcast.
    """
    mapping = bounded_broadcast(unique_code_map(dictionary, from_col, to_col))
    joined = df.join(mapping, F.col(code_col) == F.col("_from"), "left")
    translated = F.col("_to")
    if overrides:
        override_map = F.create_map(*[x for k, v in overrides.items()
                                      for x in (F.lit(k), F.lit(v))])
        code = F.col(code_col)
        translated = F.when(code.isin(list(overrides)), override_map[code]).otherwise(translated)
    return joined.withColumn(out_col, translated.cast("bigint")).drop("_from", "_to")


def recode(c: Column | str, mapping: Mapping) -> Column:
    """Maps listed values and passes every other value through."""
    c = F.col(c) if isinstance(c, str) else c
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def null_safe_semi(df: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Semi or anti join in which NULL keys match NULL keys."""
    k = keys.select([F.col(c).alias(f"_k_{c}") for c in on]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in on]
    return df.join(k, cond, how)


def asof_band_join(df: DataFrame, value_col: str, bands: DataFrame, lower_col: str,
                   max_band_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attaches the band whose lower bound is the greatest one not above the value.

    The band table is turned into half-open ranges ``[lower, next lower)``
    (the last range has no upper end) and joined on the range condition,
    broadcast behind a size check. Values below the first bound, and NULL
    values, get NULL band columns; every input row is kept exactly once.
    """
    w = Window.orderBy(lower_col)
    ranges = bands.withColumn("_upper", F.lead(lower_col).over(w))
    ranges = bounded_broadcast(ranges, max_band_rows)
    v = F.col(value_col)
    cond = (v >= ranges[lower_col]) & (ranges["_upper"].isNull() | (v < ranges["_upper"]))
    return df.join(ranges, cond, "left").drop("_upper")


def unmatched_keys(df: DataFrame, key_col: str, dictionary: DataFrame, dict_col: str) -> DataFrame:
    """Keys of ``df`` with no row in the dictionary, with how many rows carry each.

    The facts are reduced to their distinct keys (a partial aggregate) before
    the anti join, so the check costs one pass over the facts.
    """
    keys = dictionary.select(F.col(dict_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (df.groupBy(key_col).agg(F.count(F.lit(1)).alias("n_rows"))
            .join(bounded_broadcast(keys), F.col(key_col).eqNullSafe(F.col("_k")), "left_anti"))
