"""Column expressions with explicit missing-value rules.

Each helper returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation. The helpers exist because the obvious
Spark spelling of these tests treats NULL differently from what the panel
needs (``NOT (NULL IN ...)`` is NULL, ``/`` by zero raises under ANSI, ``log``
of zero is NULL, ``round`` rounds halves up, ``LIKE '_X'`` treats ``_`` as a
wildcard).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- predicates ---------------------------------------------------------------

def not_in_or_null(c: Column | str, values: Iterable) -> Column:
    """True when ``c`` is NULL or not one of ``values``.

    Written as ``isNull OR NOT isin`` so the Parquet scan can still push it.
    """
    c = col_of(c)
    return c.isNull() | ~c.isin(list(values))


def in_set(c: Column | str, values: Iterable) -> Column:
    """Membership that is never NULL: a NULL value is simply not a member."""
    return F.coalesce(col_of(c).isin(list(values)), F.lit(False))


def is_true(cond: Column) -> Column:
    """A three-valued condition folded to two values, NULL counting as false."""
    return F.coalesce(cond, F.lit(False))


def ends_with_literal(c: Column | str, suffix: str) -> Column:
    """Literal, case-sensitive suffix test (no LIKE wildcards)."""
    return col_of(c).endswith(suffix)


def contains_folded(c: Column | str, needle: str) -> Column:
    """Case-folded substring test; NULL input gives NULL."""
    return F.lower(col_of(c)).contains(needle.lower())


def in_range(c: Column | str, lo, hi_exclusive) -> Column:
    """Half-open range test ``lo <= c < hi``."""
    c = col_of(c)
    return (c >= F.lit(lo)) & (c < F.lit(hi_exclusive))


# -- arithmetic -----------------------------------------------------------------

def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` that gives NULL instead of raising on a zero denominator."""
    return F.try_divide(col_of(num), col_of(den))


def safe_share(part: Column | str, total: Column | str) -> Column:
    """A share in which 0/0 is 0, x/0 is NULL and NULLs propagate."""
    part, total = col_of(part), col_of(total)
    return (F.when((part == 0) & (total == 0), F.lit(0.0))
            .otherwise(F.try_divide(part, total)))


def log_or_null(c: Column | str) -> Column:
    """Natural log defined only for positive inputs; otherwise NULL."""
    c = col_of(c)
    return F.when(c > 0, F.log(c))


def log1p_or_null(c: Column | str) -> Column:
    """``log(1 + x)`` defined only for x > -1; otherwise NULL."""
    c = col_of(c)
    return F.when(c > -1, F.log1p(c))


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Rounding with halves to even (4.5 -> 4), unlike ``round``."""
    return F.bround(col_of(c), scale)


def rescale(c: Column | str, to: tuple[float, float], frm: tuple[float, float]) -> Column:
    """Linear map of ``frm`` onto ``to``, without clamping."""
    (t0, t1), (f0, f1) = to, frm
    return (col_of(c) - F.lit(f0)) / F.lit(f1 - f0) * F.lit(t1 - t0) + F.lit(t0)


def replace_value(c: Column | str, old, new) -> Column:
    """Replaces one sentinel value, passing everything else (NULL too) through."""
    c = col_of(c)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


# -- text and casts ------------------------------------------------------------

def lenient_int(c: Column | str) -> Column:
    """Text to BIGINT after trimming; anything that is not a plain integer is NULL."""
    return F.trim(col_of(c)).try_cast("bigint")


def lenient_double(c: Column | str) -> Column:
    """Text to DOUBLE after trimming; '...', '1 234' and other junk give NULL."""
    t = F.trim(col_of(c))
    plain = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")
    return F.when(plain, t.try_cast("double"))


def leading_number(c: Column | str, sep: str = "/") -> Column:
    """The digits before ``sep`` at the start of the text, as a number."""
    digits = F.regexp_extract(col_of(c), rf"^(\d+){sep}", 1)
    return F.when(digits != "", digits.try_cast("double"))


def decode_references(c: Column | str) -> Column:
    """Text with its HTML character references, named and numeric, decoded once.

    Names are those of the HTML standard library table; an unknown name stays.
    '&amp;' is decoded last so that '&amp;lt;' becomes the literal text '&lt;'.
    """
    names = F.from_json(F.lit(json.dumps({k: chr(v) for k, v in name2codepoint.items()} | {"apos": "'"})),
                        "map<string,string>")

    def decoded(reference: Column) -> Column:
        digits = F.regexp_extract(reference, "^&#([0-9]{1,7});", 1)
        hexed = F.regexp_extract(reference, "^&#[xX]([0-9a-fA-F]{1,6});", 1)
        point = F.when(digits != "", F.hex(digits.try_cast("bigint"))).when(hexed != "", hexed)
        char = F.decode(F.unhex(F.lpad(point, 8, "0")), "UTF-32")
        return F.coalesce(char, F.try_element_at(names, F.regexp_extract(reference, "^&([A-Za-z0-9]+);", 1)),
                          reference)

    found = F.array_distinct(F.regexp_extract_all(col_of(c), F.lit("&#?[A-Za-z0-9]+;"), F.lit(0)))
    found = F.concat(F.array_remove(found, "&amp;"), F.array(F.lit("&amp;")))
    return F.aggregate(found, col_of(c), lambda text, r: F.replace(text, r, decoded(r)))


def html_text(c: Column | str) -> Column:
    """Cell text: tags removed, references decoded, surrounding white space trimmed."""
    out = decode_references(F.regexp_replace(col_of(c), r"<[^>]*>", ""))
    return F.regexp_replace(out, r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def rank_of(c: Column | str, levels: Sequence[str]) -> Column:
    """1-based position of a label in an ordered list; NULL when not listed."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), col_of(c)),
                    F.lit(0)).cast("int")
