"""Rule-based quality filter: one table of thresholds, one projection.

All measures are Spark expressions over the whole text. Each rule bounds one
measure; a document passes when every rule that applies to its length holds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that with for was this are be it on as by from or an at not "
    "der die das und ist von den zu mit für im ein eine nicht auf des dem sich als "
    "de la le les et en un une du que qui dans est pour par sur pas au "
    "el los las y del se por con una para al lo no su").split()


class Rule(NamedTuple):
    name: str
    measure: str
    low: float | None
    high: float | None
    from_words: int = 0


RULES = (
    Rule("word_length", "mean_word_chars", 2.5, 14.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.02, None, from_words=100),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def words_in_repeats(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that the text holds twice or more."""
    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; their places, back in text
        # order, each add the words that the previous one did not cover.
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def places(rows: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
            repeated = F.filter(rows, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.array_sort(F.transform(repeated, lambda x: x["i"]))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            _let(ordered, places), start,
            lambda acc, i: F.struct(i.alias("last"),
                                    (acc["total"] + F.least(F.lit(window), i - acc["last"])).alias("total")),
            lambda acc: acc["total"])

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - window),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        return F.when(F.size(w) > window, _let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).otherwise(0)

    return _let(words, count)


def measure(docs: DataFrame) -> DataFrame:
    """Adds the measures the rules read; a NULL text counts as an empty one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANK, "") != "")
    counted = docs.select(
        "doc_id",
        _let(words, lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            words_in_repeats(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(w, lambda word: word.isin(*STOP_WORDS))).alias("n_stop_words"),
        )).alias("w"),
        _let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))).alias("l"),
        (F.length(text) - _count_of(text, BLANK)).cast("bigint").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("bigint").alias("n_symbols"))
    counted = counted.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols")
    return counted.withColumns({
        "mean_word_chars": F.try_divide("word_chars", "n_words"),
        "stop_word_share": F.try_divide("n_stop_words", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "repeated_line_share": F.try_divide("n_dup_lines", "n_lines")})


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The name of the first rule a measured row breaks, NULL if none."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when((F.col("n_words") >= rule.from_words) & outside, F.lit(rule.name)))
    return F.coalesce(*broken, F.lit(None).cast("string"))


def quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict for every row of ``doc_id, text``; other columns are ignored.

    ``base_failed`` marks texts with fewer than ten words or with more than a
    fifth of their words in repeated five-word windows; ``broken_rule`` names
    the first rule of the table that the text breaks. ``kept`` needs neither.
    NULL and empty texts have no words and fail; repeated rows are judged alike.
    """
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    judged = measure(docs).withColumns({"base_failed": base, "broken_rule": verdict(rules)})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("broken_rule").isNull()).alias("kept"),
        "broken_rule")
