"""Tables inside fetched HTML pages, read with Spark's regular-expression functions.

Flat tables only: the table inside the element with a given id is located,
its body rows are split out with ``regexp_extract_all`` and ``posexplode``
(row order within the page is kept), and each row's cells are split the same
way and reduced to their text. Every page is parsed by the task that reads it;
nothing is shuffled except the row numbering, which is per page.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import html_text

_TAG = r"""(?is)<([a-z][a-z0-9]*)\b[^>]*\bid\s*=\s*["']{id}["'][^>]*>"""
_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
_BODY = r"(?s)<tbody\b[^>]*>(.*)</tbody>"
_ROW = r"(?s)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?s)<td\b[^>]*>(.*?)</td>"


def element_content(html: Column | str, element_id: str) -> Column:
    """What stands between the tags of the element with an id, '' if there is none.

    The text after its start tag is cut at every start and end tag of the same
    name, and pieces are taken until as many elements have ended as begun.
    """
    start = _TAG.format(id=re.escape(element_id))
    tag = F.regexp_extract(html, start, 1)
    after = F.regexp_extract(html, start + "(.*)", 2)
    pieces = F.regexp_extract_all(after, F.concat(F.lit("(?is).*?(?:</?"), tag, F.lit(r"\b[^>]*>|\z)")), F.lit(0))
    ends = lambda piece: piece.rlike(r"(?s)</[^<>]*>\z")
    starts = lambda piece, name: F.rlike(piece, F.concat(F.lit("(?is)<"), name, F.lit(r"\b[^>]*>\z")))
    state = F.struct(F.lit(1).alias("depth"), F.lit("").alias("text"))
    content = F.aggregate(
        pieces, state,
        lambda acc, piece: F.when(acc["depth"] == 0, acc).otherwise(F.struct(
            (acc["depth"] + F.when(ends(piece), -1).when(starts(piece, tag), 1).otherwise(0)).alias("depth"),
            F.concat(acc["text"], piece).alias("text"))),
        lambda acc: acc["text"])
    return F.when(tag != "", content).otherwise("")


def holds_table(html: Column | str, container_id: str) -> Column:
    """Whether a table begins inside the element with the given id, even one without rows."""
    return element_content(html, container_id).rlike(r"(?i)<table\b")


def html_table_rows(pages: DataFrame, html_col: str, container_id: str,
                    keep: Sequence[str]) -> DataFrame:
    """One row per body row of the table inside ``container_id``.

    Returns the ``keep`` columns, ``row_number`` (from 1, in page order) and
    ``cells``, the row's cell texts with tags removed, entities decoded and
    surrounding white space trimmed. Pages without such a table give no rows;
    header rows (``th`` cells only) are skipped.
    """
    table = F.regexp_extract(element_content(html_col, container_id), _TABLE, 1)
    found = pages.select(*keep, table.alias("_table")).where(F.col("_table") != "")
    body = F.regexp_extract("_table", _BODY, 1)
    body = F.when(body != "", body).otherwise(F.col("_table"))
    rows = (found.select(*keep, F.posexplode(F.regexp_extract_all(body, F.lit(_ROW), 1))
                         .alias("_pos", "_tr"))
            .withColumn("_cells", F.regexp_extract_all("_tr", F.lit(_CELL), 1))
            .where(F.size("_cells") > 0))
    w = Window.partitionBy(*keep).orderBy("_pos")
    return rows.select(*keep, F.row_number().over(w).cast("int").alias("row_number"),
                       F.transform("_cells", html_text).alias("cells"))
