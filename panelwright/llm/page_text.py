"""Main text of web pages, told from page furniture by a style tree per site.

The pages of a host are merged into one tree: elements with the same chain of
tags and classes are one node. A node matters if pages differ in what they
have there. Its importance is the entropy, over the host's pages, of its
layout (which elements it holds) and of its content (its text), each as a
share of what it would be if no two pages agreed. Menus, notices and other
template parts repeat, so their branches score low and are cut from each page.

The leaves of the tree are single blocks of text. One matters as far as other
pages with the same element do without it, so a notice among the paragraphs of
an article is cut where most pages repeat it, and the paragraphs stay. Pages
with the same text are copies of one page and count once.

The fewer pages there are, the more of them must agree, and the larger the part
of a page that it keeps in any case: two pages that share most of their text are
versions of one article rather than a template.

What differs from page to page without being the article, such as adverts and
comments, goes by its element (``nav``, ``footer``) or by a word in its class, id
or role, also on sites with a single page. Such a word may also speak of what is
inside an element or beside it (``has-sidebar``, ``comments-open``): an element
that holds the page's article or its headline stays whatever it is called.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelwright.session import materialize

LEAST_IMPORTANCE = 0.5     # approached as pages are added; two pages must agree in full
CONTENT_WEIGHT = 0.75      # the rest is the layout's
LAYOUT, CONTENT, PRESENT, TEXT = range(4)

# Elements whose content is never read, and those without an end tag.
SILENT = frozenset("head button select template iframe object svg canvas noscript audio video map".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are not part of an article, and one that may be wrapped around a whole page.
FURNITURE = frozenset("nav footer aside menu dialog header".split())
MAYBE_FURNITURE = frozenset(["form"])
# Elements within a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby "
                   "rb rp rt s samp small span strike strong sub sup time tt u var".split())
# The page's frame is never left out for its name.
FRAME = frozenset("html body main article".split())
# Text elements and the page's frame are never cut as a whole, only single texts in them.
KEPT = frozenset("html body main article p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th tr tbody".split())
# An element ends where one of these starts, though it has no end tag.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Words in a class, id or role that mark furniture.
NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter "
                  "notice pager pagination popup promo related replies share sharing sidebar signup social "
                  "sponsor sponsored subscribe toolbar widget".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_TELLING = re.compile("class|id|role|style", re.I)     # attributes that may leave out a line element
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
ARTICLE, MAYBE, CERTAIN = "article", "maybe", "certain"


class Element(NamedTuple):
    tag: str
    path: int              # hash of the chain of tags and classes down to here
    silent: bool
    role: str              # whether it frames the article or is furniture; '' if unknown


def _opened(tag: str, attributes: str, parent: Element, in_article: bool) -> Element:
    given = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
    words = {w for name in ("class", "id", "role") for w in re.split(r"[^a-z]+", given.get(name, "").lower())} - {""}
    if tag in ("article", "main"):
        role = ARTICLE
    elif tag in FURNITURE and not (tag == "header" and in_article):
        role = CERTAIN
    elif tag not in FRAME and (tag in MAYBE_FURNITURE or words & NAMES or not in_article and "header" in words):
        role = MAYBE
    else:
        role = ""
    hidden = tag not in ("html", "body") and ("hidden" in given or bool(_NOT_SHOWN.search(given.get("style", ""))))
    # A line element is too small to hold the article.
    silent = parent.silent or tag in SILENT or hidden or tag in INLINE and role == MAYBE
    return Element(tag, _hash(f"{parent.path} {tag} {' '.join(sorted(words))}"), silent, role)


def _parsed(page: str | None) -> Iterator[tuple[list[Element], str]]:
    """Every block of text on the page, with the elements around it.

    Character references are decoded and white space is a single space. The
    markup may be broken: missing and stray end tags are taken as browsers do.
    Line elements do not end a block; they only matter where their text is left out.
    """
    stack, parts, at = [Element("", 0, False, "")], [], 0
    page = page or ""

    def block() -> Iterator[tuple[list[Element], str]]:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                yield [e for e in stack[1:] if e.tag not in INLINE], text

    for token in _TOKEN.finditer(page):
        if not stack[-1].silent:
            parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE and stack[-1].tag not in INLINE and not _TELLING.search(token[4]):
            continue
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    if tag not in INLINE:
                        yield from block()
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if tag in VOID:
            if tag == "hr":
                yield from block()
            continue
        in_article = any(e.role == ARTICLE for e in stack)
        if tag in INLINE:
            element = _opened(tag, token[4], stack[-1], in_article)
            # Those within a silent one are followed too, to find its end.
            if element.silent and (not stack[-1].silent or stack[-1].tag in INLINE):
                stack.append(element)
            continue
        yield from block()
        outer = max(i for i, e in enumerate(stack) if e.tag not in INLINE)
        ends = ENDED_BY.get(stack[outer].tag, ())
        if outer and (ends is None or tag in ends):
            del stack[outer:]
        stack.append(_opened(tag, token[4], stack[-1], in_article))
    if not stack[-1].silent:
        parts.append(page[at:])
    yield from block()


def blocks(page: str | None) -> list[tuple[list[Element], str, bool]]:
    """Every block of text with the elements around it, and whether it is furniture by their names.

    An element with a name of furniture is none if it holds the article, or a
    headline with something else, or all there is.
    """
    found = list(_parsed(page))
    holds: dict[int, set[str]] = {}
    for around, _ in found:
        inner = {"headline" if around and around[-1].tag == "h1" else "other"}
        for element in reversed(around):
            if element.role == CERTAIN:
                break
            if element.role == MAYBE:
                holds.setdefault(element.path, set()).update(inner)
            elif element.role == ARTICLE:
                inner.add(ARTICLE)
    frames = {path for path, inner in holds.items() if ARTICLE in inner or {"headline", "other"} <= inner}
    marked = [(around, text, any(e.role == CERTAIN or e.role == MAYBE and e.path not in frames for e in around))
              for around, text in found]
    if all(furniture for *_, furniture in marked):
        return [(around, text, any(e.role == CERTAIN for e in around)) for around, text in found]
    return marked


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def _leaf(around: list[Element], text: str) -> int:
    """The node of a single text in its element."""
    return _hash(f"{around[-1].path if around else 0} {text}")


def main_text(page: str | None, template: frozenset[int] | set[int] = frozenset(), pages: int = 1) -> str:
    """The page's blocks outside the template branches, joined by spaces.

    ``pages`` is how many pages the template was seen on. A page that would be
    left with less than that fraction of its letters is returned whole.
    """
    found = [(around, text) for around, text, furniture in blocks(page) if not furniture]
    own = [text for around, text in found
           if not template or not (_leaf(around, text) in template or any(e.path in template for e in around))]
    if sum(map(len, own)) < sum(len(text) for _, text in found) // pages:
        own = [text for _, text in found]
    return " ".join(own)


def host_of(url: Column | str) -> Column:
    """The lower-case host of a URL, '' if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")),
                                    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _observations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which layout, content and texts each node has on each page."""
    for frame in frames:
        rows = []
        for host, page in zip(frame["host"], frame["html"]):
            content: dict[int, list[str]] = {}
            layout: dict[int, list[str]] = {}
            leaves, texts = set(), []
            for around, text, _ in blocks(page):
                texts.append(text)
                path = around[-1].path if around else 0
                leaves |= {(path, PRESENT, 0), (path, TEXT, _leaf(around, text))}
                for i, element in enumerate(around):
                    if element.tag not in KEPT:
                        content.setdefault(element.path, []).append(text)
                        layout.setdefault(element.path, []).append(
                            around[i + 1].tag if i + 1 < len(around) else "")
            copy = _hash("\n".join(texts))
            rows += [(host, copy, *leaf) for leaf in leaves]
            rows += [(host, copy, path, kind, _hash("\n".join(value)))
                     for kind, values in ((LAYOUT, layout), (CONTENT, content)) for path, value in values.items()]
        yield pd.DataFrame(rows, columns=["host", "copy", "path", "kind", "value"])


def template_nodes(pages: DataFrame) -> DataFrame:
    """``host, template, pages``: hashes of the branches and texts that carry little of
    their own, and on how many pages the most frequent one could be judged.

    Reads ``host, html``. Most pages must share a node for it to be listed, so
    the lists are much smaller than the pages.
    """
    counts = materialize(
        pages.select("host", "html")
        .mapInPandas(_observations, "host string, copy bigint, path bigint, kind int, value bigint").distinct()
        .groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
        .where((F.col("kind") != TEXT) | (F.col("n") > 1)))
    # A single page has no entropy, so its nodes stay unjudged.
    entropy = F.try_divide(F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n"), F.log(F.sum("n")))
    weight = F.when(F.col("kind") == CONTENT, CONTENT_WEIGHT).otherwise(1 - CONTENT_WEIGHT)
    branches = (counts.where(F.col("kind").isin(LAYOUT, CONTENT))
                .groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), entropy.alias("entropy"))
                .groupBy("host", F.col("path").alias("node"))
                .agg(F.max("pages").alias("pages"), F.sum(weight * F.col("entropy")).alias("importance")))
    present = counts.where(F.col("kind") == PRESENT).select("host", "path", F.col("n").alias("pages"))
    texts = (counts.where(F.col("kind") == TEXT).join(present, ["host", "path"])
             .select("host", F.col("value").alias("node"), "pages", (1 - F.col("n") / F.col("pages")).alias("importance")))
    return (branches.union(texts)
            .where(F.col("importance") < LEAST_IMPORTANCE * (1 - 1 / F.col("pages")))
            .groupBy("host").agg(F.collect_list("node").alias("template"), F.max("pages").alias("pages")))


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series, templates: pd.Series, seen_on: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) if template is None else main_text(page, frozenset(template.tolist()), int(n))
                      for page, template, n in zip(pages, templates, seen_on)], dtype=object)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    The whole page is read; a NULL, empty or text-free page has the text ''.
    Pages without a host in their URL are compared with each other. Repeated
    rows are kept, other columns ignored.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_of("url").alias("host"))
    templates = materialize(template_nodes(pages))
    return (pages.join(templates, "host", "left")
            .select("page_id", "url", _main_texts("html", "template", "pages").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
