"""Dropping lines that a site repeats on many of its pages: menus, notices, footers.

A line is boilerplate on a site when more than ``max_ratio`` of the site's pages have it,
and at least ``min_pages`` of them: by default two, as a line on one page is not repeated.
Pages with the same text count as one page, so a page that was fetched a thousand times does
not make its own lines look like boilerplate.

Near copies of a page differ, so they count as pages, and what they share looks repeated. Where
such copies matter, ``own_share`` tells them from pages with a notice: only pages that keep at
least this share of their characters without the lines in question speak for dropping a line.
Near copies would keep next to nothing, so their text stays.

Pages are never taken apart and put together again. The boilerplate lines of each site,
as hashes, are joined to the site's pages, and each page's text is filtered in place. A
site cannot have more than (lines a page / ``max_ratio``) such lines, so the list is short
however many pages there are.

Defined results for odd rows: blank lines are always kept. Lines are compared without the
white space around them. A null site counts as a site of its own name. A null text stays
null. A page may end up with an empty text, but no row is dropped. Repeated rows stay, and
other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.texts import column, small_side
from ordermart.operators.common import materialize

MAX_RATIO = 0.1
MIN_PAGES = 2


def _hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\u00a0")))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _site(site: str) -> Column:
    return F.coalesce(column(site).cast("string"), F.lit("\u0000null"))


def boilerplate(pages: DataFrame, site: str, text: str, max_ratio: float, min_pages: int, total: DataFrame | None = None) -> DataFrame:
    """``site`` and ``repeated``, the hashes of the site's boilerplate lines.

    ``total`` has each ``site``'s number of different pages, if ``pages`` are only some of them.
    """
    shown = pages.select(
        _site(site).alias("site"),
        F.xxhash64(column(text)).alias("page"),
        F.array_distinct(F.transform(_lines(column(text)), _hash)).alias("lines"),
    ).filter("lines IS NOT NULL")
    seen = shown.select("site", "page", F.explode("lines").alias("line")).filter(F.col("line") != _hash(F.lit("")))
    counts = seen.groupBy("site", "line", "page").count().groupBy("site", "line").agg(F.count("*").alias("pages"))
    frequent = counts.filter(F.col("pages") >= min_pages).join(page_totals(pages, site, text) if total is None else total, "site")
    return (
        frequent.filter(F.col("pages") > max_ratio * F.col("total"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("repeated"))
    )


def page_totals(pages: DataFrame, site: str, text: str) -> DataFrame:
    """``site`` and ``total``, its number of different pages."""
    shown = pages.filter(column(text).isNotNull()).select(_site(site).alias("site"), F.xxhash64(column(text)).alias("page"))
    return shown.groupBy("site", "page").count().groupBy("site").agg(F.count("*").alias("total"))


def _without(pages: DataFrame, site: str, text: str, repeated: DataFrame) -> DataFrame:
    """``pages`` with ``\\0good``, the lines that are not ``repeated`` on their site; null if all stay."""
    repeated = small_side(repeated.toDF("\u0000site", "\u0000repeated"))
    marked, bad = pages.join(repeated, _site(site) == F.col("\u0000site"), "left"), F.col("\u0000repeated")
    good = F.filter(_lines(column(text)), lambda line: ~F.array_contains(bad, _hash(line)))
    return marked.withColumn("\u0000good", F.when(bad.isNotNull(), good))


def drop_boilerplate_lines(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    dropped: str | None = None,
    own_share: float = 0.0,
) -> DataFrame:
    """``pages`` with the boilerplate lines of each page's site taken out of its text.

    ``dropped`` names a column to add with the number of lines taken out.
    """
    repeated = materialize(boilerplate(pages, site, text, max_ratio, min_pages))
    if own_share:
        left = F.length(F.array_join("\u0000good", "\n"))
        own = _without(pages.select(column(site), column(text)), site, text, repeated)
        own = own.filter(F.col("\u0000good").isNotNull() & (left >= own_share * F.length(column(text))))
        repeated = materialize(boilerplate(own, site, text, max_ratio, min_pages, page_totals(pages, site, text)))
    marked = _without(pages, site, text, repeated)
    cleaned = F.when(F.col("\u0000good").isNull(), column(text)).otherwise(F.array_join("\u0000good", "\n"))
    columns = [cleaned.alias(c) if c == text else column(c) for c in pages.columns if c != dropped]
    if dropped:
        columns.append(F.coalesce(F.size(_lines(column(text))) - F.size("\u0000good"), F.lit(0)).cast("long").alias(dropped))
    return marked.select(*columns)


def page_lines(html: Column) -> Column:
    """The visible text of a web page, one line for each block such as a paragraph."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, r"\s+", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|h[1-6]|li|ul|ol|nav|article|header|footer|title|tr|table|br)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return F.btrim(F.regexp_replace(text, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def site_name(url: Column) -> Column:
    """The host of a URL in lower case, without user name and port; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def clean_pages(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per web page: its host, its text without the host's boilerplate, and lines dropped."""
    shown = pages.select("page_id", site_name(F.col("url")).alias("host"), page_lines(F.col("html")).alias("text"))
    # Reading the HTML takes most of the time, and the text is needed more than once.
    return drop_boilerplate_lines(materialize(shown), "host", "text", max_ratio, min_pages, dropped="n_dropped")
