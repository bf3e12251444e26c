"""Stored directory pages: links, the crawl frontier and bank table rows.

Every page is parsed on its own with regular expressions, so the work is
row-local; only the frontier needs a shuffle, grouped by link path with a
map-side running minimum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.text import ANCHOR, CELL, ROW, attribute, inner_text, strip_noise

# Scheme and host at the start of a URL, removed to get the path plus query.
URL_ORIGIN = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"


def page_links(pages: DataFrame) -> DataFrame:
    """One row per named link of each page: page_id, pos (from 1), text, path.

    Anchors are ``a`` elements with an href attribute, after script elements
    and comments are removed; anchors whose text is empty are skipped.
    """
    clean = strip_noise(F.col("html"))
    attrs = F.regexp_extract_all(clean, F.lit(ANCHOR), 1)
    inner = F.regexp_extract_all(clean, F.lit(ANCHOR), 2)
    anchors = F.transform(F.arrays_zip(attrs.alias("a"), inner.alias("t")), lambda x: F.struct(
        attribute(x["a"], "href").alias("path"),
        inner_text(x["t"]).alias("text")))
    kept = F.filter(anchors, lambda x: x["path"].isNotNull() & (x["text"] != ""))
    return pages.select("page_id", "fetched_at", "country", F.posexplode(kept).alias("pos", "a")) \
        .select("page_id", "fetched_at", "country", (F.col("pos") + 1).cast("int").alias("pos"),
                F.col("a.text").alias("text"), F.col("a.path").alias("path"))


def frontier(pages: DataFrame) -> DataFrame:
    """Links whose path no page has yet, from their first occurrence.

    First is by page fetched_at, then page_id, then anchor position.
    """
    known = pages.select(F.regexp_replace("url", URL_ORIGIN, "").alias("path")).distinct()
    links = page_links(pages)
    first = links.groupBy("path").agg(F.min_by(
        F.struct("text", "page_id", "country"), F.struct("fetched_at", "page_id", "pos")).alias("f"))
    return first.join(known, "path", "left_anti").select(
        "path", F.col("f.text").alias("text"), F.col("f.page_id").alias("page_id"),
        F.col("f.country").alias("country"))


def bank_rows(pages: DataFrame) -> DataFrame:
    """Bank rows from page tables: rows of at least 5 td cells whose first
    cell, without its first '.', is empty or all digits."""
    clean = strip_noise(F.col("html"))
    rows = F.regexp_extract_all(clean, F.lit(ROW), 2)
    cells = F.transform(rows, lambda r: F.transform(
        F.regexp_extract_all(r, F.lit(CELL), 2), lambda c: inner_text(c)))
    counted = F.filter(cells, lambda c: (F.size(c) >= 5) & F.regexp_replace(
        c[0], r"^([^.]*)\.", "$1").rlike(r"^[0-9]*$"))
    return pages.select("page_id", "country", F.posexplode(counted).alias("pos", "c")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("row_no"),
        F.col("c")[1].alias("name"), F.col("c")[2].alias("city"), F.col("c")[3].alias("branch"),
        F.col("c")[4].alias("swift"), "country")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each url (by fetched_at, ties to the highest page_id)."""
    latest = pages.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return pages.join(latest.select("page_id"), "page_id", "left_semi")


def clicks_from(pages: DataFrame, start: str, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every stored or reachable path: least number of links from a start page, and stored fetches.

    Start pages are stored paths that begin with ``start``.  Each round follows the links
    of the paths found in the round before, and drops those already known, so loops end.
    ``store`` writes a table and reads it back, to keep every round's plan short.
    """
    stored = pages.withColumn("path", F.regexp_replace("url", URL_ORIGIN, ""))
    fetches = stored.groupBy("path").agg(F.count(F.lit(1)).alias("fetches"))
    # A link's target is also called path.
    links = page_links(stored).join(stored.select("page_id", F.col("path").alias("source")), "page_id") \
        .select("source", F.col("path").alias("target")).distinct()
    links = store(links, "links")
    found = store(fetches.filter(F.col("path").startswith(start)).select("path", F.lit(0).alias("clicks")), "clicks-0")
    last, rounds = found, 0
    while not last.isEmpty():
        rounds += 1
        reached = links.join(last, links["source"] == last["path"]).select(F.col("target").alias("path")).distinct()
        last = store(reached.join(found, "path", "left_anti").withColumn("clicks", F.lit(rounds)), f"clicks-{rounds}")
        found = found.union(last)
    return found.join(fetches, "path", "full").select("path", "clicks", F.coalesce("fetches", F.lit(0)).alias("fetches"))
