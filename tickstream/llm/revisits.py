"""Resolution of not-modified revisits in web archives.

An archive that finds a page unchanged stores only a short revisit record.  Its
content is that of the latest earlier full response for the same address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickstream.llm.tables import stored

# Headers that a not-modified answer may renew; all others describe the stored body.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Captures of one address are put in order within such stretches of seconds.
STRETCH = 3600


def canonical_url(url: Column) -> Column:
    """The address without fragment and default port, scheme and host in lower case,
    its parameters sorted."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    start = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(url, F.length(start) + 1)
    start = F.regexp_replace(start, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(start, F.when(path == "", "/").otherwise(path),
                    F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _earlier_responses(records: DataFrame) -> DataFrame:
    """``record_id`` of each revisit, and ``source_id`` of the latest earlier full response.

    Within a stretch of time a window finds it; else it is the last one of the
    latest earlier stretch that has any.  So captures of one address that fill
    many stretches are spread over many tasks.
    """
    full = F.when(F.col("kind") == "response", F.struct("captured", "record_id"))
    light = records.where("url is not null and captured is not null").select(
        "record_id", "kind", "captured", canonical_url(F.col("url")).alias("address"),
        F.floor(F.unix_seconds("captured") / STRETCH).alias("stretch"), full.alias("full"))
    inside = (Window.partitionBy("address", "stretch").orderBy(F.unix_micros("captured"))
              .rangeBetween(Window.unboundedPreceding, -1))
    before = (Window.partitionBy("address").orderBy("stretch")
              .rowsBetween(Window.unboundedPreceding, -1))
    stretches = light.groupBy("address", "stretch").agg(F.max("full").alias("full")).select(
        "address", "stretch", F.last("full", ignorenulls=True).over(before).alias("carried"))
    return (light.withColumn("found", F.max("full").over(inside)).where("kind = 'revisit'")
            .join(stretches, ["address", "stretch"])
            .select("record_id", F.coalesce("found", "carried")["record_id"].alias("source_id")))


def _validator(headers: Column, name: str) -> Column:
    return F.regexp_replace(F.trim(headers[name]), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit record its headers and body.

    ``records``: ``record_id`` (unique), ``kind`` (``response`` or ``revisit``),
    ``url``, ``captured`` (a timestamp), ``headers`` (a map with lower-case names)
    and ``body``.  A revisit's entity tag, or without one its modification date,
    has to equal that of the response.  Returns per revisit: ``record_id``,
    ``url``, ``captured``, ``source_id``, ``outcome``, ``headers`` and ``body``.
    The outcome is ``resolved``, ``no earlier response`` (also for a null url or
    time), ``no validator`` or ``changed``; only resolved ones have a body, the
    others keep their own headers.  Of responses at the same instant the one with
    the largest id counts; one at the revisit's own instant is not earlier.  Repeated
    rows of a revisit each get their result.
    """
    # Each record once, so that repeated rows stay as many as they were.
    sources = stored(_earlier_responses(records).dropDuplicates(["record_id"]), "sources")
    revisits = records.where("kind = 'revisit'").select("record_id", "url", "captured", "headers")
    responses = records.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body") \
        .dropDuplicates(["response_id"])
    # Revisits without a response look for one each under a key of their own, not all under null.
    wanted = F.coalesce(F.col("source_id").cast("string"), F.concat(F.lit("none "), "record_id"))
    joined = revisits.join(sources, "record_id", "left").withColumn("wanted", wanted) \
        .join(responses.withColumn("wanted", F.col("response_id").cast("string")), "wanted", "left")
    tag, date = (_validator(F.col("headers"), name) for name in ("etag", "last-modified"))
    same = F.when(tag.isNotNull(), tag.eqNullSafe(_validator(F.col("stored"), "etag"))).when(
        date.isNotNull(), date.eqNullSafe(_validator(F.col("stored"), "last-modified")))
    outcome = (F.when(F.col("source_id").isNull(), "no earlier response")
               .when(same.isNull(), "no validator").when(same, "resolved").otherwise("changed"))
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(renewed, name))
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured", "source_id", "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, renewed))
        .otherwise(F.col("headers")).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("body")).alias("body"))
