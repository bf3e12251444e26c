"""Revisit resolution against a plain look through earlier records."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickstream.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id long, kind string, url string, captured timestamp,"
          " headers map<string,string>, body string")


def test_addresses_that_mean_the_same(spark):
    urls = ["HTTP://Example.org:80/a?b=2&a=1#top", "http://example.org/a?a=1&b=2",
            " http://example.org/a?a=1&b=2 ", "http://example.org:81/a", "https://example.org", None]
    frame = spark.createDataFrame([(url,) for url in urls], "url string")
    found = [row[0] for row in frame.select(canonical_url(F.col("url"))).collect()]
    assert found == [urls[1]] * 3 + ["http://example.org:81/a", "https://example.org/", None]


def test_latest_earlier_response(spark):
    draw, start = random.Random(5), datetime(2026, 1, 1)
    records = []
    for number in range(600):
        kind = draw.choice(["response", "revisit", "revisit"])
        captured = start + timedelta(seconds=draw.randrange(0, 40_000, 50))
        tag = draw.choice(["a", "b", None])
        headers = {"date": str(captured), "x-own": str(number)} | ({"etag": tag} if tag else {})
        records.append((number, kind, f"http://h.org/{draw.randrange(6)}", captured, headers,
                        f"body {number}" if kind == "response" else None))
    records += [(900, "revisit", None, start, {"etag": "a"}, None),
                (901, "revisit", "http://h.org/1", None, None, None)]
    found = {row["record_id"]: row for row in resolve_revisits(
        spark.createDataFrame(records, SCHEMA)).collect()}
    assert set(found) == {row[0] for row in records if row[1] == "revisit"}
    outcomes = set()
    for number, kind, url, captured, headers, _ in records:
        if kind != "revisit":
            continue
        earlier = [row for row in records if row[1] == "response" and url and captured
                   and row[2] == url and row[3] < captured]
        source = max(earlier, key=lambda row: (row[3], row[0]), default=None)
        row = found[number]
        outcomes.add(row["outcome"])
        assert row["source_id"] == (source and source[0])
        if source is None:
            assert row["outcome"] == "no earlier response" and row["headers"] == headers
        elif "etag" not in headers:
            assert row["outcome"] == "no validator" and row["body"] is None
        elif source[4].get("etag") != headers["etag"]:
            assert row["outcome"] == "changed" and row["body"] is None
        else:
            assert row["outcome"] == "resolved" and row["body"] == source[5]
            assert row["headers"] == source[4] | {"date": headers["date"], "etag": headers["etag"]}
    assert len(outcomes) == 4


def test_repeated_rows_stay_as_many(spark):
    start = datetime(2026, 1, 1)
    response = (1, "response", "http://h.org/", start, {"etag": "a"}, "text")
    revisit = (2, "revisit", "http://h.org/", start + timedelta(hours=2), {"etag": "a"}, None)
    lonely = (3, "revisit", "http://other.org/", start, {"etag": "a"}, None)
    rows = [(*row, "x") for row in [response, revisit, lonely] * 2]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA + ", outcome string")).collect()
    assert sorted((row["record_id"], row["body"]) for row in found if row["body"]) == [(2, "text")] * 2
    assert [row["outcome"] for row in found].count("no earlier response") == 2 and len(found) == 4


def test_no_records(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
