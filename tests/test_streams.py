"""Streaming jobs replayed over the message table, checked against table forms."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import  spark_rows
from tickstream.plans import batches as B


def _same(a, b, key):
    ra = sorted(spark_rows(a), key=lambda r: tuple(str(r[k]) for k in key))
    rb = sorted(spark_rows(b), key=lambda r: tuple(str(r[k]) for k in key))
    assert ra == rb


def test_bank_export_append(spark, sf001, tmp_path):
    from tickstream.plans import reference as R
    out = str(tmp_path / "exp")
    first = R.export_bank_table(spark, sf001, out=out).count()
    again = R.export_bank_table(spark, sf001, out=out, mode="append").count()
    assert again == 2 * first
    lines = spark.read.text(f"{out}/banks_csv").collect()
    assert sum(1 for r in lines if r.value.startswith('"name"')) >= 1
    assert len(lines) == 2 * first + sum(1 for r in lines if r.value.startswith('"name"'))


def test_labeled_points_match_weights(spark, sf001):
    pts = {r.msg_id: r for r in B.labeled_trade_points(spark, sf001).collect()}
    vec = {r.msg_id: r for r in B.trade_feature_vectors(spark, sf001).collect()}
    assert pts
    common = [m for m in pts if m in vec]
    assert common
    for m in common[:200]:
        assert pts[m].features[0] == vec[m].features[1]  # party weight
        assert pts[m].label >= 0


def test_json_table_sample_matches_direct_count(spark, sf001, tmp_path):
    got = B.json_table_sql_sample(spark, sf001, folder=str(tmp_path / "j")).collect()
    assert 0 < len(got) <= 10
    parsed = B.parse_trade_messages(spark, sf001)
    top = got[0]
    assert parsed.filter(F.col("symbol") == top.symbol).count() == top.legs
