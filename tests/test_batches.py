"""Message-topic queries against their DuckDB statements at sf0.01."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows
from tickstream.plans import batches as B

CASES = [
    (B.trade_feature_vectors, B.TRADE_FEATURE_VECTORS_SQL, ["msg_id"]),
    (B.feature_batch_stats, B.FEATURE_BATCH_STATS_SQL, ["batch_time"]),
    (B.daily_feature_stats, B.DAILY_FEATURE_STATS_SQL, ["trade_date"]),
    (B.event_window_feature_stats, B.EVENT_WINDOW_FEATURE_STATS_SQL, ["window_start"]),
    (B.batch_message_counts, B.BATCH_MESSAGE_COUNTS_SQL, ["batch_time"]),
    (B.parse_trade_messages, B.PARSE_TRADE_MESSAGES_SQL, ["msg_id"]),
    (B.rejected_messages, B.REJECTED_MESSAGES_SQL, ["msg_id"]),
    (B.late_trade_audit, B.LATE_TRADE_AUDIT_SQL, ["trade_date"]),
    (B.token_counts, B.TOKEN_COUNTS_SQL, ["batch_time", "token"]),
    (B.dedupe_trade_messages, B.DEDUPE_TRADE_MESSAGES_SQL, ["msg_id"]),
    (B.decode_weight_labels, B.DECODE_WEIGHT_LABELS_SQL, ["msg_id"]),
    (B.validate_trade_legs, B.VALIDATE_TRADE_LEGS_SQL, ["msg_id"]),
    (B.leg_pair_check, B.LEG_PAIR_CHECK_SQL, ["msg_id"]),
    (B.labeled_line_points, B.LABELED_LINE_POINTS_SQL, ["msg_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


def test_typed_archive_of_mixed_messages(spark, tmp_path):
    # Made-up messages: kinds that differ within and between two arrival batches.
    values = [(0, '{"n": 1, "mix": 5, "A": "x", "flag": true, "list": [1, 2]}'),
              (1, '{"n": 2.5, "mix": {"b": null}, "a": "y", "gone": null}'), (6, '{"n": 3, "n": 7, "mix": "text"}'),
              (7, "[1]"), (8, None)]
    rows = [(i, "trades", value, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=second))
            for i, (second, value) in enumerate(values)]
    spark.createDataFrame(rows, "msg_id long, topic string, value string, arrival_time timestamp") \
        .write.parquet(str(tmp_path / "trade_messages.parquet"))
    found = {row[0]: tuple(row[1:]) for row in B.inferred_archive_job(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found == {"n": ("double", 3, 1.0, 7.0, 2, 1), "mix": ("string", 3, None, None, 2, 0),
                     "A": ("string", 1, None, None, 1, 0), "a": ("string", 1, None, None, 1, 0),
                     "flag": ("boolean", 1, None, None, 1, 0), "list": ("array", 1, None, None, 1, 0)}
    archive = spark.read.parquet(str(tmp_path / "out" / "archive")).orderBy("msg_id").collect()
    assert [(row["n"], row["mix"], row["A"], row["a_2"], row["flag"], row["list"]) for row in archive] == [
        (1.0, "5", "x", None, True, "[1,2]"), (2.5, '{"b":null}', None, "y", None, None),
        (7.0, "text", None, None, None, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_archive_agrees_with_inferred_types(spark, scale):
    base = data_dir(scale)
    found = B.inferred_archive_job(spark, base)
    wanted = B.infer_trade_schema(spark, base).filter("non_null > 0").drop("present")
    key = lambda row: row["field"]
    assert sorted(spark_rows(found.select("field", "json_type", "non_null")), key=key) == sorted(
        spark_rows(wanted), key=key)
    prices = B.parse_trade_messages(spark, base).agg(F.max("volume")).first()[0]
    if found.filter("field = 'volume' and json_type = 'bigint'").count():
        assert found.filter("field = 'volume'").first()["greatest"] == prices
