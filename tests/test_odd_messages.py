"""Parsing, validation and rejection on small made-up messages with odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tickstream.operators import messages as M

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)

# Made-up trade messages for the test, each with one oddity.
GOOD = ('{"trade_date":"2026-03-02","trade_time":"2026-03-02T11:59:59.123Z","party":"AAAAUS00XXX",'
        '"counterparty":"BBBBGB00XXX","exchange":"XNY","symbol":"ABC","currency":"USD","side":"B",'
        '"type":"equity","category":"Retail","price":10.5,"volume":100,'
        '"exchange_weight":"0.88","party_weight":"0.65","country_weight":"0.85","currency_weight":"0.85083068"}')
ODD = [
    (1, GOOD),
    (2, GOOD.replace('"price":10.5', '"price":"10.5"').replace('"side":"B"', '"side":"b"')),
    (3, GOOD.replace('2026-03-02T11:59:59.123Z', '2026-03-02 11:59:59.123').replace('"volume":100', '"volume":null')),
    (4, GOOD.replace('"exchange_weight":"0.88"', '"exchange_weight":"n/a"')),
    (5, GOOD.replace('"party_weight":"0.65",', '')),
    (6, GOOD.replace('"currency_weight":"0.85083068"', '"currency_weight":0.85083068')),
    (7, '{"trade_date":'),
    (8, '[1,2,3]'),
    (9, ''),
    (10, None),
    (11, 'Initialise'),
    (12, GOOD.replace('"side":"B"', '"side":5').replace('"unit"', '"x"')),
]


def _messages(spark):
    rows = [(mid, "trades", value, T0 + dt.timedelta(seconds=mid)) for mid, value in ODD]
    return spark.createDataFrame(rows, "msg_id long, topic string, value string, arrival_time timestamp")


def test_rejection_reasons(spark):
    got = {r.msg_id: r.reason for r in M.rejected_messages(_messages(spark)).collect()}
    assert got == {4: "bad_weight", 5: "missing_weight", 7: "not_json", 8: "not_object", 9: "empty",
                   10: "null", 11: "not_json"}


def test_parse_odd_values(spark):
    rows = {r.msg_id: r for r in M.parse_trades(_messages(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 12}
    assert rows[2].price == 10.5 and rows[2].side == "b"
    assert rows[3].trade_time == rows[1].trade_time and rows[1].trade_time.microsecond == 123000
    assert rows[3].volume is None and rows[1].volume == 100
    assert rows[12].side == "5"


def test_validation_order(spark):
    got = {r.msg_id: r.violations for r in M.validate_trades(_messages(spark)).collect()}
    assert got[1] == []
    assert got[2] == ["type:price", "side"]
    assert got[3] == ["type:trade_time", "missing:volume"]
    assert got[12] == ["type:side", "side"]


def test_labels_only_from_text(spark):
    got = {r.msg_id: r for r in M.decode_labels(_messages(spark)).collect()}
    assert got[1].currency_label == "USD" and got[6].currency_label is None
    assert got[4].exchange_label is None and got[5].party_label is None


def test_whole_and_fractional_volumes_are_numbers(spark):
    # Made-up messages: the same trade leg with its volume written in three ways.
    values = [GOOD.replace('"volume":100', f'"volume":{text}') for text in ("100", "100.0", '"100"')]
    rows = [(i, "trades", value) for i, value in enumerate(values)]
    messages = spark.createDataFrame(rows, "msg_id long, topic string, value string") \
        .withColumn("arrival_time", F.timestamp_seconds(F.lit(1772400000)))
    got = {r.msg_id: r.violations for r in M.validate_trades(messages).collect()}
    assert "type:volume" not in got[0] + got[1] and "type:volume" in got[2]
