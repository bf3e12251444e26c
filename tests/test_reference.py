"""Reference-data and execution queries against DuckDB, plus literal cases."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tickstream.functions.codes import bucket_currency, char_code_id, decode_weight, weight_text
from tickstream.plans import reference as Q
from tickstream.sources import sinks

CASES = [
    (Q.usable_banks, Q.USABLE_BANKS_SQL, ["bank_key"]),
    (Q.usable_symbols, Q.USABLE_SYMBOLS_SQL, ["symbol_key"]),
    (Q.bucket_currencies, Q.BUCKET_CURRENCIES_SQL, ["symbol_key"]),
    (Q.encode_category_ids, Q.ENCODE_CATEGORY_IDS_SQL, ["symbol_key"]),
    (Q.reference_maxima, Q.REFERENCE_MAXIMA_SQL, []),
    (Q.attach_reference_maxima, Q.ATTACH_REFERENCE_MAXIMA_SQL, ["trade_id", "leg"]),
    (Q.encode_leg_weights, Q.ENCODE_LEG_WEIGHTS_SQL, ["trade_id", "leg"]),
    (Q.enrich_executions, Q.ENRICH_EXECUTIONS_SQL, ["trade_id"]),
    (Q.expand_trade_legs, Q.EXPAND_TRADE_LEGS_SQL, ["trade_id", "leg"]),
    (Q.stamp_trade_times, Q.STAMP_TRADE_TIMES_SQL, ["trade_id"]),
    (Q.orphan_executions, Q.ORPHAN_EXECUTIONS_SQL, ["trade_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


def test_production_matches_sql(spark, sf001):
    df = Q.trade_production_job(spark, sf001)
    assert_same(df.select(*Q.TRADE_PRODUCTION_COLUMNS), duck(sf001), Q.TRADE_PRODUCTION_JOB_SQL,
                ["trade_id", "leg"])


def test_weight_literals(spark):
    rows = [("USD", "0.85083068"), ("DEUT", "0.68069085084"), ("GBP", "0.71066080"),
            ("Germany", "0.71101114109097110121"), ("OTHER", "0.00000000001"), ("", "0.00000000001")]
    df = spark.createDataFrame(rows, "t string, w string")
    got = df.select(weight_text(F.col("t")).alias("w"), decode_weight(F.col("w")).alias("d")).collect()
    assert [r.w for r in got] == [w for _, w in rows]
    assert [r.d for r in got] == ["USD", "DEUT", "GBP", "Germany", "", ""]
    other = spark.createDataFrame([("0.",), ("n/a",), ("0.252",)], "w string") \
        .select(decode_weight(F.col("w")).alias("d")).collect()
    assert [r.d for r in other] == ["OTHER", None, "ü"]


def test_code_ids_and_buckets(spark):
    df = spark.createDataFrame([("GBp",), ("yen",), ("JPY",), (None,), ("other",), ("Türkiye",)], "c string")
    got = df.select(bucket_currency(F.col("c")).alias("b"), char_code_id(F.col("c")).alias("i")).collect()
    assert [r.b for r in got] == ["GBP", "YEN", "OTHER", "OTHER", "OTHER", "OTHER"]
    assert got[3].i is None and got[4].i == ""
    assert got[5].i == "84252114107105121101"


def test_sample_reference_rows(spark, sf001):
    usable = Q.usable_banks(spark, sf001)
    a = [r.bank_key for r in Q.sample_reference_rows(spark, sf001, n=5, seed=3).collect()]
    b = [r.bank_key for r in Q.sample_reference_rows(spark, sf001, n=5, seed=3).collect()]
    assert a == b == sorted(a) and len(set(a)) == 5
    assert len(Q.sample_reference_rows(spark, sf001, n=10 ** 6).collect()) == usable.count()


def test_export_round_trip(spark, sf001):
    import tempfile
    out = tempfile.mkdtemp(prefix="export-")
    got = Q.export_bank_table(spark, sf001, out=out)
    want = Q.usable_banks(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    csv = sinks.read_csv_export(spark, f"{out}/banks_csv",
                                want.select("name", "country", "city", "branch", "swift").schema)
    cols = want.select("name", "country", "city", "branch", "swift")
    assert csv.exceptAll(cols).count() == 0 and cols.exceptAll(csv).count() == 0


def test_csv_quoting_round_trip(spark, tmp_path):
    # Made-up bank rows for the test: inner quote, comma, empty text, NULL, padding.
    rows = [('Say "Hi" Bank', "Côte d'Ivoire", "A, B", "", None), ("  padded  ", None, "x", "y", "z")]
    df = spark.createDataFrame(rows, "name string, country string, city string, branch string, swift string")
    path = str(tmp_path / "csv")
    sinks.export_csv(df, path)
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert '"Say ""Hi"" Bank","Côte d\'Ivoire","A, B","",' in text
    back = sinks.read_csv_export(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
