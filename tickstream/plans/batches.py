"""Named queries over the message topic: parsing, vectors, statistics, audits.

Each query takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same result in DuckDB SQL over
views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import jsonfields as J
from tickstream.operators import messages as M
from tickstream.operators import stats as S
from tickstream.session import run_folder
from tickstream.sources.tables import read_table


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trade_messages")


# DuckDB pieces shared by the reference SQL below.
OBJECTS_CTE = """
objs AS (
  SELECT *, make_timestamp(epoch_us(arrival_time) - (epoch_us(arrival_time) % 5000000)) AS batch_time
  FROM trade_messages
  WHERE topic = 'trades' AND json_valid(value) AND json_type(value) = 'OBJECT'
)"""
VECTORS_CTE = OBJECTS_CTE + """,
vecs AS (
  SELECT msg_id, batch_time, value,
         [TRY_CAST(json_extract_string(value, '$.exchange_weight') AS DOUBLE),
          TRY_CAST(json_extract_string(value, '$.party_weight') AS DOUBLE),
          TRY_CAST(json_extract_string(value, '$.country_weight') AS DOUBLE),
          TRY_CAST(json_extract_string(value, '$.currency_weight') AS DOUBLE)] AS features
  FROM objs
),
vectors AS (
  SELECT msg_id, batch_time, features, value FROM vecs
  WHERE list_count(features) = 4
)"""
# Trade time text read as a UTC timestamp: 'T' or space, optional 'Z'.
TRADE_TIME_SQL = """CASE WHEN regexp_matches(trim(json_extract_string(value, '$.trade_time')),
      '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?Z?$')
  THEN TRY_CAST(replace(replace(trim(json_extract_string(value, '$.trade_time')), 'T', ' '), 'Z', '')
                AS TIMESTAMP) END"""


def _stats_sql(key: str, source: str, count_name: str, nonzero: bool) -> str:
    names = J.FEATURE_NAMES
    cols = [f"count(*) AS {count_name}"]
    cols += [f"avg(features[{i + 1}]) AS mean_{n}" for i, n in enumerate(names)]
    cols += [f"coalesce(var_samp(features[{i + 1}]), 0) AS var_{n}" for i, n in enumerate(names)]
    if nonzero:
        cols += [f"count(*) FILTER (WHERE features[{i + 1}] <> 0) AS nonzero_{n}"
                 for i, n in enumerate(names)]
    return f"SELECT {key}, " + ", ".join(cols) + f" FROM {source} GROUP BY {key}"


def trade_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Four-number feature vector of each trade leg, in exchange, party, country,
    currency order; legs without all four numeric weights give no row."""
    return M.feature_vectors(_messages(spark, base))


TRADE_FEATURE_VECTORS_SQL = "WITH " + VECTORS_CTE + " SELECT msg_id, batch_time, features FROM vectors"


def feature_batch_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, sample variance and non-zero count of each feature per arrival batch."""
    return S.feature_stats(M.feature_vectors(_messages(spark, base)), "batch_time", nonzero=True)


FEATURE_BATCH_STATS_SQL = "WITH " + VECTORS_CTE + " " + _stats_sql("batch_time", "vectors",
                                                                  "vectors", True)


def daily_feature_stats(spark: SparkSession, base: str) -> DataFrame:
    """Legs with a vector and feature means and variances per UTC trade day."""
    vec = M.feature_vectors(_messages(spark, base), keep=("trade_time",))
    day = J.utc_date(J.iso_timestamp(F.col("trade_time")))
    vec = vec.withColumn("trade_date", day).filter(F.col("trade_date").isNotNull())
    return S.feature_stats(vec, "trade_date", count_name="legs")


DAILY_FEATURE_STATS_SQL = "WITH " + VECTORS_CTE + f""",
days AS (SELECT CAST({TRADE_TIME_SQL} AS DATE) AS trade_date, features FROM vectors)
""" + _stats_sql("trade_date", "days WHERE trade_date IS NOT NULL", "legs", False)


def event_window_feature_stats(spark: SparkSession, base: str) -> DataFrame:
    """Backfill of the batch statistics on event time: 5-second trade-time windows."""
    vec = M.feature_vectors(_messages(spark, base), keep=("trade_time",))
    ts = J.iso_timestamp(F.col("trade_time"))
    vec = vec.withColumn("window_start", J.floor_time(ts, M.BATCH_SECONDS)) \
        .filter(F.col("window_start").isNotNull())
    return S.feature_stats(vec, "window_start", count_name="legs")


EVENT_WINDOW_FEATURE_STATS_SQL = "WITH " + VECTORS_CTE + f""",
tt AS (SELECT {TRADE_TIME_SQL} AS ts, features FROM vectors),
wins AS (SELECT make_timestamp(epoch_us(ts) - (epoch_us(ts) % 5000000)) AS window_start, features
         FROM tt WHERE ts IS NOT NULL)
""" + _stats_sql("window_start", "wins", "legs", False)


def batch_message_counts(spark: SparkSession, base: str) -> DataFrame:
    """Trade-topic messages received per arrival batch and how many gave a vector."""
    return S.batch_counts(_messages(spark, base))


BATCH_MESSAGE_COUNTS_SQL = "WITH " + VECTORS_CTE + """,
batches AS (
  SELECT make_timestamp(epoch_us(arrival_time) - (epoch_us(arrival_time) % 5000000)) AS batch_time, msg_id
  FROM trade_messages WHERE topic = 'trades')
SELECT b.batch_time, count(*) AS received, count(v.msg_id) AS vectors,
       count(*) - count(v.msg_id) AS dropped
FROM batches b LEFT JOIN vectors v USING (msg_id)
GROUP BY b.batch_time"""


def parse_trade_messages(spark: SparkSession, base: str) -> DataFrame:
    """Typed trade rows; empty, malformed and non-object messages are dropped."""
    return M.parse_trades(_messages(spark, base))


PARSE_TRADE_MESSAGES_SQL = "WITH " + OBJECTS_CTE + f"""
SELECT msg_id, {TRADE_TIME_SQL} AS trade_time,
       json_extract_string(value, '$.party') AS party,
       json_extract_string(value, '$.counterparty') AS counterparty,
       json_extract_string(value, '$.symbol') AS symbol,
       json_extract_string(value, '$.side') AS side,
       json_extract_string(value, '$.currency') AS currency,
       TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) AS price,
       CASE WHEN TRY_CAST(json_extract_string(value, '$.volume') AS DOUBLE)
                 = floor(TRY_CAST(json_extract_string(value, '$.volume') AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(json_extract_string(value, '$.volume') AS DOUBLE) AS BIGINT) END AS volume,
       CAST(len(json_keys(value)) AS INTEGER) AS keys
FROM objs"""


def rejected_messages(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Trade-topic messages that give no feature vector, with the first failed check.

    The rows are appended to a quarantine table (``quarantine``, or a fresh
    folder under the checkpoint root) and returned.
    """
    folder = run_folder(spark, "rejected")
    M.rejected_messages(_messages(spark, base)).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.write.mode("append").parquet(quarantine or f"{folder}/quarantine")
    return rows


REJECTED_MESSAGES_SQL = """
WITH m AS (SELECT * FROM trade_messages WHERE topic = 'trades'),
w AS (
  SELECT msg_id, value,
    CASE WHEN value IS NULL THEN 'null'
         WHEN regexp_matches(value, '^\\s*$') THEN 'empty'
         WHEN NOT json_valid(value) THEN 'not_json'
         WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
         WHEN json_extract_string(value, '$.exchange_weight') IS NULL
           OR json_extract_string(value, '$.party_weight') IS NULL
           OR json_extract_string(value, '$.country_weight') IS NULL
           OR json_extract_string(value, '$.currency_weight') IS NULL THEN 'missing_weight'
         WHEN TRY_CAST(json_extract_string(value, '$.exchange_weight') AS DOUBLE) IS NULL
           OR TRY_CAST(json_extract_string(value, '$.party_weight') AS DOUBLE) IS NULL
           OR TRY_CAST(json_extract_string(value, '$.country_weight') AS DOUBLE) IS NULL
           OR TRY_CAST(json_extract_string(value, '$.currency_weight') AS DOUBLE) IS NULL THEN 'bad_weight'
    END AS reason
  FROM m)
SELECT msg_id, reason, value FROM w WHERE reason IS NOT NULL"""


def validate_trade_legs(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Each trade message's violations of the declared trade spec.

    Rows with violations are also written to a quarantine table.
    """
    folder = run_folder(spark, "validation")
    M.validate_trades(_messages(spark, base)).write.parquet(f"{folder}/checked")
    rows = spark.read.parquet(f"{folder}/checked")
    path = quarantine or f"{folder}/invalid_trade_legs"
    rows.filter(~F.col("valid")).write.mode("append").parquet(path)
    return rows


def decode_weight_labels(spark: SparkSession, base: str) -> DataFrame:
    """The four feature weights of each trade message decoded back to text."""
    return M.decode_labels(_messages(spark, base))


def late_trade_audit(spark: SparkSession, base: str) -> DataFrame:
    """How late trade legs arrive after their trade time, per UTC trade day."""
    return M.late_audit(_messages(spark, base))


LATE_TRADE_AUDIT_SQL = "WITH " + OBJECTS_CTE + f""",
legs AS (SELECT arrival_time, {TRADE_TIME_SQL} AS tt FROM objs),
lags AS (
  SELECT CAST(tt AS DATE) AS trade_date,
         (epoch_us(arrival_time) - epoch_us(tt)) / 1e6 AS lag,
         (epoch_us(arrival_time) - (epoch_us(arrival_time) % 5000000))
           <> (epoch_us(tt) - (epoch_us(tt) % 5000000)) AS moved
  FROM legs WHERE tt IS NOT NULL)
SELECT trade_date, count(*) AS legs, count(*) FILTER (WHERE lag > 30) AS late,
       count(*) FILTER (WHERE lag < 0) AS early, count(*) FILTER (WHERE moved) AS other_batch,
       max(lag) AS max_lag
FROM lags GROUP BY trade_date"""


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each comma-separated token in each arrival batch."""
    return M.token_counts(_messages(spark, base))


TOKEN_COUNTS_SQL = """
WITH m AS (
  SELECT make_timestamp(epoch_us(arrival_time) - (epoch_us(arrival_time) % 5000000)) AS batch_time, value
  FROM trade_messages WHERE topic = 'trades' AND value IS NOT NULL),
t AS (SELECT batch_time, unnest(string_split(value, ',')) AS token FROM m)
SELECT batch_time, token, count(*) AS count FROM t GROUP BY batch_time, token"""


def dedupe_trade_messages(spark: SparkSession, base: str) -> DataFrame:
    """First delivery of each distinct (topic, value) with its number of copies."""
    return M.dedupe_messages(_messages(spark, base))


DEDUPE_TRADE_MESSAGES_SQL = """
SELECT min(msg_id) AS msg_id, topic, value,
       make_timestamp(epoch_us(arg_min(arrival_time, msg_id))) AS arrival_time, count(*) AS copies
FROM trade_messages GROUP BY topic, value"""


def leg_pair_check(spark: SparkSession, base: str) -> DataFrame:
    """Trade legs that lack their opposite leg."""
    return M.leg_pair_check(_messages(spark, base))


def infer_trade_schema(spark: SparkSession, base: str) -> DataFrame:
    """Field names and JSON types inferred from the trade messages themselves."""
    return M.infer_schema(_messages(spark, base))


def report_feed_reader(spark: SparkSession, base: str) -> DataFrame:
    """Published batch reports read back, skipping non-JSON traffic and repeats."""
    return M.report_feed(_messages(spark, base))


# A top-k report over the stored trades: the ten most traded symbols.
DEFAULT_TRADES_SQL = """
SELECT symbol, count(*) AS legs, round(avg(try_cast(price AS double)), 4) AS avg_price,
       sum(try_cast(volume AS bigint)) AS volume
FROM trades GROUP BY symbol ORDER BY legs DESC, symbol"""


def json_table_sql_sample(spark: SparkSession, base: str, sql: str = DEFAULT_TRADES_SQL,
                          name: str = "trades", folder: str | None = None) -> DataFrame:
    """Store the trade messages as JSON lines, load them as a named table with an
    inferred schema, run a user's SQL over it and show ten rows."""
    folder = folder or run_folder(spark, "json_trades")
    # Line breaks stand only between the parts of a JSON text, never inside a string.
    values = M.trade_fields(_messages(spark, base), ()).select(
        F.regexp_replace("value", r"[\r\n]+", " ").alias("value"))
    values.write.text(f"{folder}/trades_json")
    spark.read.json(f"{folder}/trades_json").createOrReplaceTempView(name)
    return spark.sql(sql).limit(10)


def labeled_trade_points(spark: SparkSession, base: str) -> DataFrame:
    """A numeric label paired with numeric trade features, for regression and
    streaming tests: label = the category's character-code id as a number;
    features = party, counterparty and currency weights."""
    from tickstream.functions.codes import char_code_id, id_number

    names = ("category", "party_weight", "counterparty_weight", "currency_weight")
    t = F.col("t")
    weights = names[1:]
    pts = M.trade_fields(_messages(spark, base), names).filter(M.all_present(t, weights))
    return pts.select("msg_id", id_number(char_code_id(t["category"])).alias("label"),
                      M.features_of(t, weights).alias("features"))


def labeled_line_points(spark: SparkSession, base: str, label: int = 3, features=(3, 5, 10)) -> DataFrame:
    """Labelled points from comma-separated trade lines, picked by their position in the line."""
    lines = M.trade_lines(_messages(spark, base)).select("msg_id", J.once(F.split("line", ",", -1), "f"))
    points = M.labeled_points(lines, F.get("f", F.lit(label)), [F.get("f", F.lit(i)) for i in features])
    return points.select("msg_id", "label", "features")


LABELED_LINE_POINTS_SQL = r"""
WITH o AS (SELECT msg_id, value FROM trade_messages
           WHERE topic = 'trades' AND json_valid(value) AND json_type(value) = 'OBJECT'),
l AS (SELECT msg_id, string_split(array_to_string(list_transform(
        ['trade_date', 'trade_time', 'party', 'party_weight', 'counterparty', 'counterparty_weight', 'ccp',
         'exchange', 'symbol', 'currency', 'currency_weight'],
        lambda f: coalesce(json_extract_string(value, '$.' || f), '')), ','), ',') AS f FROM o),
p AS (SELECT msg_id, TRY_CAST(f[4] AS DOUBLE) AS label,
             [TRY_CAST(f[4] AS DOUBLE), TRY_CAST(f[6] AS DOUBLE), TRY_CAST(f[11] AS DOUBLE)] AS features FROM l)
SELECT * FROM p WHERE label IS NOT NULL AND features[2] IS NOT NULL AND features[3] IS NOT NULL"""


def inferred_archive_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Trade messages archived as typed rows, with columns and types taken from the JSON itself.

    Returns the archive's fields: type, non-null values, smallest and largest number,
    and in how many arrival batches the messages alone would give another type.
    """
    folder = folder or run_folder(spark, "inferred_archive")
    messages = _messages(spark, base)
    M.field_types(messages).write.parquet(f"{folder}/fields")
    fields = spark.read.parquet(f"{folder}/fields")
    # One row per column of the archive.
    types = {row["field"]: row["json_type"] for row in fields.orderBy("field").collect()}
    M.typed_rows(messages, types).write.parquet(f"{folder}/archive")
    archive = spark.read.parquet(f"{folder}/archive")
    numeric = [(field, name) for (field, kind), name in zip(types.items(), M.column_names(types))
               if kind in ("bigint", "double")]
    schema = "field string, least double, greatest double"
    ranges = spark.createDataFrame([], schema)
    if numeric:
        ends = archive.agg(F.array(*(F.struct(
            F.lit(field).alias("field"), F.min(f"`{name}`").cast("double").alias("least"),
            F.max(f"`{name}`").cast("double").alias("greatest")) for field, name in numeric)).alias("r"))
        ranges = ends.select(F.explode("r").alias("r")).select("r.*")
    return fields.join(ranges, "field", "left").select(
        "field", "json_type", "non_null", "least", "greatest", "batches", "drifted")


def _jtext(f: str) -> str:
    return f"json_extract_string(value, '$.{f}')"


def _jtype(f: str) -> str:
    return f"json_type(value, '$.{f}')"


def _decode_sql(f: str) -> str:
    t = _jtext(f)
    d = f"substr({t}, 3)"
    return f"""CASE WHEN {_jtype(f)} IS DISTINCT FROM 'VARCHAR' THEN NULL
     WHEN {t} = '0.00000000001' THEN ''
     WHEN NOT regexp_full_match({t}, '0\\.[0-9]*') THEN NULL
     WHEN {t} = '0.' THEN 'OTHER'
     ELSE array_to_string(list_transform(
       regexp_extract_all(lpad({d}, CAST(ceil(length({d}) / 3) * 3 AS INTEGER), '0'), '[0-9]{{3}}'),
       lambda g: chr(CAST(g AS INTEGER))), '') END"""


DECODE_WEIGHT_LABELS_SQL = "WITH " + OBJECTS_CTE + " SELECT msg_id, " + ", ".join(
    f"{_decode_sql(w)} AS {n}_label" for w, n in zip(J.FEATURE_WEIGHTS, J.FEATURE_NAMES)) + " FROM objs"


def _validate_sql() -> str:
    checks = []
    for f in M.MANDATORY_FIELDS:
        ty, tx = _jtype(f), _jtext(f)
        missing = f"({ty} IS NULL OR {ty} = 'NULL' OR ({ty} = 'VARCHAR' AND {tx} = ''))"
        if f == "trade_date":
            bad = (f"({ty} <> 'VARCHAR' OR NOT regexp_full_match({tx}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                   f"OR TRY_CAST({tx} AS DATE) IS NULL)")
        elif f == "trade_time":
            bad = (f"({ty} <> 'VARCHAR' OR NOT regexp_full_match({tx}, "
                   f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{3}})?Z') "
                   f"OR TRY_CAST(replace(replace({tx}, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NULL)")
        elif f in ("price", "volume"):
            bad = f"({ty} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))"
        else:
            bad = f"({ty} <> 'VARCHAR')"
        checks.append(f"CASE WHEN {missing} THEN 'missing:{f}' WHEN {bad} THEN 'type:{f}' END")
    sty, stx = _jtype("side"), _jtext("side")
    checks.append(f"CASE WHEN {sty} IS NOT NULL AND {sty} <> 'NULL' AND NOT ({sty} = 'VARCHAR' AND {stx} = '') "
                  f"AND NOT ({sty} = 'VARCHAR' AND {stx} IN ('B', 'S')) THEN 'side' END")
    for f in M.OPTIONAL_FIELDS:
        ty = _jtype(f)
        checks.append(f"CASE WHEN {ty} IS NOT NULL AND {ty} <> 'NULL' AND {ty} <> 'VARCHAR' THEN 'type:{f}' END")
    arr = "list_filter([" + ",\n  ".join(checks) + "], lambda x: x IS NOT NULL)"
    return "WITH " + OBJECTS_CTE + f", v AS (SELECT msg_id, {arr} AS violations FROM objs) " \
        "SELECT msg_id, len(violations) = 0 AS valid, violations FROM v"


VALIDATE_TRADE_LEGS_SQL = _validate_sql()


def _value_key_sql(f: str) -> str:
    ty, tx = _jtype(f), _jtext(f)
    return (f"CASE WHEN {ty} = 'VARCHAR' THEN 's:' || {tx} "
            f"WHEN {ty} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'n:' || CAST(CAST({tx} AS DOUBLE) AS VARCHAR) "
            f"WHEN {ty} = 'BOOLEAN' THEN 'b:' || {tx} END")


LEG_PAIR_CHECK_SQL = "WITH " + OBJECTS_CTE + f""",
legs AS (
  SELECT msg_id, {_jtext('party')} AS party, {_jtext('counterparty')} AS counterparty,
         {_jtext('symbol')} AS symbol, {_jtext('side')} AS side,
         CASE WHEN {_jtype('side')} = 'VARCHAR' THEN {_jtext('side')} END AS side_s,
         CASE WHEN {_jtype('trade_time')} = 'VARCHAR' THEN {_jtext('trade_time')} END AS k_tt,
         {_value_key_sql('symbol')} AS k_sym, {_value_key_sql('price')} AS k_price,
         {_value_key_sql('volume')} AS k_vol, {_value_key_sql('party')} AS k_party,
         {_value_key_sql('counterparty')} AS k_cp
  FROM objs)
SELECT l.msg_id, l.party, l.counterparty, l.symbol, l.side FROM legs l
WHERE NOT EXISTS (
  SELECT 1 FROM legs m
  WHERE m.k_tt = l.k_tt AND m.k_sym = l.k_sym AND m.k_price = l.k_price AND m.k_vol = l.k_vol
    AND m.k_party = l.k_cp AND m.k_cp = l.k_party AND l.side_s IN ('B', 'S')
    AND m.side_s = CASE l.side_s WHEN 'B' THEN 'S' ELSE 'B' END)"""


INFER_TRADE_SCHEMA_SQL = "WITH " + OBJECTS_CTE + """,
kv AS (SELECT value, unnest(json_keys(value)) AS field FROM objs),
k AS (SELECT field, json_type(value, '$."' || field || '"') AS t FROM kv),
kinds AS (
  SELECT field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                       WHEN 'OBJECT' THEN 'object' WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint'
                       WHEN 'HUGEINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' END AS kind
  FROM k)
SELECT field,
       CASE WHEN count(DISTINCT kind) = 1 THEN any_value(kind)
            WHEN count(DISTINCT kind) = 2 AND bool_or(kind = 'bigint') AND bool_or(kind = 'double') THEN 'double'
            ELSE 'string' END AS json_type,
       count(*) AS present, count(kind) AS non_null
FROM kinds GROUP BY field"""

REPORT_FEED_READER_SQL = """
WITH r AS (
  SELECT msg_id, value FROM trade_messages
  WHERE topic = 'kmstats' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.time') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')),
x AS (
  SELECT json_extract_string(value, '$.time') AS time, msg_id,
         CASE WHEN json_type(value, '$."cluster-centers"') = 'ARRAY'
              THEN CAST(json_array_length(value, '$."cluster-centers"') AS INTEGER) END AS centres,
         CASE WHEN json_type(value, '$."cluster-nums"') = 'ARRAY'
              THEN list_sum(TRY_CAST(json_extract(value, '$."cluster-nums"') AS BIGINT[])) END AS sampled
  FROM r),
f AS (SELECT time, arg_min({'c': centres, 's': sampled, 'm': msg_id}, msg_id) AS a FROM x GROUP BY time)
SELECT time, a.c AS centres, CAST(a.s AS BIGINT) AS sampled, a.m AS msg_id FROM f"""
