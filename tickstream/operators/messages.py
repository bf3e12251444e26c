"""Operators over the raw message topic.

Input is a DataFrame shaped like the broker topic as read: ``msg_id``,
``topic``, ``value`` (the JSON text) and ``arrival_time``.  Every operator is
row-local or a grouped aggregation, so all of them run unchanged on a
streaming micro-batch and on a historical table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions import jsonfields as J
from tickstream.functions.codes import decode_weight

BATCH_SECONDS = 5
TRADE_TOPIC = "trades"
REPORT_TOPIC = "kmstats"

# Mandatory fields of the declared trade spec, in spec order.
MANDATORY_FIELDS = ("trade_date", "trade_time", "party", "counterparty", "exchange", "symbol",
                    "currency", "side", "type", "category", "price", "volume")
# Mandatory fields whose declared type is text.
TEXT_FIELDS = ("party", "counterparty", "exchange", "symbol", "currency", "side", "type",
               "category")
# Optional fields of the spec, both text.
OPTIONAL_FIELDS = ("ccp", "unit")
# Text fields of an archived leg, carried exactly as sent.
LEG_TEXT_FIELDS = ("party", "counterparty", "ccp", "exchange", "symbol", "currency", "side",
                   "type", "category", "unit", "country")
WEIGHT_FIELDS = ("party_weight", "counterparty_weight", "exchange_weight", "country_weight",
                 "symbol_weight", "currency_weight")
MAXIMA_FIELDS = ("max_bank", "max_symbol", "max_country", "max_currency", "max_exchange")


def on_topic(messages: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Messages of one topic (exact match)."""
    return messages.filter(F.col("topic") == F.lit(topic))


def with_json(messages: DataFrame) -> DataFrame:
    """Adds ``j``, the parsed VARIANT of ``value`` (NULL when not valid JSON).

    Used where the JSON kind of a field matters (string or number); the
    plain field readers below use the cheaper ``text_fields`` parse.
    """
    return messages.select("*", J.once(J.parse_json(F.col("value")), "j"))


def trade_fields(messages: DataFrame, names, topic: str = TRADE_TOPIC) -> DataFrame:
    """JSON-object messages of the topic with struct ``t`` of the named fields as text."""
    msgs = on_topic(messages, topic).select("*", J.once(J.text_fields(F.col("value"), names), "t"))
    return msgs.filter(J.is_object_struct(F.col("t")))


def kind_fields(messages: DataFrame, names, topic: str = TRADE_TOPIC) -> DataFrame:
    """JSON-object messages of the topic with struct ``v`` of the named fields as VARIANTs.

    One streaming parse builds only the named fields; their JSON kinds
    (string, number, boolean, null) stay visible for checks that need them.
    """
    msgs = on_topic(messages, topic).select(
        "*", J.once(J.object_fields(F.col("value"), names, "variant"), "v"))
    return msgs.filter(J.is_object_struct(F.col("v")))


def vkind(v: Column, key: str) -> Column:
    """JSON kind of a VARIANT field: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for JSON null; NULL when absent."""
    return F.schema_of_variant(v[key])


def vtext(v: Column, key: str) -> Column:
    """Text of a VARIANT field: strings as sent, numbers and booleans as text."""
    return F.try_variant_get(v[key], "$", "string")


def batch_time(ts: str = "arrival_time", seconds: int = BATCH_SECONDS) -> Column:
    return J.floor_time(F.col(ts), seconds)


NUMERIC = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def number(text: Column) -> Column:
    """A double from numeric text (a JSON number's text included), else NULL.

    Words that a cast would take, such as NaN, Infinity or 0.5d, are not numbers.
    """
    return F.when(text.rlike(NUMERIC), text.try_cast("double"))


def whole(text: Column) -> Column:
    """A bigint from numeric text that holds a whole number, else NULL."""
    as_double = number(text)
    return F.coalesce(text.try_cast("bigint"),
                      F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")))


def features_of(t: Column, weights=J.FEATURE_WEIGHTS) -> Column:
    return F.array(*[number(t[w]) for w in weights])


def all_present(t: Column, weights=J.FEATURE_WEIGHTS) -> Column:
    cond = F.lit(True)
    for w in weights:
        cond = cond & number(t[w]).isNotNull()
    return cond


def feature_vectors(messages: DataFrame, weights=J.FEATURE_WEIGHTS,
                    keep: tuple[str, ...] = (), topic: str = TRADE_TOPIC) -> DataFrame:
    """One row per trade message with a full vector: msg_id, batch_time, features.

    ``features`` holds the four weights as doubles in exchange, party,
    country, currency order; price is not a feature.  A message missing a
    weight, or with one that is neither a number nor numeric text, gives no
    row.  ``keep`` names extra JSON fields to carry as text (for example the
    weight texts that labels are decoded from).
    """
    t = F.col("t")
    objs = trade_fields(messages, list(weights) + [k for k in keep if k not in weights], topic)
    cols = [F.col("msg_id"), batch_time().alias("batch_time"), features_of(t, weights).alias("features")]
    cols += [t[k].alias(k) for k in keep]
    return objs.filter(all_present(t, weights)).select(*cols)


def parse_trades(messages: DataFrame) -> DataFrame:
    """Typed trade rows of the trade topic; non-object messages are dropped."""
    names = ("trade_time", "party", "counterparty", "symbol", "side", "currency", "price", "volume")
    t = F.col("t")
    return trade_fields(messages, names).select(
        "msg_id", J.iso_timestamp(t["trade_time"]).alias("trade_time"),
        *[t[k].alias(k) for k in ("party", "counterparty", "symbol", "side", "currency")],
        number(t["price"]).alias("price"), whole(t["volume"]).alias("volume"),
        F.size(F.json_object_keys("value")).alias("keys"))


ARCHIVE_FIELDS = ("trade_date", "trade_time", "price", "volume") + LEG_TEXT_FIELDS + WEIGHT_FIELDS + MAXIMA_FIELDS


def parsed_legs(messages: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Every message of the topic with all leg fields as text, parsed once.

    Columns: msg_id, arrival_time, batch_time, ``is_object`` and struct
    ``t``.  Non-objects are kept (``is_object`` false) so that counts of
    received messages, the archive and the feature vectors can all be
    derived from this one parse.
    """
    return on_topic(messages, topic).select(
        "msg_id", "arrival_time", batch_time().alias("batch_time"),
        J.once(J.text_fields(F.col("value"), ARCHIVE_FIELDS), "t")) \
        .withColumn("is_object", F.coalesce(J.is_object_struct(F.col("t")), F.lit(False)))


def _archive_columns(t: Column) -> list[Column]:
    return [F.when(t["trade_date"].rlike(r"^\d{4}-\d{2}-\d{2}\z"), t["trade_date"].try_cast("date"))
            .alias("trade_date"),
            J.iso_timestamp(t["trade_time"]).alias("trade_time"),
            *[t[k].alias(k) for k in LEG_TEXT_FIELDS],
            number(t["price"]).alias("price"), whole(t["volume"]).alias("volume"),
            *[t[k].alias(k) for k in WEIGHT_FIELDS],
            *[number(t[k]).alias(k) for k in MAXIMA_FIELDS]]


def archive_rows(messages: DataFrame) -> DataFrame:
    """Typed trade legs as archived: every JSON object of the trade topic.

    Text fields and weight texts are kept exactly as sent; dates, times and
    numbers are converted, NULL when missing or not convertible.
    """
    t = F.col("t")
    return trade_fields(messages, ARCHIVE_FIELDS).select("msg_id", "arrival_time", *_archive_columns(t))


def archive_from_parsed(parsed: DataFrame) -> DataFrame:
    """The archive rows of messages already parsed by ``parsed_legs``."""
    return parsed.filter("is_object").select("msg_id", "arrival_time", *_archive_columns(F.col("t")))


def vectors_from_parsed(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature vectors of messages already parsed by ``parsed_legs``."""
    t = F.col("t")
    return parsed.filter(F.col("is_object") & all_present(t)).select(
        "msg_id", "batch_time", features_of(t).alias("features"), *[t[k].alias(k) for k in keep])


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Trade-topic messages without a feature vector, with the first failed check.

    Only values that are not JSON objects are parsed a second time, to tell
    invalid JSON from other JSON values.
    """
    t = F.col("t")
    msgs = on_topic(messages).select(
        "msg_id", "value", J.once(J.text_fields(F.col("value"), J.FEATURE_WEIGHTS), "t"))
    missing = F.lit(False)
    for w in J.FEATURE_WEIGHTS:
        missing = missing | t[w].isNull()
    reason = (F.when(F.col("value").isNull(), "null")
              .when(F.col("value").rlike(r"^\s*$"), "empty")
              .when(~J.is_object_struct(t) & J.parse_json(F.col("value")).isNull(), "not_json")
              .when(~J.is_object_struct(t), "not_object")
              .when(missing, "missing_weight")
              .when(~all_present(t), "bad_weight"))
    return msgs.select("msg_id", reason.alias("reason"), "value").filter(F.col("reason").isNotNull())


def _kind(j: Column, key: str) -> Column:
    return J.field_kind(j, key)


def validate_trades(messages: DataFrame) -> DataFrame:
    """Violations of the declared trade spec for every trade message, in spec order.

    Each field's JSON kind and text are projected once; the checks then read
    those columns, which keeps the per-row work to one lookup per field.
    """
    v = F.col("v")
    fields = MANDATORY_FIELDS + OPTIONAL_FIELDS
    staged = kind_fields(messages, fields).select(
        "msg_id", *[vkind(v, f).alias(f"k_{f}") for f in fields],
        *[vtext(v, f).alias(f"t_{f}") for f in ("trade_date", "trade_time", "side")],
        *[(vtext(v, f) == "").alias(f"e_{f}") for f in MANDATORY_FIELDS])
    checks = []
    for name in MANDATORY_FIELDS:
        kind = F.col(f"k_{name}")
        missing = kind.isNull() | (kind == "VOID") | ((kind == "STRING") & F.col(f"e_{name}"))
        if name == "trade_date":
            text = F.col("t_trade_date")
            bad = (kind != "STRING") | ~text.rlike(r"^\d{4}-\d{2}-\d{2}\z") | text.try_cast("date").isNull()
        elif name == "trade_time":
            text = F.col("t_trade_time")
            bad = (kind != "STRING") | ~text.rlike(
                r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z\z") | J.iso_timestamp(text).isNull()
        elif name in ("price", "volume"):
            bad = ~(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"))
        else:
            bad = kind != "STRING"
        checks.append(F.when(missing, F.lit(f"missing:{name}")).when(bad, F.lit(f"type:{name}")))
    side_kind = F.col("k_side")
    side_present = side_kind.isNotNull() & (side_kind != "VOID") & ~((side_kind == "STRING") & F.col("e_side"))
    checks.append(F.when(side_present & ~((side_kind == "STRING") & F.col("t_side").isin("B", "S")),
                         F.lit("side")))
    for name in OPTIONAL_FIELDS:
        kind = F.col(f"k_{name}")
        checks.append(F.when(kind.isNotNull() & (kind != "VOID") & (kind != "STRING"),
                             F.lit(f"type:{name}")))
    out = staged.select("msg_id", J.present_only(checks).alias("violations"))
    return out.select("msg_id", (F.size("violations") == 0).alias("valid"), "violations")


def decode_labels(messages: DataFrame) -> DataFrame:
    """Labels decoded from the four feature weight texts of each trade message.

    Only weights sent as JSON strings are decoded; numbers, nulls and absent
    weights give NULL.
    """
    v = F.col("v")
    cols = []
    for w, name in zip(J.FEATURE_WEIGHTS, J.FEATURE_NAMES):
        text = F.when(vkind(v, w) == "STRING", vtext(v, w))
        cols.append(decode_weight(text).alias(f"{name}_label"))
    return kind_fields(messages, J.FEATURE_WEIGHTS).select("msg_id", *cols)


def late_audit(messages: DataFrame, watermark_seconds: int = 30,
               seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per UTC trade day: how late legs arrive after their trade time."""
    legs = trade_fields(messages, ("trade_time",)).select(
        "arrival_time", J.iso_timestamp(F.col("t")["trade_time"]).alias("tt")) \
        .filter(F.col("tt").isNotNull())
    lag = (F.unix_micros("arrival_time") - F.unix_micros("tt")) / F.lit(1e6)
    legs = legs.select(J.utc_date(F.col("tt")).alias("trade_date"), lag.alias("lag"),
                       (J.floor_time(F.col("arrival_time"), seconds)
                        != J.floor_time(F.col("tt"), seconds)).alias("moved"))
    return legs.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("lag") > watermark_seconds).alias("late"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.count_if("moved").alias("other_batch"),
        F.max("lag").alias("max_lag"))


def tokens(messages: DataFrame) -> DataFrame:
    """One row per comma-separated token of each non-null trade-topic value."""
    return on_topic(messages).filter(F.col("value").isNotNull()).select(
        "msg_id", "arrival_time", F.explode(F.split(F.col("value"), ",", -1)).alias("token"))


def token_counts(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Occurrences of each token in each arrival batch.

    Most tokens of a batch are its own, so counting them before they are dealt out
    saves little and would keep all tokens of an input file in one task's memory.
    """
    found = tokens(messages).select(batch_time(seconds=seconds).alias("batch_time"), "token")
    return found.repartition("batch_time", "token").groupBy("batch_time", "token") \
        .agg(F.count(F.lit(1)).alias("count"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """First delivery of each distinct (topic, value), with the number of copies.

    Grouping keeps only a running minimum and a count per key, so a value
    repeated very often (an empty value, a heartbeat) is folded map-side
    and never gathered into one task.
    """
    return messages.groupBy("topic", "value").agg(
        F.min("msg_id").alias("first_id"), F.min_by("arrival_time", "msg_id").alias("arrival_time"),
        F.count(F.lit(1)).alias("copies")) \
        .select(F.col("first_id").alias("msg_id"), "topic", "value", "arrival_time", "copies")


def _value_key(j: Column, key: str) -> Column:
    """A comparable key for a JSON value: kind-tagged, numbers by their double."""
    kind = vkind(j, key)
    text = vtext(j, key)
    num = text.try_cast("double")
    return (F.when(kind == "STRING", F.concat(F.lit("s:"), text))
            .when(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"),
                  F.concat(F.lit("n:"), num.cast("string")))
            .when(kind == "BOOLEAN", F.concat(F.lit("b:"), text)))


def leg_pair_check(messages: DataFrame) -> DataFrame:
    """Trade legs that no opposite leg matches.

    Two legs match when trade_time, symbol, price and volume are equal, the
    banks are swapped and the sides are B and S.  Instead of joining legs to
    each other (which would pair up every copy), legs are counted per
    (execution key, party, side); a leg is matched when the count for its
    counterparty with the opposite side is positive.  A heavily repeated
    execution costs one row of counts.  Both sides are sorted and merged: Spark
    takes columns read out of a parsed VARIANT for far smaller than they are, and
    would gather the counts of a large topic in one place to broadcast them.
    """
    j = F.col("v")
    names = ("party", "counterparty", "symbol", "side", "trade_time", "price", "volume")
    legs = kind_fields(messages, names).select(
        "msg_id",
        vtext(j, "party").alias("party"),
        vtext(j, "counterparty").alias("counterparty"),
        vtext(j, "symbol").alias("symbol"),
        vtext(j, "side").alias("side"),
        F.when(vkind(j, "side") == "STRING", vtext(j, "side")).alias("side_s"),
        F.when(vkind(j, "trade_time") == "STRING", vtext(j, "trade_time")).alias("k_tt"),
        _value_key(j, "symbol").alias("k_sym"),
        _value_key(j, "price").alias("k_price"),
        _value_key(j, "volume").alias("k_vol"),
        _value_key(j, "party").alias("k_party"),
        _value_key(j, "counterparty").alias("k_cp"))
    key = ["k_tt", "k_sym", "k_price", "k_vol"]
    counts = legs.filter(F.col("side_s").isin("B", "S")) \
        .groupBy(*key, "k_party", "k_cp", "side_s").agg(F.count(F.lit(1)).alias("n")) \
        .select(*[F.col(c).alias("c_" + c) for c in key],
                F.col("k_party").alias("c_cp"), F.col("k_cp").alias("c_party"),
                F.when(F.col("side_s") == "B", "S").otherwise("B").alias("c_side"))
    cond = [F.col(c) == F.col("c_" + c) for c in key]
    cond += [F.col("k_party") == F.col("c_party"), F.col("k_cp") == F.col("c_cp"),
             F.col("side_s") == F.col("c_side")]
    return legs.join(counts.hint("merge"), cond, "left_anti").select("msg_id", "party", "counterparty",
                                                       "symbol", "side")


KINDS = ("string", "boolean", "array", "object", "bigint", "double")


def json_kind(value: Column) -> Column:
    """Kind of a VARIANT: string, boolean, array, object, bigint or double; NULL for JSON null.

    A number written without fraction or exponent that fits 64 bits is a bigint,
    any other number a double.
    """
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BIGINT", "bigint")
            .when(kind == "BOOLEAN", "boolean").when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object").when(kind != "VOID", "double"))


def merged_kind(kinds: Column) -> Column:
    """Type that holds values of all kinds in an array: one kind stays, numbers become double,
    any other mix (and no kind at all) is text."""
    numbers = (F.size(kinds) == 2) & F.array_contains(kinds, "bigint") & F.array_contains(kinds, "double")
    return F.when(F.size(kinds) == 1, F.get(kinds, F.lit(0))).when(numbers, "double").otherwise("string")


def object_entries(messages: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """One row per top-level key of every JSON object on the topic: the message's columns,
    ``field`` and the VARIANT ``v``.  Of a key that a message repeats, the last value counts."""
    objects = on_topic(messages, topic).select(
        "*", J.once(F.map_entries(J.only_object(F.col("value"), "map<string,variant>")), "_all"))
    keys = F.col("_all.key")
    last = F.filter("_all", lambda entry, i: ~F.exists(
        F.slice("_all", i + 2, F.size("_all")), lambda later: later["key"] == entry["key"]))
    kept = F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.col("_all")).otherwise(last)
    return objects.withColumn("_entry", F.explode(kept)).select(
        *messages.columns, F.col("_entry.key").alias("field"), F.col("_entry.value").alias("v"))


def infer_schema(messages: DataFrame) -> DataFrame:
    """Field names and merged JSON kinds over all trade messages."""
    found = object_entries(messages.select("topic", "value")).select("field", json_kind(F.col("v")).alias("kind"))
    return found.groupBy("field").agg(
        merged_kind(F.collect_set("kind")).alias("json_type"), F.count(F.lit(1)).alias("present"),
        F.count("kind").alias("non_null"))


def labeled_points(rows: DataFrame, label: Column, features: list[Column]) -> DataFrame:
    """Columns ``label`` and ``features`` as doubles; rows where one is not numeric are dropped."""
    picked = [number(column) for column in (label, *features)]
    points = rows.withColumn("label", picked[0]).withColumn("features", F.array(*picked[1:]))
    return points.filter(F.col("label").isNotNull() & F.forall("features", lambda value: value.isNotNull()))


LINE_FIELDS = ("trade_date", "trade_time", "party", "party_weight", "counterparty", "counterparty_weight",
               "ccp", "exchange", "symbol", "currency", "currency_weight")


def trade_lines(messages: DataFrame) -> DataFrame:
    """Each trade as one comma-separated line of its main fields, text as sent and without quotes."""
    fields = [F.coalesce(F.col("t")[name], F.lit("")) for name in LINE_FIELDS]
    return trade_fields(messages, LINE_FIELDS).select("msg_id", F.concat_ws(",", *fields).alias("line"))


def typed_rows(messages: DataFrame, types: dict[str, str]) -> DataFrame:
    """Every JSON object on the topic as a row with a column of the given type for each key.

    Types are those of ``infer_schema``; texts, lists and objects stay as their text.  Of
    keys that differ in case alone, later ones get a number after their name.
    """
    # Fields of one struct must differ in more than case, so such keys are read apart.
    structs: list[dict[str, str]] = []
    place = {}
    for field in types:
        at = next((i for i, known in enumerate(structs) if field.lower() not in known), len(structs))
        if at == len(structs):
            structs.append({})
        structs[at][field.lower()] = field
        place[field] = F.col(f"_t{at}")[field]
    rows = on_topic(messages).select("msg_id", "arrival_time", "value")
    for at, known in enumerate(structs or [{}]):
        rows = rows.select("*", J.once(J.text_fields(F.col("value"), known.values()), f"_t{at}"))
    rows = rows.filter(F.col("_t0").isNotNull())
    columns = [(place[field].try_cast(kind) if kind in ("bigint", "double", "boolean") else place[field]).alias(name)
               for (field, kind), name in zip(types.items(), column_names(types))]
    return rows.select("msg_id", "arrival_time", *columns)


def column_names(fields: Iterable[str]) -> list[str]:
    """A column name for each field; no two are equal when case is ignored."""
    taken, names = {"msg_id", "arrival_time"}, []
    for field in fields:
        name, tries = field, 1
        while name.lower() in taken:
            tries += 1
            name = f"{field}_{tries}"
        taken.add(name.lower())
        names.append(name)
    return names


def field_types(messages: DataFrame) -> DataFrame:
    """Type of each field that is ever non-null, and in how many arrival batches it drifts from it.

    Columns field, json_type, non_null, batches, and drifted: batches whose messages
    alone give the field another type.
    """
    kinds = F.create_map(*(F.lit(item) for i, kind in enumerate(KINDS) for item in (kind, 1 << i)))
    found = object_entries(messages.select("topic", "value", "arrival_time")) \
        .select("field", batch_time().alias("batch_time"), kinds[json_kind(F.col("v"))].alias("kinds")) \
        .filter(F.col("kinds").isNotNull())
    # Each set of kinds is one number with a bit per kind, which adds up without lists.
    batches = found.groupBy("field", "batch_time").agg(F.bit_or("kinds").alias("kinds"), F.count(F.lit(1)).alias("n"))
    # A field has few different sets of kinds, however many batches there are.
    sets = batches.groupBy("field", "kinds").agg(F.count(F.lit(1)).alias("batches"), F.sum("n").alias("n"))

    def merged(bits: Column) -> Column:
        return merged_kind(F.filter(F.array(*map(F.lit, KINDS)), lambda kind, i: F.getbit(bits, i) == 1))

    whole = sets.groupBy("field").agg(
        merged(F.bit_or("kinds")).alias("json_type"), F.sum("n").alias("non_null"),
        F.sum("batches").alias("batches"), F.collect_list(F.struct("kinds", "batches")).alias("_sets"))
    drifted = F.aggregate("_sets", F.lit(0).cast("bigint"), lambda total, one: total + F.when(
        merged(one["kinds"]) == F.col("json_type"), 0).otherwise(one["batches"]))
    return whole.select("field", "json_type", "non_null", "batches", drifted.alias("drifted"))


REPORT = ("time string, `rdd-stats` array<array<double>>, `cluster-centers` array<array<double>>,"
          " `cluster-nums` array<bigint>")


def read_reports(records: DataFrame) -> DataFrame:
    """What batch reports say: batch_time, centres, sampled rows, means and variances."""
    report = F.from_json("value", REPORT)
    return records.select(J.once(report, "r")).select(
        F.timestamp_millis(F.col("r.time").cast("bigint")).alias("batch_time"),
        F.size("r.`cluster-centers`").alias("centres"),
        F.aggregate("r.`cluster-nums`", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("sampled"),
        F.col("r.`rdd-stats`")[0].alias("means"), F.col("r.`rdd-stats`")[1].alias("variances"))


def report_feed(messages: DataFrame) -> DataFrame:
    """Published batch reports read back, one per distinct report time text."""
    j = F.col("j")
    tkind = _kind(j, "time")
    reports = with_json(on_topic(messages, REPORT_TOPIC)).filter(
        J.is_object(j) & (tkind.isin("STRING", "BIGINT", "DOUBLE") | tkind.startswith("DECIMAL")))
    nums = F.try_variant_get(j, "$['cluster-nums']", "array<bigint>")
    rows = reports.select(
        J.field_text(j, "time").alias("time"), "msg_id",
        F.size(F.try_variant_get(j, "$['cluster-centers']", "array<variant>")).alias("centres"),
        F.aggregate(nums, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("sampled"))
    rows = rows.withColumn("centres", F.when(F.col("centres") >= 0, F.col("centres")))
    first = F.min_by(F.struct("centres", "sampled", "msg_id"), F.col("msg_id"))
    return rows.groupBy("time").agg(first.alias("r")).select(
        "time", F.col("r.centres").alias("centres"), F.col("r.sampled").alias("sampled"),
        F.col("r.msg_id").alias("msg_id"))
