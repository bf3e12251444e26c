"""Column expressions for JSON trade messages.

``from_json`` reads a message once, into a struct of just the fields that a query
needs: as text, or as VARIANTs where the JSON kind of a field matters.  Anything but
exactly one JSON object gives NULL instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the four weights that make up a feature vector, in vector order.
FEATURE_WEIGHTS = ("exchange_weight", "party_weight", "country_weight", "currency_weight")
# Short names used for per-feature output columns, same order.
FEATURE_NAMES = ("exchange", "party", "country", "currency")


# Only what the JSON standard allows: no single quotes, no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def only_object(value: Column, kind: str) -> Column:
    """The text's one JSON object as ``kind``, a struct or map type; NULL for anything else.

    That is truncated text, arrays, numbers, bare strings, and an object with other
    text after it.  To catch the latter, the text is parsed as the only element of
    the first of two arrays, whose second one has to stay empty.
    """
    parsed = F.from_json(F.concat(F.lit("[["), value, F.lit("],[]]")), f"array<array<{kind}>>", STRICT)
    alone = F.transform(F.array(parsed), lambda found: F.when(
        (F.size(found) == 2) & (F.size(found[0]) == 1) & (F.size(found[1]) == 0), found[0][0]))
    return alone[0]


def object_fields(value: Column, names, kind: str) -> Column:
    """Struct of the named top-level fields as ``kind``; NULL for anything but one JSON object."""
    fields = ", ".join(f"`{n}`: {kind}" for n in [*names, "_"])
    return only_object(value, f"struct<{fields}>")


def text_fields(value: Column, names) -> Column:
    """The named fields of a JSON object as text.

    Strings come back as sent, numbers and booleans as their literal text,
    JSON null and absent keys as NULL.  The struct is NULL when the value is
    not a JSON object.
    """
    return object_fields(value, names, "string")


def is_object_struct(fields: Column) -> Column:
    """True when ``object_fields`` parsed a JSON object."""
    return fields.isNotNull()


def once(expr: Column, name: str) -> Column:
    """``expr`` evaluated once per row, as a column named ``name``.

    A one-element explode is a generator, and filters on its output are not
    pushed below it, so an expensive parse is not copied into the filter and
    run twice.
    """
    return F.explode(F.array(expr)).alias(name)


def parse_json(value: Column) -> Column:
    """VARIANT of the text, or NULL when it is not valid JSON, or has text after it."""
    parsed = F.try_parse_json(F.concat(F.lit("[["), value, F.lit('],"end"]')))
    alone = F.try_variant_get(parsed, "$[0][1]", "variant").isNull() \
        & (F.try_variant_get(parsed, "$[1]", "string") == "end")
    return F.when(alone, F.try_variant_get(parsed, "$[0][0]", "variant"))


def is_object(variant: Column) -> Column:
    """True when the parsed value is a JSON object (false for NULL input)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def field(variant: Column, key: str) -> Column:
    """The raw VARIANT at a top-level key (SQL NULL when absent)."""
    return F.try_variant_get(variant, f"$.{_path(key)}", "variant")


def field_text(variant: Column, key: str) -> Column:
    """Text of a top-level field: strings as sent, numbers and booleans as text."""
    return F.try_variant_get(variant, f"$.{_path(key)}", "string")


def field_kind(variant: Column, key: str) -> Column:
    """Kind of a top-level field: STRING, BIGINT, DOUBLE, DECIMAL(..), BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for JSON null, NULL when absent."""
    return F.schema_of_variant(field(variant, key))


def _path(key: str) -> str:
    return key if key.replace("_", "").isalnum() else f"['{key}']"


def iso_timestamp(text: Column) -> Column:
    """UTC timestamp from ISO-8601 text with 'T' or a space and an optional 'Z'.

    A missing zone is read as UTC whatever the session time zone, by adding
    the 'Z' before the cast.
    """
    norm = F.regexp_replace(F.trim(text), " ", "T")
    zoned = F.when(norm.endswith("Z"), norm).otherwise(F.concat(norm, F.lit("Z")))
    ok = norm.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?$")
    return F.when(ok, zoned.try_cast("timestamp"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` counted from the epoch.

    Integer microsecond arithmetic, so it does not depend on the time zone.
    """
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def idiv(value: Column, divisor: int) -> Column:
    """Floor division of a bigint by a positive constant, exact for any bigint."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(idiv(F.unix_micros(ts), 86_400_000_000).cast("int"))


def utc_iso_millis(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC, sub-millisecond digits dropped.

    Built from epoch arithmetic, so the session time zone plays no part.
    """
    millis = idiv(F.unix_micros(ts), 1000)
    day = idiv(millis, 86_400_000)
    of_day = millis - day * F.lit(86_400_000)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        two(idiv(of_day, 3_600_000)), F.lit(":"),
        two(idiv(of_day, 60_000) % 60), F.lit(":"),
        two(idiv(of_day, 1000) % 60), F.lit("."),
        F.lpad((of_day % 1000).cast("string"), 3, "0"), F.lit("Z"))


def present_only(items: list[Column]) -> Column:
    """Array of the non-NULL items, in order.

    ``array_except`` against a NULL drops the NULLs and keeps order; it is
    code-generated, unlike a lambda filter.  Items must be distinct.
    """
    return F.array_except(F.array(*items), F.array(F.lit(None).cast("string")))
