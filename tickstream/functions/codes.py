"""Character-code ids and weight texts.

Trade categories travel as numbers: each character becomes its code point in
decimal, padded to three digits, and the digits are joined.  A weight is that
digit string behind '0.', so a category reads as a number between 0 and 1.
Ids overflow 64 bits, so they stay text; the double is only taken at the
feature-vector step.  Decoding works from the weight text, never from the
double, which drops trailing zeros and digits past about 17.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six main currencies kept by the currency bucket; every other value,
# JPY included, becomes OTHER.
MAIN_CURRENCIES = ("USD", "AUD", "GBP", "YEN", "EUR", "CAD")
# Text that encodes to the empty id, compared without case.
OTHER = "OTHER"
# Weight text used for an empty id.
EMPTY_WEIGHT = "0.00000000001"


def char_code_id(text: Column) -> Column:
    """code(t): code points padded to 3 digits, joined, leading zeros removed.

    'OTHER' in any case gives ''; NULL stays NULL; '' gives ''.
    """
    chars = F.split(text, "")
    padded = F.transform(chars, lambda c: F.when(c == "", F.lit(""))
                         .otherwise(F.format_string("%03d", F.ascii(c))))
    joined = F.regexp_replace(F.array_join(padded, ""), "^0+", "")
    return F.when(text.isNull(), F.lit(None).cast("string")) \
        .when(F.upper(text) == OTHER, F.lit("")) \
        .otherwise(joined)


def id_number(text_id: Column) -> Column:
    """An id read as a double, '' (and NULL) as 0."""
    return F.coalesce(F.when(text_id != "", text_id.try_cast("double")), F.lit(0.0))


def weight_text(text: Column) -> Column:
    """w(t) = '0.' + code(t), or the empty weight when code(t) is ''; NULL counts as ''."""
    code = F.coalesce(char_code_id(text), F.lit(""))
    return F.when(code == "", F.lit(EMPTY_WEIGHT)).otherwise(F.concat(F.lit("0."), code))


def bucket_currency(currency: Column) -> Column:
    """Upper-cased currency if it is one of the six main ones, else 'OTHER'."""
    up = F.upper(currency)
    return F.when(up.isin(*MAIN_CURRENCIES), up).otherwise(F.lit(OTHER))


def decode_weight(weight: Column) -> Column:
    """Label of a weight text.

    '0.00000000001' gives ''; '0.' gives 'OTHER'; '0.' + digits is left-padded
    to a multiple of 3 digits and each group read as a code point; any other
    value gives NULL.  Code points are rebuilt through UTF-16 code units, so
    groups up to 999 map to their characters without wrapping.
    """
    digits = F.regexp_extract(weight, r"^0\.(\d*)\z", 1)
    valid = weight.rlike(r"^0\.\d*\z")
    width = F.ceil(F.length(digits) / F.lit(3)) * 3
    groups = F.regexp_extract_all(F.lpad(digits, width.cast("int"), "0"), F.lit(r"(\d{3})"), 1)
    hex_units = F.array_join(
        F.transform(groups, lambda g: F.lpad(F.hex(g.cast("int")), 4, "0")), "")
    text = F.decode(F.unhex(hex_units), "UTF-16BE")
    return F.when(~valid | weight.isNull(), F.lit(None).cast("string")) \
        .when(weight == EMPTY_WEIGHT, F.lit("")) \
        .when(digits == "", F.lit(OTHER)) \
        .otherwise(text)
