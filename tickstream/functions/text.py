"""Column expressions for CSV lines and loose HTML.

Stored pages are not well-formed enough for XPath, so elements are found
with regular expressions after script elements and comments are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field followed by its comma; commas between two quotes belong to the field.
# Possessive, so that long fields take no stack.  Applied to the line with a comma added.
CSV_FIELD = r'((?:[^",]++|"[^"]*+"|")*+),'
# Script elements and comments; what starts first hides the other.
NOISE = r"(?is)<!--.*?-->|<script\b.*?</script\s*>"
# The rest of a start tag after its name; a > between quotes does not end it.
ATTRIBUTES = r"""((?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>"""
ANCHOR = rf"(?is)<a{ATTRIBUTES}(.*?)</a\s*>"
# Name and value of one attribute, the value with its quotes.
ATTRIBUTE = r"""(?s)([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?"""
# Rows and cells may leave out their end tags.
ROW = rf"(?is)<tr{ATTRIBUTES}(.*?)(?=</?tr[\s>]|</table|\z)"
CELL = rf"(?is)<td{ATTRIBUTES}(.*?)(?=</?t[dhr][\s>]|</table|\z)"
TAG = r"""(?s)</?[A-Za-z!?](?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+>"""
EDGE_SPACE = r"^\s+|\s+$"


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line: commas outside double quotes split; enclosing
    quotes are removed and a doubled quote inside becomes one."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"')))
        .otherwise(f))


def strip_noise(html: Column) -> Column:
    """HTML without script elements and comments."""
    return F.regexp_replace(html, NOISE, "")


def attribute(attributes: Column, name: str) -> Column:
    """Value of an attribute without its quotes; NULL without the attribute, '' without a value."""
    names = F.transform(F.regexp_extract_all(attributes, F.lit(ATTRIBUTE), 1), F.lower)
    values = F.regexp_extract_all(attributes, F.lit(ATTRIBUTE), 2)
    at = F.array_position(names, name)
    return F.when(at > 0, F.regexp_replace(F.get(values, at - 1), r"""^["']|["']\z""", ""))


def inner_text(fragment: Column) -> Column:
    """Text of an HTML fragment: all tags removed, white space trimmed, entities kept."""
    return F.regexp_replace(F.regexp_replace(fragment, TAG, ""), EDGE_SPACE, "")
