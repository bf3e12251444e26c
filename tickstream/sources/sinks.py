"""CSV and JSON exports, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(col: str) -> F.Column:
    """A CSV field: the value in double quotes with inner quotes doubled; NULL stays NULL."""
    return F.concat(F.lit('"'), F.replace(F.col(col), F.lit('"'), F.lit('""')), F.lit('"'))


def export_csv(df: DataFrame, path: str, quote_all: bool = True, mode: str = "errorifexists") -> None:
    """CSV with a header and every non-null value quoted, inner quotes doubled.

    Each line is built by expressions - quoted values joined by commas, NULL
    as an empty unquoted field - and written as text; '' is written as ""
    and reads back as '', NULL reads back as NULL, and line breaks stay inside
    their quotes.  The first row of each part file has the header before it.  By default an existing target is an
    error, never replaced; in ``append`` mode the rows are added without a
    header, as a later run adds to an existing file.  Without ``quote_all``
    values are written bare.
    """
    header = mode != "append"
    cols = df.columns
    if quote_all:
        fields = [F.coalesce(quoted(c), F.lit("")) for c in cols]
        head = ",".join(f'"{c}"' for c in cols)
    else:
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
        head = ",".join(cols)
    lines = df.select(F.concat_ws(",", *fields).alias("line"))
    if header:
        # The lower 33 bits of this id count the rows of a partition, and so of a part file.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        lines = lines.select(F.when(first, F.concat(F.lit(f"{head}\n"), "line")).otherwise(F.col("line")))
    lines.write.mode(mode).text(path)


# Read-side null marker that no text field holds: an unquoted empty field
# becomes it (and so NULL), while a quoted empty field stays ''.
_NULL_MARK = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read a CSV written by ``export_csv`` back with NULL and '' kept apart."""
    return (spark.read.schema(schema).option("header", str(header).lower())
            .option("nullValue", _NULL_MARK).option("emptyValue", "")
            .option("quote", '"').option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines, one object of all columns per row, NULL fields as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
