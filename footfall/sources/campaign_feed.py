"""The campaign performance feed as CSV files with a header line.

Fields bind by position under the fixed 16-column schema: header names are
ignored, a field that does not parse as its type becomes null, a missing field
is null and extra fields are dropped (Spark's permissive CSV mode). An empty
field is null, a quoted empty field is an empty string.

Quoted fields may hold line breaks, so one file is read by one task: deliver a
large feed as many files. A feed known to hold no line breaks can be read with
``multi_line=False``, which splits large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas

# Quotes inside quoted fields are doubled, as in RFC 4180, both ways.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}

# Reads as null. With a marker other than the empty text, an empty unquoted field
# is null while a quoted one ("") is an empty string. The writer refuses this text.
NULL_MARKER = "\u0000null\u0000"

# Rows in one written file, so that no reading task gets more.
ROWS_PER_FILE = 500_000


def reader_options(multi_line: bool = True) -> dict[str, str]:
    """CSV options of a batch or streaming reader of the feed."""
    return {**_CSV_OPTIONS, "nullValue": NULL_MARKER, "multiLine": str(multi_line).lower()}


def read_campaign_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV file(s) under ``path`` with the fixed raw campaign schema."""
    return spark.read.options(**reader_options(multi_line)).schema(schemas.CAMPAIGN_RAW).csv(path)


def write_campaign_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a raw campaign frame as headed CSV that ``read_campaign_csv`` reads back unchanged.

    Nulls are written as an empty field, empty strings as a quoted one;
    surrounding spaces and line breaks are kept. A text equal to ``NULL_MARKER``
    could not be told from a null and is an error. ``mode`` is ``errorifexists``
    (``path`` must not exist) or ``append`` (add files to a landing folder).
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError("mode must be errorifexists or append")
    feed = schemas.conform(df, schemas.CAMPAIGN_RAW)
    refused = F.raise_error(F.lit("a text of the feed equals the marker for nulls")).cast("string")
    texts = {c: F.when(F.col(c) == NULL_MARKER, refused).otherwise(F.col(c)) for c, kind in feed.dtypes if kind == "string"}
    (
        feed.withColumns(texts)
        .write.options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .mode(mode)
        .csv(path)
    )
