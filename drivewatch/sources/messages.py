"""Reading messages: decoding topic values and posted lines, encoding readings.

Two text layouts exist. A topic message carries the seven reading fields
separated by commas, with optional white space around each. A posted line
carries all 39 raw fields separated by a comma and one space, unquoted.
Both decoders split by position and check nothing; checks come after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewatch.functions.parsing import blank_to_null
from drivewatch.operators.stage import computed_once
from drivewatch.schemas import RAW_COLUMNS, READING_COLUMNS, READING_SCHEMA, ddl

# White space removed around a topic field.
FIELD_SPACE = " \t\r\n\f\u000b"

# Timestamp layout of encoded lines: UTC, microseconds, explicit zone.
LINE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options of standard CSV lines: quote only where needed, double inner quotes,
# keep white space, write null as an empty field.
CSV_LINE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": LINE_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def split_field_values(parts: Column, count: int = len(READING_COLUMNS)) -> list[Column]:
    """Fields of a split topic message by position: trimmed, empty or missing as null."""
    return [
        blank_to_null(F.btrim(F.try_element_at(parts, F.lit(i + 1)), F.lit(FIELD_SPACE)))
        for i in range(count)
    ]


def topic_fields(value_text: Column, names: list[str] = READING_COLUMNS) -> list[Column]:
    """Fields of a topic message value by position, named."""
    values = split_field_values(F.split(value_text, ","), len(names))
    return [c.alias(n) for n, c in zip(names, values)]


def decode_csv(
    messages: DataFrame,
    names: list[str] | T.StructType = READING_COLUMNS,
    column: str = "value",
    keep: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """Turn comma-separated messages into text columns by position.

    ``names`` are the columns in message order (or a schema, whose field
    names are used); white space around a field is
    removed, an empty or missing field is null and extra fields are ignored.
    The message is split once and each field trimmed once
    (``operators.stage``); casting is left to the checks that follow.
    """
    if isinstance(names, T.StructType):
        names = [f.name for f in names.fields]
    text = F.col(column).cast("string")
    parts = computed_once(messages, {"_parts": F.split(text, ",")}, list(keep))
    fields = dict(zip(names, split_field_values(F.col("_parts"), len(names))))
    return computed_once(parts, fields, list(keep))


def decode_topic_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Split each message value into the seven reading fields as text.

    Extra fields are ignored; a null or empty value gives seven nulls. The
    value is split once per message and each field trimmed once
    (``operators.stage``), so the checks that follow read plain columns.
    """
    return decode_csv(messages, READING_COLUMNS, "value", keep)


def decode_listener_posts(posts: DataFrame, names: list[str] = RAW_COLUMNS) -> DataFrame:
    """Split each posted body into raw fields as text (all 39, or those in
    ``names``), keyed by post id. The body is split once per post."""
    keep = ["post_id", "received_at"]
    parts = computed_once(posts, {"_parts": F.split(F.col("body"), ", ")}, keep)
    fields = [
        blank_to_null(F.try_element_at(F.col("_parts"), F.lit(RAW_COLUMNS.index(n) + 1))).alias(n)
        for n in names
    ]
    return parts.select(*keep, *fields)


def encode_csv(df: DataFrame, column: str = "value", columns: list[str] | None = None) -> DataFrame:
    """Render each row as one standard CSV line (no header) in ``column``.

    Fields are quoted only when they hold a comma, quote or line break, inner
    quotes are doubled, white space is kept, a null is an empty field and an
    empty string is ``""``; timestamps are UTC with microseconds.
    """
    row = F.struct(*[F.col(c) for c in (columns or df.columns)])
    return df.select(F.to_csv(row, CSV_LINE_OPTIONS).alias(column))


def encode_reading_lines(readings: DataFrame, column: str = "line") -> DataFrame:
    """Render each typed reading as one standard CSV line without a header."""
    return encode_csv(readings, column, READING_COLUMNS)


# Reading the lines back: an unquoted empty field is null and a quoted one
# ("") the empty string. Spark's CSV reader maps a field equal to nullValue to
# null after unquoting, so nullValue is set to a text no field holds.
CSV_LINE_READ_OPTIONS = dict(CSV_LINE_OPTIONS, nullValue="\u0000", mode="FAILFAST")


def decode_reading_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Read lines written by ``encode_reading_lines`` back into typed readings."""
    options = CSV_LINE_READ_OPTIONS
    parsed = F.from_csv(F.col(column), ddl(READING_SCHEMA), options)
    return lines.select(parsed.alias("r")).select("r.*")


def raw_message_line(raw: DataFrame) -> Column:
    """One raw reading as the sender writes it: all 39 fields joined by ', ', unquoted.

    A null becomes empty text; nothing is escaped.
    """
    return F.concat_ws(", ", *[F.coalesce(F.col(c), F.lit("")) for c in RAW_COLUMNS])
