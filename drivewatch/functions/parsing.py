"""Parsing raw reading text into typed values.

Every parser returns null for text it does not accept, never raises, and is a
built-in Spark expression, so cleaning stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time layout of a reading: date, 'T', time, and 1 to 6 fraction digits.
EVENT_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$"

# Integer text: optional surrounding white space and sign, ASCII digits.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# Number text in decimal or exponent notation (NaN and Infinity are not).
NUMBER_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null; white space and any other text stay as they are."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_event_time(c: Column | str, layout: str = EVENT_TIME_LAYOUT) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.f`` (1 to 6 fraction digits) as a UTC instant.

    The text must match ``layout`` exactly and name a real calendar instant
    (no 30 February, no hour 25); anything else is null. The zone is appended
    explicitly, so the result does not depend on the session time zone.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(
        F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")
    )
    return F.when(c.rlike(layout), parsed)


def parse_failure_flag(c: Column | str) -> Column:
    """The failure flag: text exactly ``0`` or ``1`` as an integer, else null."""
    c = _col(c)
    return F.when(c.isin("0", "1"), c.cast("int"))


def parse_int32(c: Column | str) -> Column:
    """A 32-bit integer from text with optional surrounding space and sign."""
    c = _col(c)
    digits = F.regexp_extract(c, INTEGER_TEXT, 1)
    return F.when(c.rlike(INTEGER_TEXT), digits.try_cast("int"))


def is_finite(c: Column | str) -> Column:
    """True for a double that is neither NaN nor infinite."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_finite_double(c: Column | str) -> Column:
    """A finite double from decimal or exponent text; NaN, Infinity and junk are null."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(NUMBER_TEXT) & is_finite(value), value)


def integer_part(c: Column | str) -> Column:
    """The integer part (towards zero) of a finite double, as an int; null when out of range."""
    c = _col(c)
    return F.when(is_finite(c), c.try_cast("int"))


def safe_cast(c: Column | str, data_type: str) -> Column:
    """Cast reading text to ``string``, ``boolean``, ``int`` or ``double``; text
    that does not convert is null.

    Integers and doubles follow ``parse_int32`` and ``parse_finite_double``;
    a boolean is an integer flag, true when non-zero (``"0"`` is false).
    """
    c = _col(c)
    if data_type == "string":
        return c.cast("string")
    if data_type == "int":
        return parse_int32(c)
    if data_type == "double":
        return parse_finite_double(c)
    if data_type == "boolean":
        return parse_int32(c) != F.lit(0)
    raise ValueError(f"unsupported type {data_type}")
