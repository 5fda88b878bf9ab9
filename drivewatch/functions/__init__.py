"""Column expressions: parsing raw text into typed values, and small scalars."""

from drivewatch.functions.parsing import (
    EVENT_TIME_LAYOUT,
    blank_to_null,
    parse_event_time,
    parse_failure_flag,
    parse_finite_double,
    parse_int32,
    integer_part,
    is_finite,
    safe_cast,
)
from drivewatch.functions.scalars import (
    elapsed_days,
    elapsed_seconds,
    event_day,
    event_day_text,
    has_fraction,
    has_hyphen,
)

__all__ = [
    "EVENT_TIME_LAYOUT",
    "blank_to_null",
    "parse_event_time",
    "parse_failure_flag",
    "parse_finite_double",
    "parse_int32",
    "integer_part",
    "is_finite",
    "safe_cast",
    "elapsed_days",
    "elapsed_seconds",
    "event_day",
    "event_day_text",
    "has_fraction",
    "has_hyphen",
]
