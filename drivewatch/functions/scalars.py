"""Small scalar expressions over typed readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_day(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def event_day_text(c: Column | str) -> Column:
    """The UTC day of a timestamp written ``yyyy-MM-dd``."""
    return event_day(c).cast("string")


def elapsed_seconds(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in seconds, keeping microseconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


def elapsed_days(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in days: seconds divided by 86,400."""
    return elapsed_seconds(earlier, later) / F.lit(86400.0)


def has_hyphen(c: Column | str) -> Column:
    """True when the text holds the character ``-`` (U+002D)."""
    return _col(c).contains("-")


def has_fraction(c: Column | str) -> Column:
    """True when a double differs from its integer part."""
    return (_col(c) % F.lit(1.0)) != F.lit(0.0)
