"""Event-time windows.

Windows are tumbling, ``[start, start + size)``, with starts at the Unix
epoch (UTC) plus a multiple of the size, independent of the session time
zone. ``None`` stands for the global window over all readings. The same
grouping works on batch and streaming frames; on a stream the window is
built with ``F.window`` so that the watermark can close it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Window sizes by short name.
WINDOW_SIZES = {
    "30m": "30 minutes",
    "1h": "1 hour",
    "1d": "1 day",
    "3d": "3 days",
}

# A stream's first watermark is the Unix epoch, so windows that ended by then
# would count as late at once. Streams therefore run on event times moved ahead
# by this many days, from the year 0 on; a multiple of three, so that windows
# of every size keep their borders.
STREAM_SHIFT_DAYS = 719_529
_SHIFT_MICROS = STREAM_SHIFT_DAYS * 86_400_000_000


def window_duration(size: str) -> str:
    """Spark interval text of a window size given by short name or interval text."""
    return WINDOW_SIZES.get(size, size)


def tumbling(size: str, time_column: str = "date", offset: str | None = None) -> Column:
    """The tumbling window of ``size`` holding each row's event time."""
    duration = window_duration(size)
    if offset:
        return F.window(time_column, duration, duration, offset)
    return F.window(time_column, duration)


def group_keys(size: str | None, *keys: str, time_column: str = "date") -> list[Column]:
    """Grouping columns of a windowed query: the window (unless global), then ``keys``."""
    columns = [F.col(k) for k in keys]
    if size is None:
        return columns
    return [tumbling(size, time_column).alias("window")] + columns


def global_window(df: DataFrame, *keys: str):
    """One window over all readings: a grouping by ``keys`` (default the vault)
    only. On a stream it keeps running state per key (complete or update
    output mode)."""
    return df.groupBy(*(keys or ("vault_id",)))


def window_start_column(size: str | None) -> list[Column]:
    """``window_start`` of a grouped result, or nothing for the global window."""
    if size is None:
        return []
    return [F.col("window.start").alias("window_start")]


def emit_on_close(readings: DataFrame, delay: str = "0 seconds", time_column: str = "date") -> DataFrame:
    """Declare event time on a stream so windowed results are emitted once,
    when event time passes a window's end plus ``delay``; rows arriving later
    for a closed window are dropped and counted as late.

    Event times are moved ahead by ``STREAM_SHIFT_DAYS``, so that readings from
    before 1970 count too; ``true_times`` moves those of the results back.
    """
    moved = F.timestamp_micros(F.unix_micros(time_column) + F.lit(_SHIFT_MICROS))
    return readings.withColumn(time_column, moved).withWatermark(time_column, delay)


def true_times(results: DataFrame, columns: tuple[str, ...] = ("window_start", "first_event_ts")) -> DataFrame:
    """Results of a stream behind ``emit_on_close`` with their event times as they were."""
    back = {c: F.timestamp_micros(F.unix_micros(c) - F.lit(_SHIFT_MICROS)) for c in columns if c in results.columns}
    return results.withColumns(back) if back else results
