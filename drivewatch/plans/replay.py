"""Replaying raw readings in event-time order, and gaps between readings.

Both need one global order over all rows. ``operators.sequence`` provides it
without a single-task window: rows are range-partitioned on the full sort
key, numbered per partition, and offset by a small per-partition table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.functions.parsing import blank_to_null, parse_event_time
from drivewatch.functions.scalars import elapsed_days, elapsed_seconds
from drivewatch.operators.cleaning import clean_readings
from drivewatch.operators.sequence import sequence_rows
from drivewatch.schemas import RAW_COLUMNS, READING_COLUMNS
from drivewatch.session import run_folder
from drivewatch.sources.files import read_table
from drivewatch.sources.messages import raw_message_line


def replay_sequence(raw: DataFrame) -> DataFrame:
    """Raw readings whose time parses, numbered in replay order.

    Order: event time, then the message text by code point. Each row carries
    its message (39 fields joined by ', ', null as empty) and the gap to the
    previous row in days.
    """
    staged = raw.select(
        parse_event_time(blank_to_null("date")).alias("event_time"),
        raw_message_line(raw).alias("message"),
    ).where(F.col("event_time").isNotNull())
    numbered = sequence_rows(staged, ["event_time", "message"], "tuple_no", "_prev_time")
    return numbered.select(
        "tuple_no",
        "event_time",
        "message",
        elapsed_days("_prev_time", "event_time").alias("gap_days"),
    )


def deliver_in_order(sequence: DataFrame, folder: str) -> None:
    """Write the replay messages to ``folder`` as text files in replay order.

    Files are range-partitioned by tuple number, so reading them in name
    order, each from top to bottom, replays the messages in order.
    """
    (
        sequence.repartitionByRange("tuple_no")
        .sortWithinPartitions("tuple_no")
        .select("message")
        .write.mode("overwrite")
        .text(folder)
    )


def event_gaps(readings: DataFrame) -> DataFrame:
    """Each typed reading with the time since the previous one in the global
    order (date, then every other column, nulls first), in seconds and days."""
    numbered = sequence_rows(readings, READING_COLUMNS, "_seq", "_prev_date")
    return numbered.select(
        *READING_COLUMNS,
        elapsed_seconds("_prev_date", "date").alias("gap_seconds"),
        elapsed_days("_prev_date", "date").alias("gap_days"),
    )


def replay_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the raw readings table: deliver messages in order to a folder."""
    sequence = replay_sequence(read_table(spark, tables_dir, "smart_raw"))
    folder = run_folder(spark, "replay_raw_readings")
    sequence.write.mode("overwrite").parquet(f"{folder}/sequence")
    written = spark.read.parquet(f"{folder}/sequence")
    deliver_in_order(written, f"{folder}/messages")
    return written


def event_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive cleaned readings of the raw readings table."""
    return event_gaps(clean_readings(read_table(spark, tables_dir, "smart_raw")))


# Replay order over raw rows whose time parses, for DuckDB over smart_raw.
REPLAY_RAW_READINGS_SQL = """
SELECT (row_number() OVER (ORDER BY event_time, message) - 1) AS tuple_no, event_time, message,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER (ORDER BY event_time, message))) / 1e6 / 86400.0 AS gap_days
FROM (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}')
              THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') END AS event_time,
         concat_ws(', ', {fields}) AS message
  FROM smart_raw
) r WHERE event_time IS NOT NULL
""".format(fields=", ".join(f"coalesce({c}, '')" for c in RAW_COLUMNS))
