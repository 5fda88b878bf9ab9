"""The current status of every drive, from the input topic, in one CSV.

The stream keeps one row of state for each drive. Every micro-batch writes the
status of all drives over the CSV of the one before, so readers never meet an
older snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drivewatch.plans.messages import TOPIC_READINGS_SQL
from drivewatch.session import run_folder
from drivewatch.sinks.files import read_csv_result, sink_csv
from drivewatch.streaming.readings import reading_stream, topic_table_stream


def drive_status(readings: DataFrame) -> DataFrame:
    """One row per serial number: its latest reading, first and last time seen, and whether it ever failed.

    Of several readings at a drive's latest time, the one that entered the
    topic last counts, then the one with the higher partition and offset.
    """
    order = F.struct("date", "ingest_time", "partition", "offset")
    fields = F.struct("model", "vault_id", "s9_power_on_hours", "s194_temperature_celsius")
    grouped = readings.groupBy("serial_number").agg(
        F.max_by(fields, order).alias("latest"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("failure").alias("failed"),
    )
    return grouped.select(
        "serial_number",
        "latest.model",
        "latest.vault_id",
        "first_seen",
        "last_seen",
        "n_readings",
        "failed",
        "latest.s9_power_on_hours",
        "latest.s194_temperature_celsius",
    )


def start_drive_status(readings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the CSV folder ``path`` equal to the status of all drives seen so far."""
    return sink_csv(drive_status(readings), path, checkpoint, trigger, output_mode="complete")


def latest_drive_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the status stream over all of the topic; the CSV's rows after the last batch."""
    folder = run_folder(spark, "latest_drive_status")
    readings = reading_stream(topic_table_stream(spark, tables_dir), None)
    start_drive_status(readings, f"{folder}/status", f"{folder}/checkpoint").awaitTermination()
    return read_csv_result(spark, f"{folder}/status", drive_status(readings).schema)


# The latest reading of each drive and its totals, for DuckDB over the topic_messages view.
LATEST_DRIVE_STATUS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY serial_number
                               ORDER BY date DESC, ingest_time DESC, partition DESC, "offset" DESC) AS n
  FROM ({TOPIC_READINGS_SQL}) t
)
SELECT serial_number, max(model) FILTER (WHERE n = 1) AS model, max(vault_id) FILTER (WHERE n = 1) AS vault_id,
       min(date) AS first_seen, max(date) AS last_seen, count(*) AS n_readings, max(failure) AS failed,
       max(s9_power_on_hours) FILTER (WHERE n = 1) AS s9_power_on_hours,
       max(s194_temperature_celsius) FILTER (WHERE n = 1) AS s194_temperature_celsius
FROM r GROUP BY serial_number
"""
