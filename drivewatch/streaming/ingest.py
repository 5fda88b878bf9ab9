"""Incremental ingestion of raw reading CSV files landing in a folder.

Files are read as a stream by the declared 39-column text schema, a bounded
number per trigger, cleaned with the batch job's checks and appended to a
Parquet table. The checkpoint records which files were taken, so a restart
adds no file twice and skips none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from drivewatch.operators.cleaning import clean_readings
from drivewatch.sources.files import stream_csv


def csv_reading_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None, multi_line: bool = True
) -> DataFrame:
    """Typed readings of raw CSV files landing in ``folder``; ``multi_line`` is that of ``scan_csv``."""
    return clean_readings(stream_csv(spark, folder, files_per_trigger, multi_line=multi_line))


def start_csv_ingest(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    trigger: dict | None = None,
    multi_line: bool = True,
) -> StreamingQuery:
    """Append cleaned readings of files landing in ``folder`` to the Parquet ``table``."""
    readings = csv_reading_stream(spark, folder, files_per_trigger, multi_line)
    writer = (
        readings.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .queryName("stream_csv_readings")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
