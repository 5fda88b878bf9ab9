"""Loading reading CSV files into a typed table kept by UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from drivewatch.functions.scalars import event_day
from drivewatch.operators.cleaning import clean_readings
from drivewatch.schemas import READING_SCHEMA
from drivewatch.sinks.files import read_days, replace_days
from drivewatch.sources.files import scan_csv

DAY_TABLE_SCHEMA = T.StructType([T.StructField("day", T.DateType()), *READING_SCHEMA.fields])


def backfill_readings(spark: SparkSession, files: str, table: str, multi_line: bool = True) -> DataFrame:
    """Clean the reading CSV files in ``files`` and load them into ``table``; the whole table.

    The days that the files hold are replaced and all others stay as they are,
    so load all files of a day together; loading them again changes nothing.
    Quoted fields may hold commas, quotes and, with ``multi_line``, line breaks;
    without it, many tasks share a large file. Repeated rows stay.
    """
    readings = clean_readings(scan_csv(spark, files, multi_line=multi_line))
    replace_days(readings.withColumn("day", event_day("date")), table)
    return read_days(spark, table, DAY_TABLE_SCHEMA)
