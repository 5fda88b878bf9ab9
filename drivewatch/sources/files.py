"""File sources: Parquet tables and reading CSV files, batch and streaming.

Schemas are always declared, never inferred: a CSV schema binds by position,
so the full 39-column raw schema is read and columns are chosen by name after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from drivewatch.schemas import RAW_SCHEMA

# Standard CSV: a quote inside a quoted field is doubled.
CSV_QUOTING = {"quote": '"', "escape": '"'}


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return scan_parquet(spark, table_path(tables_dir, name))


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    schema: T.StructType = RAW_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Read reading CSV files with a header line by a declared text schema.

    ``multi_line`` reads quoted fields that hold line breaks. It makes one task
    read each file whole, so turn it off for large files without such fields.
    Empty fields are null. Header lines repeated inside the data stay in it
    (they are removed by cleaning). ``columns`` keeps a subset by name.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .options(**CSV_QUOTING)
        .csv(path)
    )
    return df.select(*columns) if columns else df


def stream_csv(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int | None = None,
    schema: T.StructType = RAW_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Read reading CSV files as they land in ``folder``, as a stream.

    ``files_per_trigger`` bounds how many new files one micro-batch takes;
    ``multi_line`` is that of ``scan_csv``.
    """
    reader = spark.readStream.schema(schema).option("header", True).option("enforceSchema", True)
    reader = reader.option("multiLine", multi_line).options(**CSV_QUOTING)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.csv(folder)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files landing in ``folder`` as a stream, by a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)
