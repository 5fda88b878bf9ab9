"""The input topic as a named table of typed readings.

Messages are decoded and checked per micro-batch (stateless), so the result
does not depend on how the topic is split into batches. The decoded stream
is registered as a temporary view; the job appends it to a Parquet table
with a checkpoint that records consumed offsets, so a restart after a stop
neither skips nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from drivewatch.plans.messages import topic_readings
from drivewatch.session import compiled_methods, file_system
from drivewatch.sources.files import table_path
from drivewatch.sources.kafka import stream_topic_files

READINGS_VIEW = "readings"


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Name a table or stream so SQL can refer to it; returns it by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def topic_table_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The topic message table in ``tables_dir``, one file or a folder of them, read as a stream source."""
    path = table_path(tables_dir, "topic_messages")
    files, table = file_system(spark, path)
    if files.getFileStatus(table).isDirectory():
        return stream_topic_files(spark, path, files_per_trigger=files_per_trigger)
    # A file stream reads folders only, so a single file is picked out of its folder by name.
    return stream_topic_files(spark, tables_dir, table.getName(), files_per_trigger)


def reading_stream(messages: DataFrame, view: str | None = READINGS_VIEW) -> DataFrame:
    """Typed readings of a message stream, registered under ``view``."""
    readings = topic_readings(messages)
    return register_table(readings, view) if view else readings


def start_reading_table(
    messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the decoded readings of a message stream to a Parquet table."""
    readings = reading_stream(messages)
    writer = (
        readings.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .queryName("topic_reading_stream")
    )
    with compiled_methods(messages.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def decoded_topic(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """Decode all of the topic in ``tables_dir`` once, into a table under ``folder``; its path."""
    table = f"{folder}/readings"
    start_reading_table(topic_table_stream(spark, tables_dir), table, f"{folder}/checkpoints/readings").awaitTermination()
    return table


def readings_table_stream(spark: SparkSession, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """The readings table written by ``start_reading_table``, read as a stream.

    The table's commit log lists only completed files, so each decoded
    reading is read exactly once; downstream query streams then share one
    decoding of the topic.
    """
    from drivewatch.schemas import READING_SCHEMA
    from drivewatch.sources.files import stream_parquet
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("ingest_time", T.TimestampType()),
            *READING_SCHEMA.fields,
        ]
    )
    return stream_parquet(spark, table, schema, files_per_trigger=files_per_trigger)
