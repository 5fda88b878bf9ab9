"""The input topic as a streaming source.

A topic source delivers rows shaped like ``schemas.TOPIC_MESSAGE_SCHEMA``.
The Kafka connector must be on the classpath (``spark-sql-kafka``); a folder
of message files with the same shape (``stream_topic_files``) stands in for
the topic where no broker runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivewatch.schemas import TOPIC_MESSAGE_SCHEMA
from drivewatch.sources.files import stream_parquet


def kafka_source_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id_prefix: str = "drivewatch",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka subscription to one topic, with a consumer-group prefix."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": group_id_prefix,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return options


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id_prefix: str = "drivewatch",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; offsets are tracked by the query's checkpoint."""
    options = kafka_source_options(
        servers, topic, starting_offsets, group_id_prefix, max_offsets_per_trigger
    )
    return spark.readStream.format("kafka").options(**options).load()


def stream_topic_files(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Topic messages stored as Parquet files, read as a stream in place of a broker."""
    return stream_parquet(spark, folder, TOPIC_MESSAGE_SCHEMA, file_glob, files_per_trigger)
