"""Topic sinks: results as JSON messages, readings as topic messages.

A Kafka sink takes ``key``, ``value`` and ``topic`` columns. Where no broker
runs, the same records are written as Parquet files in a folder per topic
(``write_topic_batch``), which the streaming jobs can read back as a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON rendering of result rows: ISO-8601 UTC timestamps with microseconds.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def json_value(columns: list[str]) -> Column:
    """A JSON object of the named columns; arrays of structs become arrays of objects."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def json_messages(results: DataFrame, topic: str) -> DataFrame:
    """Each result row as one message: ``topic`` and a JSON ``value``."""
    return results.select(F.lit(topic).alias("topic"), json_value(results.columns).alias("value"))


# What tells a result apart from all others; a result has those of these columns that its query gives.
KEY_COLUMNS = ["window_size", "window_start", "vault_id"]


def keyed_messages(results: DataFrame, topic: str, batch_id: int | None = None) -> DataFrame:
    """``json_messages`` with a ``key``: a JSON object of the topic, the result's window and vault, and the batch.

    A topic may receive a batch twice when its writer is restarted. The copies
    have the same key, so readers can drop them, and a compacted topic does. Of
    results that are published again in every batch, the last batch counts.
    """
    names = [c for c in KEY_COLUMNS if c in results.columns]
    parts = [F.lit(topic).alias("topic"), *map(F.col, names), F.lit(batch_id).cast("long").alias("batch_id")]
    key = F.to_json(F.struct(*parts), JSON_OPTIONS).cast("binary").alias("key")
    return results.select(key, F.lit(topic).alias("topic"), json_value(results.columns).alias("value"))


def topic_messages_from_lines(lines: DataFrame, topic: str) -> DataFrame:
    """Records of a topic from ``key``, ``line`` and ``received_at`` columns."""
    return lines.select(
        F.col("key").cast("binary").alias("key"),
        F.col("line").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("received_at").alias("timestamp"),
    )


def write_topic_batch(records: DataFrame, folder: str, mode: str = "append") -> None:
    """Append topic records to a folder standing in for the topic."""
    records.write.mode(mode).parquet(folder)


def publish_kafka(records: DataFrame, servers: str) -> None:
    """Publish records (``key``, ``value``, ``topic``) to Kafka in one batch."""
    (
        records.select("key", "value", "topic")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .save()
    )


def sink_kafka_json(results: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish result rows as JSON messages to ``topic``: in one batch, or as a
    checkpointed stream (returns the started query). See ``keyed_messages``."""
    if not results.isStreaming:
        publish_kafka(keyed_messages(results, topic), servers)
        return None
    if checkpoint is None:
        raise ValueError("a streaming Kafka sink needs a checkpoint folder")
    publish = lambda batch, batch_id: publish_kafka(keyed_messages(batch, topic, batch_id), servers)
    return results.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).start()
