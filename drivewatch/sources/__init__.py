"""Readers: Parquet tables, reading CSV files, topic messages and posted lines."""

from drivewatch.sources.files import read_table, scan_csv, scan_parquet, stream_csv, stream_parquet
from drivewatch.sources.kafka import stream_kafka
from drivewatch.sources.messages import (
    decode_listener_posts,
    decode_topic_messages,
    encode_reading_lines,
    raw_message_line,
)

__all__ = [
    "read_table",
    "scan_csv",
    "scan_parquet",
    "stream_csv",
    "stream_parquet",
    "stream_kafka",
    "decode_listener_posts",
    "decode_topic_messages",
    "encode_reading_lines",
    "raw_message_line",
]
