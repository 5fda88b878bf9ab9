"""Message and line codecs. Texts below are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from drivewatch.plans.messages import posted_readings, published_readings, topic_line, topic_readings
from drivewatch.schemas import LISTENER_POST_SCHEMA, RAW_COLUMNS, READING_SCHEMA, TOPIC_MESSAGE_SCHEMA
from drivewatch.sinks.topics import topic_messages_from_lines
from drivewatch.sources.messages import (
    decode_listener_posts,
    decode_reading_lines,
    decode_topic_messages,
    encode_reading_lines,
)
from tests.compare import spark_rows

AWKWARD = [
    (dt.datetime(2026, 3, 1, 0, 0, 0, 1), "SN,1", 'M "quoted"', 0, 1000, 1.5, None),
    (dt.datetime(1970, 1, 1, 0, 0), " lead", "trail ", 1, -5, 4.29e9, 30),
    (dt.datetime(2026, 3, 31, 23, 59, 59, 999999), "line\nbreak", "", 0, 2147483647, -1.0, -1),
    (dt.datetime(2026, 3, 2), "NA", None, None, None, None, None),
]


def test_encode_decode_round_trip(spark):
    readings = spark.createDataFrame(AWKWARD, READING_SCHEMA)
    lines = encode_reading_lines(readings)
    texts = [r["line"] for r in lines.collect()]
    assert texts[0].startswith("2026-03-01T00:00:00.000001Z,\"SN,1\",\"M \"\"quoted\"\"\",0,1000,1.5,")
    assert texts[0].endswith(",")
    assert spark_rows(decode_reading_lines(lines)) == spark_rows(readings)


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode(), "disk-readings", 0, i, dt.datetime(2026, 3, 1), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)


def test_topic_decoding(spark):
    values = [
        "2026-03-01T00:18:28.202, 9QK4, VELD X, 0, 1105, 8847.0, 29",
        "2026-03-01T00:18:28.202,9QK4,VELD X,0,1105,8847.0,,extra,fields",
        "2026-03-01T00:18:28.202, 9QK4",
        "",
        None,
    ]
    got = [tuple(r)[2:] for r in decode_topic_messages(_messages(spark, values)).orderBy("offset").collect()]
    assert got[0] == ("2026-03-01T00:18:28.202", "9QK4", "VELD X", "0", "1105", "8847.0", "29")
    assert got[1] == ("2026-03-01T00:18:28.202", "9QK4", "VELD X", "0", "1105", "8847.0", None)
    assert got[2] == ("2026-03-01T00:18:28.202", "9QK4", None, None, None, None, None)
    assert got[3] == (None,) * 7 and got[4] == (None,) * 7
    typed = topic_readings(_messages(spark, values)).collect()
    assert len(typed) == 2 and typed[0]["s194_temperature_celsius"] in (29, None)


def test_listener_decoding_keeps_fields_exact(spark):
    fields = ["2026-03-01T00:11:46.138371", "ZK4", "KRN 1 ", "0", " 1130"] + [""] * 7 + ["37332.0"]
    body = ", ".join(fields)
    posts = spark.createDataFrame([("p1", dt.datetime(2026, 6, 20), "text/csv", body)], LISTENER_POST_SCHEMA)
    row = decode_listener_posts(posts).first()
    assert row["model"] == "KRN 1 " and row["vault_id"] == " 1130"
    assert row["s9_power_on_hours"] == "37332.0" and row["s1_read_error_rate"] is None
    assert row[RAW_COLUMNS[-1]] is None
    typed = posted_readings(posts).first()
    assert typed["vault_id"] == 1130 and typed["model"] == "KRN 1 "


def test_published_messages_decode_to_the_readings(spark):
    readings = spark.createDataFrame(
        [("p1", dt.datetime(2026, 6, 20), dt.datetime(2026, 3, 1, 0, 0, 0, 123456), "S-1", "M 2", 1, 1007, 12.0, None)],
        "post_id string, received_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING_SCHEMA),
    )
    lines = readings.select(F.col("post_id").alias("key"), topic_line(readings).alias("line"), "received_at")
    back = published_readings(topic_messages_from_lines(lines, "disk-readings"))
    assert spark_rows(back) == spark_rows(readings)
