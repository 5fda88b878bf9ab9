"""Generic sources and sinks: CSV messages, CSV folders, JSON messages.
Values are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from drivewatch.operators.cleaning import narrow_readings
from drivewatch.operators.windows import global_window
from drivewatch.schemas import READING_COLUMNS, REQUIRED_COLUMNS, TEXT_READING_SCHEMA
from drivewatch.sinks.files import read_csv_result, sink_csv
from drivewatch.sinks.topics import json_messages
from drivewatch.sources.files import read_table
from drivewatch.sources.messages import decode_csv, encode_csv
from tests.compare import spark_rows


def test_decode_csv_by_schema(spark):
    df = spark.createDataFrame([(1, " a , b ,c")], "offset long, value string")
    row = decode_csv(df, TEXT_READING_SCHEMA, keep=("offset",)).first()
    assert tuple(row)[1:4] == ("a", "b", "c") and row["failure"] is None


def test_csv_sink_round_trip(spark, tmp_path):
    rows = [("x, y", 'say "hi"', None, dt.datetime(2026, 3, 1, 1, 2, 3, 4)), ("", " sp ", "z", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, t timestamp")
    sink_csv(df, str(tmp_path / "out"))
    back = read_csv_result(spark, str(tmp_path / "out"), df.schema)
    assert spark_rows(back) == spark_rows(df)
    line = encode_csv(df.limit(1).where("a = 'x, y'")).first()
    assert line is None or line["value"].startswith('"x, y","say ""hi""",,2026-03-01T01:02:03.000004Z')


def test_json_messages(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1), 1000, [("M", "S")])],
        "window_start timestamp, vault_id int, failed_disks array<struct<model:string,serial_number:string>>",
    )
    value = json.loads(json_messages(df, "q").first()["value"])
    assert value == {
        "window_start": "2026-03-01T00:00:00.000000Z",
        "vault_id": 1000,
        "failed_disks": [{"model": "M", "serial_number": "S"}],
    }


def test_projection_and_global_window(spark, sf001):
    raw = read_table(spark, sf001, "smart_raw")
    assert narrow_readings(raw).columns == READING_COLUMNS
    assert narrow_readings(raw, with_temperature=False).columns == REQUIRED_COLUMNS
    typed = read_table(spark, sf001, "smart_typed")
    assert global_window(typed).count().count() == typed.select("vault_id").distinct().count()


def test_validation_fails_on_wrong_schema(spark, sf001):
    import pytest

    from drivewatch.operators.profiling import typed_readings_validation

    typed = read_table(spark, sf001, "smart_typed")
    with pytest.raises(ValueError):
        typed_readings_validation(typed.drop("model"))
    with pytest.raises(ValueError):
        typed_readings_validation(typed.withColumn("vault_id", typed["vault_id"].cast("string")))
    assert typed_readings_validation(typed).count() == 8


def test_kafka_subscription_options():
    from drivewatch.sources.kafka import kafka_source_options

    options = kafka_source_options("broker:9092", "disk-readings", "earliest", "fleet", 5000)
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "disk-readings",
        "startingOffsets": "earliest",
        "groupIdPrefix": "fleet",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "5000",
    }


def test_csv_fields_hold_commas_quotes_and_line_breaks(spark, tmp_path):
    from drivewatch.sinks.files import write_csv_counted
    from drivewatch.sources.files import scan_csv, stream_csv

    awkward = 'ST "4000",\nDM'
    schema = "model string, vault_id int"
    path = str(tmp_path / "csv")
    assert write_csv_counted(spark.createDataFrame([(awkward, 1), ("plain", 2)], schema), path) == 2
    names = spark.createDataFrame([], schema).schema
    assert sorted(scan_csv(spark, path, schema=names).collect()) == [(awkward, 1), ("plain", 2)]
    query = stream_csv(spark, path, schema=names).writeStream.format("memory").queryName("awkward_csv").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("awkward_csv").where("vault_id = 1").first().model == awkward
