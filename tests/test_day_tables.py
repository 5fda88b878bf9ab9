"""Tables kept by day or by drive: repeated loads, retried batches and restarts.

Readings and posts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from drivewatch.plans.backfill import backfill_readings
from drivewatch.plans.corrections import late_corrections
from drivewatch.plans.messages import publish_posts, published_readings
from drivewatch.plans.power_on_hours import hours_sketches, store_hours_sketches
from drivewatch.schemas import LISTENER_POST_SCHEMA, RAW_COLUMNS, READING_SCHEMA, ddl
from drivewatch.streaming.distinct import add_deliveries, read_distinct_readings
from drivewatch.streaming.drives import start_drive_status
from drivewatch.sinks.files import read_csv_result

ARRIVALS = "partition int, offset bigint, ingest_time timestamp, " + ddl(READING_SCHEMA)


def _arrival(offset: int, day: int, ingest_day: int, serial: str = "A", vault: int = 1000, temperature=20, failure=0):
    date, ingest = dt.datetime(2026, 3, day, 12), dt.datetime(2026, 3, ingest_day, 13)
    return (0, offset, ingest, date, serial, "MA", failure, vault, 1.0, temperature)


def _line(**fields) -> str:
    values = {"failure": "0", "vault_id": "1000", "s9_power_on_hours": "1.0", **fields}
    return ",".join(values.get(c, "") for c in RAW_COLUMNS)


def test_backfill_replaces_only_its_days(spark, tmp_path):
    first, second, table = tmp_path / "first", tmp_path / "second", str(tmp_path / "table")
    first.mkdir()
    second.mkdir()
    header = ",".join(RAW_COLUMNS)
    quoted = '"M, ""x""\ny "'
    one = _line(date="2026-03-01T00:00:00.0", serial_number="A", model=quoted)
    two = _line(date="2026-03-02T23:59:59.999999", serial_number="B", model="MB")
    (first / "a.csv").write_text("\n".join([header, one, one, two]) + "\n")
    (second / "b.csv").write_text("\n".join([header, _line(date="2026-03-02T01:00:00.5", serial_number="C", model="MC")]) + "\n")

    def rows(files):
        return sorted((str(r["day"]), r["serial_number"], r["model"]) for r in backfill_readings(spark, str(files), table).collect())

    kept = [("2026-03-01", "A", 'M, "x"\ny ')] * 2
    assert rows(first) == rows(first) == kept + [("2026-03-02", "B", "MB")]
    assert rows(second) == kept + [("2026-03-02", "C", "MC")]


def test_distinct_readings_survive_a_retried_batch(spark, tmp_path):
    folder = str(tmp_path)
    batches = [
        [_arrival(0, 1, 1), _arrival(1, 1, 2), _arrival(2, 1, 1, temperature=None)],
        [_arrival(3, 2, 2), _arrival(4, 1, 3), _arrival(5, 1, 3, serial="a")],
    ]
    for batch_id in (0, 1, 1):
        add_deliveries(spark.createDataFrame(batches[batch_id], ARRIVALS), batch_id, folder)
    got = {
        (r["date"].day, r["serial_number"], r["s194_temperature_celsius"]): (r["first_ingest"].day, r["deliveries"])
        for r in read_distinct_readings(spark, folder).collect()
    }
    assert got == {(1, "A", 20): (1, 3), (1, "A", None): (1, 1), (2, "A", 20): (2, 1), (1, "a", 20): (3, 1)}


def test_drive_status_is_replaced_by_each_batch(spark, tmp_path):
    source, status, checkpoint = (str(tmp_path / n) for n in ("source", "status", "checkpoint"))
    steps = [
        [_arrival(0, 3, 3), _arrival(1, 3, 3, vault=1001), _arrival(2, 4, 4, serial="B", failure=1)],
        [_arrival(3, 1, 5, vault=1002, temperature=None), _arrival(4, 5, 5, serial="B", temperature=None)],
    ]
    for step in steps:
        spark.createDataFrame(step, ARRIVALS).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(ARRIVALS).parquet(source)
        start_drive_status(stream, status, checkpoint).awaitTermination()
    schema = spark.createDataFrame(
        [], "serial_number string, model string, vault_id int, first_seen timestamp, last_seen timestamp, "
        "n_readings bigint, failed int, s9_power_on_hours double, s194_temperature_celsius int"
    ).schema
    got = sorted(
        (r["serial_number"], r["vault_id"], r["first_seen"].day, r["last_seen"].day, r["n_readings"], r["failed"],
         r["s194_temperature_celsius"])
        for r in read_csv_result(spark, status, schema).collect()
    )
    assert got == [("A", 1001, 1, 3, 3, 0, 20), ("B", 1000, 4, 5, 2, 1, None)]


def test_late_readings_correct_their_day(spark):
    arrivals = [
        _arrival(0, 1, 1, temperature=20),
        _arrival(1, 2, 2),
        _arrival(2, 1, 3, temperature=30),
        _arrival(3, 1, 4, serial="L", vault=1001, temperature=None),
        _arrival(4, 2, 5),
        _arrival(5, 1, 5, vault=1021),
    ]
    rows = late_corrections(spark.createDataFrame(arrivals, ARRIVALS)).orderBy("vault_id").collect()
    closed = dt.datetime(2026, 3, 2, 13)
    assert [tuple(r)[1:9] for r in rows] == [
        (1000, closed, 1, 1, 20.0, 2, 2, 25.0),
        (1001, closed, 1, 0, None, 1, 0, None),
    ]


def test_posts_that_no_message_can_carry_are_set_aside(spark, tmp_path):
    at = dt.datetime(2026, 6, 1)

    def body(serial, model):
        fields = {"date": "2026-03-01T00:00:00.5", "serial_number": serial, "model": model, "failure": "0",
                  "vault_id": "1000", "s9_power_on_hours": "1.0"}
        return ", ".join(fields.get(c, "") for c in RAW_COLUMNS)

    posts = [("1", "SN1", "MA "), ("2", "SN,7", "MA"), ("3", "SN3", "  ")]
    frame = spark.createDataFrame([(i, at, "text/csv", body(s, m)) for i, s, m in posts], LISTENER_POST_SCHEMA)
    folder = str(tmp_path)
    assert publish_posts(frame, folder).count() == 3
    aside = {r["post_id"]: r["reason"] for r in spark.read.parquet(f"{folder}/set_aside").collect()}
    assert aside == {"2": "comma_in_serial_number", "3": "blank_model"}
    decoded = published_readings(spark.read.parquet(f"{folder}/topic")).collect()
    assert [(r["post_id"], r["serial_number"], r["model"]) for r in decoded] == [("1", "SN1", "MA")]


def test_stored_sketches_take_later_days_alone(spark, tmp_path):
    arrivals = spark.createDataFrame([_arrival(n, 1 + n % 3, 9) for n in range(30)], ARRIVALS)
    table = str(tmp_path / "sketches")
    store_hours_sketches(arrivals.where(F.dayofmonth("date") < 3), table)
    stored = store_hours_sketches(arrivals.where(F.dayofmonth("date") == 3), table)
    columns = ["window_start", "vault_id", "n_events", "min_hours", "max_hours"]
    assert sorted(map(tuple, stored.select(columns).collect())) == sorted(
        map(tuple, hours_sketches(arrivals).select(columns).collect())
    )
