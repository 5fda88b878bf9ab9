"""Window alignment: epoch-aligned tumbling windows, whatever the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from drivewatch.operators.windows import WINDOW_SIZES, tumbling
from drivewatch.plans.results import window_start_of


def test_window_starts(spark):
    times = [dt.datetime(2026, 3, 1, 12), dt.datetime(1969, 12, 31, 23, 30), dt.datetime(2026, 3, 31, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(t,) for t in times], "date timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        three = df.select(
            F.unix_micros(tumbling("3d").start).alias("w3"), F.unix_micros(window_start_of("3d")).alias("s3")
        ).collect()
        half = df.select(
            F.unix_micros(tumbling("30m").start).alias("w30"), F.unix_micros(window_start_of("30m")).alias("s30")
        ).collect()
        rows = [{**a.asDict(), **b.asDict()} for a, b in zip(three, half)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = dt.timezone.utc

    def micros(t):
        return int(t.replace(tzinfo=utc).timestamp() * 1_000_000)

    assert rows[0]["w3"] == rows[0]["s3"] == micros(dt.datetime(2026, 2, 27))
    assert rows[1]["w3"] == rows[1]["s3"] == micros(dt.datetime(1969, 12, 29))
    assert rows[1]["w30"] == rows[1]["s30"] == micros(dt.datetime(1969, 12, 31, 23, 30))
    assert rows[2]["w30"] == rows[2]["s30"] == micros(dt.datetime(2026, 3, 31, 23, 30))
    assert set(WINDOW_SIZES) == {"30m", "1h", "1d", "3d"}


def test_stream_keeps_readings_from_before_1970(spark, tmp_path):
    from drivewatch.plans.temperature import vault_temperature
    from drivewatch.streaming.results import await_all, read_results, start_result_stream

    rows = [("1969-12-30 05:00:00", 1007), ("1969-12-31 23:59:59", 1007), ("2026-03-01 01:00:00", 1007), ("2026-03-09 01:00:00", 1007)]
    readings = spark.createDataFrame(rows, "date string, vault_id int").selectExpr(
        "cast(date as timestamp) date", "'s' serial_number", "'m' model", "0 failure", "vault_id", "1D s9_power_on_hours", "30 s194_temperature_celsius"
    )
    readings.write.parquet(str(tmp_path / "in"))
    for size, last in (("1d", "2026-03-09"), ("3d", "2026-03-07")):
        source = spark.readStream.schema(readings.schema).parquet(str(tmp_path / "in"))
        stream = start_result_stream(source, "vault_temperature", size, str(tmp_path / size), str(tmp_path / f"ckpt-{size}"))
        await_all([stream])
        closed = vault_temperature(readings, size).where(f"window_start < '{last}'")
        assert sorted(read_results(spark, stream).collect()) == sorted(closed.collect())
        assert closed.count() >= 2
