"""Parsing raw text: which texts each parser accepts. All texts are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from drivewatch.functions import (
    blank_to_null,
    event_day,
    event_day_text,
    has_fraction,
    integer_part,
    parse_event_time,
    parse_failure_flag,
    parse_finite_double,
    parse_int32,
)
from drivewatch.operators.cleaning import REASONS, rejected_readings
from drivewatch.schemas import RAW_COLUMNS


def _eval(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_event_time_layout(spark):
    values = [
        "2026-03-01T00:02:15.998795",
        "2026-03-01T00:02:15.9",
        "2026-03-01T00:02:15.123",
        "2026-02-30T00:00:00.1",
        "2026-03-05T25:61:00.000000",
        "2026-03-01T00:02:15",
        "2026-03-01T00:02:15.1234567",
        "2026-03-05",
        "2026/03/05 10:11:12",
        " 2026-03-01T00:02:15.1",
        "not-a-time",
        "date",
        None,
    ]
    got = _eval(spark, parse_event_time, values)
    assert got[0] == dt.datetime(2026, 3, 1, 0, 2, 15, 998795)
    assert got[1] == dt.datetime(2026, 3, 1, 0, 2, 15, 900000)
    assert got[2] == dt.datetime(2026, 3, 1, 0, 2, 15, 123000)
    assert got[3:] == [None] * (len(values) - 3)


def test_event_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-03-01T00:00:00.5",)], "v string")
        micros = df.select(F.unix_micros(parse_event_time("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6) + 500000


def test_integers(spark):
    values = [" 1007 ", "+12", "-3", "1042.0", "2147483648", "00000000001015", "10O7", "v?", "N/A", "1 015", "+-3", "", None]
    assert _eval(spark, parse_int32, values) == [1007, 12, -3, None, None, 1015, None, None, None, None, None, None, None]


def test_finite_numbers(spark):
    values = ["28805.0", "4.29E9", "-1.0", ".5", "5.", "1e3", "NaN", "Infinity", "1e999", "n/a", "31.0", " 7 ", None]
    assert _eval(spark, parse_finite_double, values) == [
        28805.0, 4.29e9, -1.0, 0.5, 5.0, 1000.0, None, None, None, None, 31.0, 7.0, None,
    ]


def test_failure_flag_and_integer_part(spark):
    assert _eval(spark, parse_failure_flag, ["0", "1", "2", " 1", "1.0", "true", None]) == [0, 1, None, None, None, None, None]
    assert _eval(spark, integer_part, [31.7, -1.5, 0.0, float("nan"), 1e20], "double") == [31, -1, 0, None, None]


def test_blank_and_flags(spark):
    assert _eval(spark, blank_to_null, ["", " ", "NA", None]) == [None, " ", "NA", None]
    assert _eval(spark, has_fraction, [4512.5, 4512.0, 4.29e9, -1.5], "double") == [True, False, False, True]


def test_event_day(spark):
    ts = [dt.datetime(2026, 3, 1, 23, 59, 59), dt.datetime(1969, 12, 31, 23, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "v timestamp")
    rows = df.select(event_day("v"), event_day_text("v")).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 3, 1), "2026-03-01"), (dt.date(1969, 12, 31), "1969-12-31")]


def _raw_row(**fields):
    base = {c: None for c in RAW_COLUMNS}
    base.update(
        date="2026-03-01T00:00:00.000001", serial_number="S1", model="M", failure="0",
        vault_id="1000", s9_power_on_hours="10.0", s194_temperature_celsius="30.0",
    )
    base.update(fields)
    return tuple(base[c] for c in RAW_COLUMNS)


def test_first_failing_check_names_the_reason(spark):
    rows = [
        _raw_row(model=""),
        _raw_row(date="date", serial_number="serial_number", model="model", failure="failure",
                 vault_id="vault_id", s9_power_on_hours="s9_power_on_hours"),
        _raw_row(date="2026-02-30T00:00:00.1", failure="x"),
        _raw_row(failure="2", vault_id="v?"),
        _raw_row(vault_id="1042.0", s9_power_on_hours="NaN"),
        _raw_row(s9_power_on_hours="NaN"),
        _raw_row(s194_temperature_celsius="n/a"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    reasons = [r["reason"] for r in rejected_readings(df).collect()]
    assert reasons == ["missing_field", "header_row", "bad_date", "bad_failure", "bad_vault_id", "bad_hours"]
    assert set(reasons) == set(REASONS)
