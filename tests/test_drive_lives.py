"""Survival of drives, warnings before failures and reporting periods, with answers worked out by hand.

All drives and readings are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from drivewatch.operators.running import running_totals
from drivewatch.plans.survival import drive_lives, expected_failures, survival_curve
from drivewatch.plans.warnings import ERROR_COUNTERS, readings_before_failure, rising_counters
from drivewatch.schemas import RAW_COLUMNS, RAW_SCHEMA, READING_SCHEMA
from drivewatch.streaming.histories import read_failure_histories, start_failure_histories
from drivewatch.streaming.periods import read_alerts, read_reporting_periods, start_reporting_periods

DAY = dt.datetime(2026, 3, 1)


def hours(n: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=n)


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_running_totals_equal_plain_ones(spark, stretch):
    rng = random.Random(stretch)
    rows = [(rng.choice("abb"), rng.randrange(60), rng.choice([None, 1.0, 2.0])) for _ in range(300)]
    table = spark.createDataFrame(rows, "k string, at int, v double")
    totals = {"total": (F.sum, "v"), "highest": (F.max, "v"), "times": (F.product, "v")}
    found = running_totals(table, ["k"], "at", F.floor(F.col("at") / stretch), totals).collect()
    for r in found:
        before = [v for k, at, v in rows if k == r.k and at <= r.at and v is not None]
        if before:
            assert (r.total, r.highest, r.times) == (sum(before), max(before), math.prod(before))
    assert len(found) == len(rows)


def lives(spark, drives):
    rows = []
    for n, (came, went, failed) in enumerate(drives):
        rows.append((DAY, f"S{n}", "MA ", 0, 1000, float(came), None))
        rows += [(DAY, f"S{n}", " MA", failed, 1000, float(went), None)] * 2
    rows.append((DAY, "X", "MA", 0, 1000, float("nan"), None))
    return drive_lives(spark.createDataFrame(rows, READING_SCHEMA))


def test_survival_counts_drives_only_while_they_were_observed(spark):
    found = lives(spark, [(0, 100, 1), (0, 100, 0), (50, 2500, 1), (100, 3000, 0), (2600, 4000, 1)])
    curve = [tuple(r)[1:] for r in survival_curve(found).orderBy("hours").collect()]
    assert curve == [
        (100.0, 1, 4, 0.75, 0.25),
        (2500.0, 1, 2, 0.375, 0.75),
        (4000.0, 1, 1, 0.0, 1.75),
    ]
    rows = expected_failures(found, survival_curve(found), horizon_hours=2400.0).collect()
    # One running drive of 100 hours, whose hazard rises by 0.5, and one of 3,000, by 1.
    assert [(r.model, r.running_drives) for r in rows] == [("MA", 2)]
    assert rows[0].expected_failures == pytest.approx(2 - math.exp(-0.5) - math.exp(-1))


def raw(spark, readings):
    fields = {"model": "MA", "failure": "0", "vault_id": "1000", "s9_power_on_hours": "10.0"}
    rows = [tuple({**fields, **r, "date": r["date"].strftime("%Y-%m-%dT%H:%M:%S.%f")}.get(c) for c in RAW_COLUMNS) for r in readings]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_last_reading_a_day_before_each_failure(spark):
    rng = random.Random(2)
    sectors, drives = ERROR_COUNTERS[0], ["busy"] * 30 + ["A", "B", "C"]
    readings = [
        {"serial_number": rng.choice(drives), "date": hours(rng.randrange(300)), "failure": str(int(rng.random() < 0.05)), sectors: str(rng.randrange(99))}
        for _ in range(800)
    ]
    readings += [{"serial_number": "new", "date": hours(5), "failure": "1"}, {"serial_number": "fine", "date": hours(5)}]
    expected = set()
    for serial, at in {(r["serial_number"], r["date"]) for r in readings if r.get("failure") == "1"}:
        earlier = [(r["date"], float(r[sectors])) for r in readings if r["serial_number"] == serial and r["date"] <= at - dt.timedelta(hours=24)]
        expected.add((serial, at, *(max(earlier) if earlier else (None, None))))
    found = readings_before_failure(raw(spark, readings)).select("serial_number", "failed_at", "read_at", sectors).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_counters_that_rise_fall_and_rise_again(spark):
    sectors = ERROR_COUNTERS[0]
    days = [3.0, 5.0, None, 5.0, 1.0, 4.0]
    rows = [("A", hours(24 * n + h), int(n == 0), v) for n, v in enumerate(days) for h in (0, 5)] + [("B", DAY, 0, 9.0)]
    readings = spark.createDataFrame(rows, f"serial_number string, date timestamp, failure int, {sectors} double")
    assert [tuple(r) for r in rising_counters(readings, [sectors]).collect()] == [
        ("A", sectors, 5.0, 2, dt.date(2026, 3, 6), 4.0, 1)
    ]


STREAMED = "partition int, offset long, ingest_time timestamp, date timestamp, serial_number string, model string, failure int, vault_id int, s9_power_on_hours double, s194_temperature_celsius int"


def test_late_readings_correct_and_withdraw_alerts(spark, tmp_path):
    folder, landing = str(tmp_path / "tables"), tmp_path / "landing"
    landing.mkdir()

    def deliver(step, readings, restart=False):
        rows = [(0, step * 100 + i, hours(step), hours(h), serial, "MA", failed, 1000 + step, float(h), None) for i, (serial, h, failed) in enumerate(readings)]
        spark.createDataFrame(rows, STREAMED).coalesce(1).write.parquet(str(landing / f"step={step}"))
        source = spark.readStream.schema(STREAMED).option("recursiveFileLookup", True).parquet(str(landing))
        start_reporting_periods(source, folder, str(tmp_path / "checkpoint")).awaitTermination()
        return sorted(((r.serial_number, r.silent_since, r.resumed_at, r.vault_id, r.failed) for r in read_alerts(spark, folder).collect()), key=str)

    assert deliver(0, [("A", 0, 1), ("A", 3, 0), ("B", 10, 0)]) == []
    assert deliver(1, [("B", 27, 0)]) == [("A", hours(3), None, 1000, 1)]
    assert deliver(2, [("A", 60, 0), ("B", 50, 0)]) == [("A", hours(3), hours(60), 1000, 1)]
    # One late reading splits the silence, the next one ends its first half.
    assert deliver(3, [("A", 36, 0), ("B", 70, 0)]) == [("A", hours(3), hours(36), 1000, 1), ("A", hours(36), hours(60), 1003, 1)]
    assert deliver(4, [("A", 20, 0), ("A", 20, 0)]) == [("A", hours(36), hours(60), 1003, 1)]
    periods = sorted(map(tuple, read_reporting_periods(spark, folder).collect()))
    assert periods == [("A", hours(0), hours(36), 5, 36.0), ("A", hours(60), hours(60), 1, 0.0), ("B", hours(10), hours(70), 4, 60.0)]


@pytest.mark.parametrize("batches", [1, 6])
def test_histories_of_failed_drives_do_not_depend_on_batches_and_repeats(spark, tmp_path, batches):
    rng = random.Random(7)
    readings = [(rng.choice("AAAB"), rng.randrange(0, 200, 4), int(rng.random() < 0.1), rng.choice([None, 20, 30])) for _ in range(150)]
    # Each is delivered up to three times, some of them too late to count.
    sent = [(r[1] + rng.choice([0, 5, 47, 48, 49, 120]), r) for r in readings for _ in range(rng.choice([1, 1, 3]))]
    sent.append((199, ("B", 1000, 1, None)))
    sent.sort(key=lambda s: s[0])
    folder, landing = str(tmp_path / "tables"), tmp_path / "landing"
    landing.mkdir()
    size = -(-len(sent) // batches)
    for step in range(batches):
        rows = [(0, i, hours(at), hours(h), d, "MA", failed, 1000, 1.0, t) for i, (at, (d, h, failed, t)) in enumerate(sent[step * size : (step + 1) * size])]
        spark.createDataFrame(rows, STREAMED).coalesce(1).write.parquet(str(landing / f"step={step}"))
        source = spark.readStream.schema(STREAMED).option("recursiveFileLookup", True).parquet(str(landing))
        start_failure_histories(source, folder, str(tmp_path / "checkpoint")).awaitTermination()
    counted = {r for at, r in sent if at <= r[1] + 48}
    failures = {(d, h) for d, h, failed, _ in counted if failed}
    expected = sorted(((d, hours(f), hours(h), 1000, 1.0, t) for d, h, _, t in counted for e, f in failures if d == e and f - 48 <= h < f), key=str)
    assert expected and sorted(map(tuple, read_failure_histories(spark, folder).collect()), key=str) == expected
