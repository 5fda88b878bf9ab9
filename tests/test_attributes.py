"""Attributes of failed and healthy drives, and the learned risk of failing.

Drives, attributes and failures are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from drivewatch.plans.attributes import attribute_readings, failure_contrast
from drivewatch.plans.risk import CUTOFF, failure_risk
from drivewatch.schemas import RAW_COLUMNS, RAW_SCHEMA

SECTORS = "s5_reallocated_sector_count"


def _raw(spark, readings: list[dict]):
    rows = []
    for reading in readings:
        fields = {"model": "MA", "failure": "0", "vault_id": "1000", "s9_power_on_hours": "10.0", **reading}
        rows.append(tuple(fields.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _reading(serial: str, date: dt.datetime, **fields) -> dict:
    return {"serial_number": serial, "date": date.strftime("%Y-%m-%dT%H:%M:%S.%f"), **fields}


def test_contrast_weighs_each_drive_once(spark):
    day = dt.datetime(2026, 3, 1)
    raw = _raw(
        spark,
        [
            _reading("A", day, model="MA ", **{SECTORS: " 4.0 "}),
            _reading("A", day, model="MA", failure="1", **{SECTORS: "9e0"}),
            _reading("B", day, **{SECTORS: "NaN"}),
            _reading("C", day, **{SECTORS: "1.0"}),
            _reading("C", day, **{SECTORS: "1.0"}),
            _reading("D", day, **{SECTORS: "3.0"}),
            _reading("a", day, vault_id="v?", **{SECTORS: "500.0"}),
        ],
    )
    got = {(r["model"], r["attribute"]): tuple(r)[2:] for r in failure_contrast(attribute_readings(raw)).collect()}
    assert got == {("MA", SECTORS): (1, 2, 9.0, 2.0), ("MA", "s9_power_on_hours"): (1, 3, 10.0, 10.0)}


def _fleet(n_drives: int, seed: int) -> list[dict]:
    """Daily readings; a drive's sector count rises above 1000 in the week before its failure."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1)
    readings = []
    for n in range(n_drives):
        fails = start + dt.timedelta(days=rng.uniform(1, 31)) if n % 3 == 0 else None
        at = start + dt.timedelta(days=rng.random())
        while at < dt.datetime(2026, 4, 1) and (fails is None or at < fails):
            rising = fails is not None and at >= fails - dt.timedelta(days=7)
            readings.append(_reading(f"S{n}", at, **{SECTORS: "1500.0" if rising else "0.0", "s1_read_error_rate": str(rng.random())}))
            at += dt.timedelta(days=1)
        if fails:
            readings.append(_reading(f"S{n}", fails, failure="1", **{SECTORS: "1500.0"}))
    return readings


def test_risk_ranks_failing_drives_first(spark, tmp_path):
    fleet = _fleet(600, seed=3)
    cutoff = CUTOFF.replace(tzinfo=None)
    scored = {r["serial_number"]: r for r in failure_risk(_raw(spark, fleet), str(tmp_path / "a")).collect()}

    failures = {r["serial_number"]: dt.datetime.fromisoformat(r["date"]) for r in fleet if r.get("failure") == "1"}
    seen = {r["serial_number"] for r in fleet if dt.datetime.fromisoformat(r["date"]) < cutoff}
    assert set(scored) == {s for s in seen if failures.get(s, cutoff) >= cutoff}
    soon = {s for s, at in failures.items() if cutoff <= at < cutoff + dt.timedelta(days=7)}
    assert {s for s, r in scored.items() if r["failed_later"] == 1} == soon & set(scored)

    high = [r["risk"] for r in scored.values() if r["failed_later"] == 1]
    low = [r["risk"] for r in scored.values() if r["failed_later"] == 0]
    assert sum(a > b for a in high for b in low) >= 0.9 * len(high) * len(low)

    past = [r for r in fleet if dt.datetime.fromisoformat(r["date"]) < cutoff]
    again = failure_risk(_raw(spark, past), str(tmp_path / "b")).collect()
    assert {r["serial_number"]: round(r["risk"], 6) for r in again} == {s: round(r["risk"], 6) for s, r in scored.items()}


def test_risk_without_any_failure_or_reading(spark, tmp_path):
    quiet = _raw(spark, [_reading("A", dt.datetime(2026, 3, 2)), _reading("B", dt.datetime(1970, 1, 1))])
    rows = failure_risk(quiet, str(tmp_path / "quiet")).collect()
    assert sorted((r["serial_number"], r["failed_later"]) for r in rows) == [("A", 0), ("B", 0)]
    assert all(0 <= r["risk"] <= 1 for r in rows)
    assert failure_risk(_raw(spark, []), str(tmp_path / "none")).collect() == []


def test_later_failures_of_silent_drives_change_no_risk(spark, tmp_path):
    """Drives that say nothing in the week before the cutoff and fail after it."""
    silent_from = CUTOFF.replace(tzinfo=None) - dt.timedelta(days=8)
    past = [_reading(f"Q{n}", silent_from - dt.timedelta(days=d), **{SECTORS: "7.0"}) for n in range(40) for d in range(3)]
    later = [_reading(f"Q{n}", CUTOFF.replace(tzinfo=None) + dt.timedelta(days=1), failure="1") for n in range(30)]
    risks = []
    for name, readings in (("past", past), ("all", past + later)):
        rows = failure_risk(_raw(spark, readings), str(tmp_path / name)).collect()
        risks.append({r["serial_number"]: round(r["risk"], 9) for r in rows})
    assert risks[0] == risks[1]
    assert sum(r["failed_later"] for r in rows) == 30
