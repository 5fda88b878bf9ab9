"""Thirteen hand-made readings with hand-computed answers for the three queries.

The readings are made up for the test: they sit on window edges, hold a
missing temperature, single-row groups and a tie between vaults.
"""

from __future__ import annotations

import datetime as dt

import pytest

from drivewatch.plans.failures import flatten_failed_disks, top_failing_vaults
from drivewatch.plans.power_on_hours import power_on_hours_quartiles
from drivewatch.plans.temperature import vault_temperature
from drivewatch.schemas import READING_SCHEMA

GOLDEN = """\
2024-01-01T00:10:00.000000,A1,MA,0,1000,100,20
2024-01-01T08:00:00.000000,A2,MB,1,1000,200,30
2024-01-01T09:00:00.000000,A3,MA,1,1000,300,
2024-01-01T23:59:59.999999,B1,MA,1,1020,400,40
2024-01-02T00:00:00.000000,A1,MA,0,1000,124,40
2024-01-02T01:00:00.000000,C1,MB,1,1021,500,50
2024-01-03T00:00:00.000000,D1,MA,0,1090,10,25
2024-01-03T00:10:00.000000,D2,MA,0,1090,20,25
2024-01-03T00:29:59.999999,D3,MB,0,1090,30,25
2024-01-03T00:30:00.000000,D4,MB,0,1090,40,25
2024-01-03T00:45:00.000000,E1,MA,0,1120,50,25
2024-01-03T00:50:00.000000,F1,MA,0,1121,60,25
2024-01-03T01:00:00.000000,G1,MA,0,999,70,99
"""


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for line in GOLDEN.splitlines():
        d, s, m, f, v, h, t = line.split(",")
        rows.append((_ts(d), s, m, int(f), int(v), float(h), int(t) if t else None))
    return spark.createDataFrame(rows, READING_SCHEMA)


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_q1_daily(golden):
    got = _rows(vault_temperature(golden, "1d"), "window_start", "vault_id")
    assert [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in got] == [
        (_ts("2024-01-01T00:00:00"), 1000, _ts("2024-01-01T00:10:00"), 3, 2, 25.0),
        (_ts("2024-01-01T00:00:00"), 1020, _ts("2024-01-01T23:59:59.999999"), 1, 1, 40.0),
        (_ts("2024-01-02T00:00:00"), 1000, _ts("2024-01-02T00:00:00"), 1, 1, 40.0),
    ]
    assert got[0][6] == pytest.approx(7.0711, abs=1e-4)
    assert got[1][6] is None and got[2][6] is None


def test_q1_three_day_and_global(golden):
    got = _rows(vault_temperature(golden, "3d"), "vault_id")
    assert [(r[0], r[1], r[3], r[4], r[5]) for r in got] == [
        (_ts("2023-12-31T00:00:00"), 1000, 4, 3, 30.0),
        (_ts("2023-12-31T00:00:00"), 1020, 1, 1, 40.0),
    ]
    assert got[0][6] == pytest.approx(10.0)
    glob = _rows(vault_temperature(golden, None), "vault_id")
    assert [r[1:] for r in got] == [tuple(r) for r in glob]


def test_q2_daily_and_tie(golden):
    flat = _rows(flatten_failed_disks(top_failing_vaults(golden, "1d")), "window_start", "rank")
    assert flat == [
        (_ts("2024-01-01T00:00:00"), 1, 1000, 2, "MA:A3;MB:A2"),
        (_ts("2024-01-01T00:00:00"), 2, 1020, 1, "MA:B1"),
        (_ts("2024-01-02T00:00:00"), 1, 1021, 1, "MB:C1"),
    ]
    cut = _rows(top_failing_vaults(golden, "3d", k=2), "rank")
    assert [(r[1], r[2], r[3]) for r in cut] == [(1, 1000, 2), (2, 1020, 1)]
    glob = _rows(top_failing_vaults(golden, None), "rank")
    assert [(r[0], r[1], r[2]) for r in glob] == [(1, 1000, 2), (2, 1020, 1), (3, 1021, 1)]


def test_q3_per_vault(golden):
    half_hour = _rows(power_on_hours_quartiles(golden, "30m"), "window_start", "vault_id")
    assert half_hour == [
        (_ts("2024-01-03T00:00:00"), 1090, 3, 10.0, 10.0, 20.0, 30.0, 30.0),
        (_ts("2024-01-03T00:30:00"), 1090, 1, 40.0, 40.0, 40.0, 40.0, 40.0),
        (_ts("2024-01-03T00:30:00"), 1120, 1, 50.0, 50.0, 50.0, 50.0, 50.0),
    ]
    hour = _rows(power_on_hours_quartiles(golden, "1h"), "window_start", "vault_id")
    assert hour == [
        (_ts("2024-01-03T00:00:00"), 1090, 4, 10.0, 10.0, 20.0, 30.0, 40.0),
        (_ts("2024-01-03T00:00:00"), 1120, 1, 50.0, 50.0, 50.0, 50.0, 50.0),
    ]
    day = _rows(power_on_hours_quartiles(golden, "1d"), "window_start", "vault_id")
    assert [r[1:] for r in day] == [r[1:] for r in hour]


def test_q3_pooled(golden):
    pooled = _rows(power_on_hours_quartiles(golden, "1h", by_vault=False), "window_start")
    assert pooled == [(_ts("2024-01-03T00:00:00"), 5, 10.0, 20.0, 30.0, 40.0, 50.0)]


def test_failure_streaks_brute_force(spark):
    from drivewatch.plans.failures import failure_streaks

    # Failure days made up for the test: two runs for vault 1, one isolated day for vault 2.
    days = {1: [1, 2, 3, 5, 6], 2: [4]}
    rows = []
    for vault, ds in days.items():
        for d in ds:
            rows.append((dt.datetime(2024, 1, d, 10), f"S{vault}{d}", "M", 1, vault, 1.0, None))
            rows.append((dt.datetime(2024, 1, d, 11), f"T{vault}{d}", "M", 0, vault, 1.0, None))
    rows.append((dt.datetime(2024, 1, 2, 12), "S12b", "M", 1, 1, 1.0, None))
    got = sorted(tuple(r) for r in failure_streaks(spark.createDataFrame(rows, READING_SCHEMA)).collect())
    day = [None] + [dt.date(2024, 1, n) for n in range(1, 7)]
    assert got == [(1, day[1], day[3], 3, 4), (1, day[5], day[6], 2, 2), (2, day[4], day[4], 1, 1)]
