"""The global ordering operator against a brute force, on rows the test builds.

The readings are made up: a hot timestamp shared by a third of the rows,
exact copies, null temperatures and rows far in the past.
"""

from __future__ import annotations

import datetime as dt
import random

from drivewatch.operators.sequence import sequence_rows
from drivewatch.plans.replay import event_gaps
from drivewatch.schemas import READING_COLUMNS, READING_SCHEMA


def _rows(n: int = 3000, seed: int = 7):
    rnd = random.Random(seed)
    hot = dt.datetime(2026, 3, 7, 12, 0, 0)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            date = hot
        elif i % 97 == 0:
            date = dt.datetime(1970, 1, 1, 0, rnd.randrange(60))
        else:
            date = dt.datetime(2026, 3, 1) + dt.timedelta(microseconds=rnd.randrange(10**12))
        row = (date, f"S{rnd.randrange(50)}", rnd.choice(["MA", "MB", "MA "]), rnd.choice([0, 1]),
               1000 + rnd.randrange(5), float(rnd.randrange(100)), rnd.choice([None, 20, 30]))
        rows.append(row)
        if i % 10 == 0:
            rows.append(row)
    return rows


def _key(r):
    return tuple((v is not None, v) for v in r)


def test_sequence_numbers_and_previous(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, READING_SCHEMA).repartition(6)
    got = sequence_rows(df, READING_COLUMNS, "seq", "prev", partitions=5).collect()
    expected = sorted(rows, key=_key)
    by_seq = sorted(got, key=lambda r: r["seq"])
    assert [r["seq"] for r in by_seq] == list(range(len(rows)))
    assert [tuple(r[c] for c in READING_COLUMNS) for r in by_seq] == expected
    assert by_seq[0]["prev"] is None
    assert all(by_seq[i]["prev"] == expected[i - 1][0] for i in range(1, len(expected)))


def test_event_gaps_brute_force(spark):
    rows = _rows(1200, seed=3)
    df = spark.createDataFrame(rows, READING_SCHEMA).repartition(4)
    got = sorted(event_gaps(df).collect(), key=lambda r: _key(tuple(r)[:7]))
    expected = sorted(rows, key=_key)
    assert got[0]["gap_seconds"] is None
    for i in range(1, len(expected)):
        want = (expected[i][0] - expected[i - 1][0]).total_seconds()
        assert abs(got[i]["gap_seconds"] - want) < 1e-6
        assert abs(got[i]["gap_days"] - want / 86400) < 1e-9
    zero = sum(1 for r in got[1:] if r["gap_seconds"] == 0)
    assert zero >= len(rows) // 3 - 1


def test_replay_delivers_messages_in_order(spark, tmp_path):
    import os

    from drivewatch.plans.replay import deliver_in_order, replay_sequence
    from drivewatch.schemas import RAW_COLUMNS

    # Raw readings made up for the test: shuffled times, a repeated row, a header and a bad time.
    times = [f"2026-03-0{1 + i % 5}T0{i % 10}:00:00.{i:06d}" for i in range(40)]
    rows = []
    for i, t in enumerate(times):
        row = {c: None for c in RAW_COLUMNS}
        row.update(date=t, serial_number=f"S{i % 7}", model="MA", failure="0", vault_id="1000")
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    rows.append(rows[3])
    rows.append(tuple(c for c in RAW_COLUMNS))
    rows.append(tuple(["not-a-time"] + [None] * (len(RAW_COLUMNS) - 1)))
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW_COLUMNS)).repartition(3)
    sequence = replay_sequence(raw)
    expected = [r["message"] for r in sequence.orderBy("tuple_no").collect()]
    assert len(expected) == 41
    times_in_order = [m.split(", ")[0] for m in expected]
    assert times_in_order == sorted(times_in_order)
    folder = str(tmp_path / "messages")
    deliver_in_order(sequence, folder)
    delivered = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name)) as handle:
            delivered += handle.read().splitlines()
    assert delivered == expected
