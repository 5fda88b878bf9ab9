"""Results that are published again, files that are replaced under their readers, and files read in parts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import threading

from drivewatch.plans.backfill import backfill_readings
from drivewatch.schemas import RAW_COLUMNS
from drivewatch.sinks.files import read_csv_result, replace_csv_file
from drivewatch.sinks.topics import keyed_messages


def test_keys_tell_results_apart_and_copies_of_one_batch_together(spark):
    at = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame([("1d", at, 1000, 5), ("1d", at, 1001, 5)], "window_size string, window_start timestamp, vault_id int, n int")
    first, again, later = ({bytes(r.key) for r in keyed_messages(rows, "out", b).collect()} for b in (3, 3, 4))
    assert first == again and len(first | later) == 4
    key = json.loads(sorted(first)[0])
    assert key == {"topic": "out", "window_size": "1d", "window_start": "2026-03-01T00:00:00.000000Z", "vault_id": 1000, "batch_id": 3}
    assert [json.loads(r.value)["n"] for r in keyed_messages(rows, "out").collect()] == [5, 5]
    assert json.loads(bytes(keyed_messages(rows.select("n"), "out").first().key)) == {"topic": "out", "batch_id": None}


def test_a_replaced_csv_is_never_missing_or_mixed(spark, tmp_path):
    folder = str(tmp_path / "status")
    rows = lambda n: spark.range(200).selectExpr("id", f"{n} AS version")
    replace_csv_file(rows(0), folder)
    seen, done = [], threading.Event()

    def watch():
        while not done.is_set():
            names = [n for n in os.listdir(folder) if n.endswith(".csv")]
            versions = set()
            for name in names:
                with open(os.path.join(folder, name)) as file:
                    versions |= {line.split(",")[1] for line in file.read().splitlines()[1:]}
            seen.append((len(names), len(versions)))

    watcher = threading.Thread(target=watch)
    watcher.start()
    for version in (1, 2, 3):
        replace_csv_file(rows(version), folder)
    done.set()
    watcher.join()
    assert set(seen) == {(1, 1)}
    found = read_csv_result(spark, folder, rows(0).schema).collect()
    assert sorted(map(tuple, found)) == [(n, 3) for n in range(200)]
    assert os.listdir(tmp_path) == ["status"]


def test_several_tasks_can_read_one_csv_file(spark, tmp_path):
    fields = {"model": "MA", "failure": "0", "vault_id": "1000", "s9_power_on_hours": "10.0"}
    lines = [",".join(RAW_COLUMNS)]
    for n in range(3000):
        reading = {**fields, "date": f"2026-03-01T00:00:00.{n:06}", "serial_number": f'"S,{n}"'}
        lines.append(",".join(reading.get(c, "") for c in RAW_COLUMNS))
    (tmp_path / "readings.csv").write_text("\n".join(lines) + "\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, "20000")
        loaded = backfill_readings(spark, str(tmp_path / "readings.csv"), str(tmp_path / "table"), multi_line=False)
        assert {r.serial_number for r in loaded.collect()} == {f"S,{n}" for n in range(3000)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
