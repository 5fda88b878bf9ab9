"""Streaming jobs over a topic table stored as a folder of files, as Spark writes it.

The messages are made up for the test: drive A fails on the third day, drive C's
reading of the first day arrives on the fourth, and one message comes twice.
"""

from __future__ import annotations

import datetime as dt

import pytest

from drivewatch.plans import corrections
from drivewatch.schemas import TOPIC_MESSAGE_SCHEMA
from drivewatch.streaming import distinct, drives, histories, jobs

# Each job with the number of rows it returns for these messages.
JOBS = [
    (distinct.deduplicated_topic_readings, 9),
    (histories.failing_drive_histories, 2),
    (corrections.late_temperature_corrections, 1),
    (drives.latest_drive_status, 3),
    (jobs.stream_failing_vaults, 3),
    (jobs.stream_results_to_topics, 21),
    (jobs.stream_power_on_hours_quartiles, 12),
    (jobs.stream_vault_temperature, 6),
    (jobs.topic_reading_stream, 10),
]


def _message(offset: int, day: int, serial: str, vault: int, failure: int = 0, arrived: int | None = None) -> tuple:
    value = f"2026-03-{day:02d}T12:00:00.000, {serial}, MA, {failure}, {vault}, {100.0 * day}, 30"
    entered = dt.datetime(2026, 3, arrived or day, 12, 1, tzinfo=dt.timezone.utc)
    return None, bytearray(value, "utf-8"), "disk-readings", 0, offset, entered, 0


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    readings = [(d, "A", 1000, int(d == 3)) for d in (1, 2, 3)] + [(d, "B", 1100) for d in (1, 2, 3, 4, 5, 5)]
    messages = [_message(n, *r) for n, r in enumerate(readings)] + [_message(9, 1, "C", 1000, arrived=4)]
    rows = spark.createDataFrame(messages, TOPIC_MESSAGE_SCHEMA)
    rows.repartition(3).write.parquet(f"{folder}/topic_messages.parquet")
    return folder


@pytest.mark.parametrize("job, n_rows", JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_every_file_of_the_topic_is_read(spark, tables_dir, job, n_rows):
    assert job(spark, tables_dir).count() == n_rows
