"""Statistics of day ranges from stored blocks, against all readings of the range."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from drivewatch.plans.ranges import BLOCK_DAYS, EPOCH, covering_blocks, range_statistics, store_day_blocks
from drivewatch.schemas import READING_SCHEMA


def day(n: int) -> dt.date:
    return EPOCH + dt.timedelta(days=n)


def test_blocks_cover_a_range_once_and_are_few():
    rng = random.Random(6)
    for _ in range(300):
        first = rng.randrange(-2000, 22000)
        last = first + rng.randrange(-1, 1500)
        days = [d for level, block in covering_blocks(day(first), day(last)) for d in range(block * BLOCK_DAYS**level, (block + 1) * BLOCK_DAYS**level)]
        assert days == list(range(first, last + 1))
    assert max(len(covering_blocks(day(n), day(n + 364))) for n in range(20000, 20400)) <= 26


def test_ranges_equal_direct_statistics(spark, tmp_path):
    # Made-up readings of three vaults, some from before 1970 and one vault without temperatures.
    rng = random.Random(7)
    rows = []
    for _ in range(4000):
        at = dt.datetime(1970, 1, 1) + dt.timedelta(days=rng.randrange(-40, 500), seconds=rng.randrange(86400))
        vault = rng.randrange(3)
        rows.append((at, "S", "M", 0, vault, float(rng.randrange(50)), rng.choice([None, 20, 21, 90]) if vault else None))
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    store_day_blocks(readings, str(tmp_path / "blocks"))
    ranges = [(day(-100), day(900)), (day(-33), day(70)), (day(64), day(127)), (day(5), day(5)), (day(5), day(5)), (day(800), day(900)), (day(9), day(2))]
    found = {(r.first_day, r.last_day, r.vault_id): tuple(r)[3:] for r in range_statistics(spark, str(tmp_path / "blocks"), ranges).collect()}
    expected = {}
    for first, last in ranges:
        inside = readings.where(F.to_date("date").between(F.lit(first), F.lit(last)))
        temps, hours = F.col("s194_temperature_celsius"), F.col("s9_power_on_hours")
        for r in inside.groupBy("vault_id").agg(F.count("*"), F.count(temps), F.avg(temps), F.stddev_samp(temps), F.min(hours), F.percentile_approx(hours, 0.5), F.max(hours)).collect():
            expected[(first, last, r[0])] = tuple(r)[1:]
    assert found.keys() == expected.keys()
    for key, (n, temps, mean, deviation, least, _, median, _, most) in found.items():
        direct = expected[key]
        assert (n, temps, least, most) == (direct[0], direct[1], direct[4], direct[6])
        assert (mean, deviation) == (pytest.approx(direct[2]), pytest.approx(direct[3]))
        assert abs(median - direct[5]) <= 1
    assert range_statistics(spark, str(tmp_path / "blocks"), []).count() == 0
