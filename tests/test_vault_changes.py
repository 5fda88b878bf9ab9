"""Failure bursts and temperature shifts against plain searches; all readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from drivewatch.plans.vault_changes import best_cuts, chance_of_burst, failure_bursts, temperature_shifts
from drivewatch.schemas import READING_SCHEMA

DAY = dt.datetime(2026, 3, 1, 5)


def reading(day, vault, serial="A", failure=0, temperature=None):
    return (DAY + dt.timedelta(days=day), serial, "MA", failure, vault, 1.0, temperature)


def test_bursts_equal_a_plain_search(spark):
    rng = random.Random(1)
    rows = []
    for vault, day, drive in itertools.product(range(4), range(20), range(15)):
        if rng.random() < 0.8:
            chance = 0.3 if vault == 1 and 6 <= day < 10 else 0.03 * (vault < 3)
            rows += [reading(day, vault, f"S{drive}", int(rng.random() < chance))] * rng.choice([1, 1, 2])
    drive_days = {}
    for at, serial, _, failure, vault, *_ in rows:
        key = (vault, serial, at.date())
        drive_days[key] = max(drive_days.get(key, 0), failure)
    rate = sum(drive_days.values()) / len(drive_days)
    found = {r.vault_id: r for r in failure_bursts(spark.createDataFrame(rows, READING_SCHEMA)).collect()}
    assert set(found) == {0, 1, 2}
    for vault, row in found.items():
        own = [(day, failed) for (v, _, day), failed in drive_days.items() if v == vault]
        ends, stretches = sorted({day for day, failed in own if failed}), []
        for first, last in itertools.combinations_with_replacement(ends, 2):
            inside = [failed for day, failed in own if first <= day <= last]
            c, e = sum(inside), rate * len(inside)
            stretches.append((-round(c * math.log(c / e) - c + e if c > e else 0, 9), first, last, c))
        score, first, last, c = min(stretches)
        assert (row.first_day, row.last_day, row.failures) == (first, last, c) and row.score == pytest.approx(-score)
    assert found[1].p_value < 0.01 < found[0].p_value


def test_chance_of_a_burst_on_one_day():
    # Two or more failures where 0.5 are expected.
    score = 2 * math.log(4) - 2 + 0.5
    assert chance_of_burst(np.array([0.5]), score, 1) == pytest.approx(1 - math.exp(-0.5) * 1.5, abs=0.02)
    assert chance_of_burst(np.array([0.5]), 0.0, 1) == 1


def test_cuts_are_the_cheapest(spark):
    rng = np.random.default_rng(2)
    for _ in range(30):
        n = rng.integers(1, 5, 8)
        total = n * rng.integers(-3, 4, 8).astype(float)

        def cost(cuts):
            parts = [slice(a, b) for a, b in zip((0, *cuts), (*cuts, 8))]
            return 4.0 * len(cuts) + sum((n[p] * (total[p] / n[p] - total[p].sum() / n[p].sum()) ** 2).sum() for p in parts)

        every = [c for k in range(8) for c in itertools.combinations(range(1, 8), k)]
        least = min(map(cost, every))
        cuts = best_cuts(n, total, 4.0)
        assert cost(tuple(cuts)) == pytest.approx(least)
        assert len(cuts) == min(len(c) for c in every if cost(c) < least + 1e-7)


def test_lasting_shifts_are_found_and_slightly_warmer_days_are_not(spark):
    levels = {1: lambda day: 30 + 6 * (day >= 12), 2: lambda day: 30 + (day == 12), 3: lambda day: 30}
    rows = [reading(day, v, temperature=level(day) + (v < 3) * (n % 3 - 1)) for v, level in levels.items() for day in range(25) for n in range(9)]
    rows += [reading(3, 1, temperature=t) for t in (0, 255, None)] + [reading(0, 4, temperature=20)]
    found = temperature_shifts(spark.createDataFrame(rows, READING_SCHEMA)).collect()
    assert [(r.vault_id, r.shift_day) for r in found] == [(1, dt.date(2026, 3, 13))]
    assert (found[0].mean_before, found[0].mean_after) == (pytest.approx(30, abs=0.3), 36)
    assert temperature_shifts(spark.createDataFrame([], READING_SCHEMA)).count() == 0
    assert failure_bursts(spark.createDataFrame([], READING_SCHEMA)).count() == 0
