"""Quartile estimates stay within the rank bound on large, skewed groups.

The groups are made up for the test: one hot vault with far more rows than
the exact range of the summary, many repeated values and a long tail.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from drivewatch.plans.power_on_hours import hours_sketches, merge_hours_sketches, power_on_hours_quartiles
from drivewatch.schemas import READING_SCHEMA


def _group(n: int, seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 3, 0, 0)
    values = []
    for i in range(n):
        v = float(rnd.choice([0, 0, 1, 5, 5, 5])) if i % 4 == 0 else float(int(rnd.expovariate(1 / 20000)))
        values.append(v)
    rows = [(base + dt.timedelta(seconds=i % 1700), f"S{i % 997}", "M", 0, 1100, v, 30) for i, v in enumerate(values)]
    return rows, sorted(values)


def _within(values, q, estimate, slack):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(r - target) for r in ranks) <= slack


def test_large_group_rank_bound(spark):
    rows, values = _group(60_000, seed=11)
    df = spark.createDataFrame(rows, READING_SCHEMA).repartition(8)
    got = power_on_hours_quartiles(df, "1h").collect()
    assert len(got) == 1
    r = got[0]
    n = len(values)
    assert r["n_events"] == n and r["min_hours"] == values[0] and r["max_hours"] == values[-1]
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert _within(values, q, r[name], n / 1000), (name, r[name])
    assert r["min_hours"] <= r["p25"] <= r["p50"] <= r["p75"] <= r["max_hours"]


def test_small_group_is_exact(spark):
    rows, values = _group(999, seed=5)
    got = power_on_hours_quartiles(spark.createDataFrame(rows, READING_SCHEMA).repartition(3), "1d").first()
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert got[name] == values[math.ceil(q * len(values)) - 1]


def test_merged_sketches_close_to_exact(spark):
    rows, values = _group(20_000, seed=2)
    df = spark.createDataFrame(rows, READING_SCHEMA).repartition(4)
    merged = merge_hours_sketches(hours_sketches(df, "30m"), "1d").first()
    n = len(values)
    assert merged["n_events"] == n and merged["min_hours"] == values[0]
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert _within(values, q, merged[name], 0.01 * n), (name, merged[name])


def test_merged_daily_sketches_match_direct_daily_quartiles(spark, sf001):
    from drivewatch.plans.power_on_hours import (
        merged_power_on_hours_quartiles_1d,
        power_on_hours_quartiles_1d,
    )
    from drivewatch.sources.files import read_table

    direct = {(r["window_start"], r["vault_id"]): r for r in power_on_hours_quartiles_1d(spark, sf001).collect()}
    merged = {(r["window_start"], r["vault_id"]): r for r in merged_power_on_hours_quartiles_1d(spark, sf001).collect()}
    assert direct.keys() == merged.keys()
    typed = read_table(spark, sf001, "smart_typed").where("vault_id BETWEEN 1090 AND 1120")
    values = {}
    for r in typed.select("date", "vault_id", "s9_power_on_hours").collect():
        day = r["date"].replace(hour=0, minute=0, second=0, microsecond=0)
        values.setdefault((day, r["vault_id"]), []).append(r["s9_power_on_hours"])
    for key, m in merged.items():
        d = direct[key]
        assert (m["n_events"], m["min_hours"], m["max_hours"]) == (d["n_events"], d["min_hours"], d["max_hours"])
        group = sorted(values[key])
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _within(group, q, m[name], 1), (key, name)
