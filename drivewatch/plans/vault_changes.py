"""Vaults whose record changes: stretches with too many failures, and lasting shifts of temperature.

Readings are summed up per vault and day in Spark. What is left of a vault is one
short row per day, which one task can search for the best stretch or the best cuts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.functions.scalars import event_day
from drivewatch.operators.aggregates import TEMPERATURE
from drivewatch.sources.files import read_table

# Scores and costs this close are equal.
EQUAL = 1e-9
TRIALS = 10_000
TRIALS_AT_ONCE = 1_000
PENALTY = 3.0

BURSTS = "vault_id int, first_day date, last_day date, failures long, expected double, score double, p_value double"
SHIFTS = "vault_id int, shift_day date, mean_before double, mean_after double"


def burst_score(failures: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How much better the count fits a rate of its own than the expected one; 0 if it isn't above it."""
    above = failures > expected
    ratio = np.where(above, failures, 1) / np.where(above, expected, 1)
    return np.where(above, failures * np.log(ratio) - failures + expected, 0.0)


def _least_failures(expected: np.ndarray, score: float) -> np.ndarray:
    """The fewest failures that score at least ``score``, by halving the range they lie in."""
    low, high = np.floor(expected), np.ceil(np.maximum(expected * np.exp(2), score)) + 1
    while (high - low > 1).any():
        middle = np.floor((low + high) / 2)
        enough = burst_score(middle, expected) >= score
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    return high


def chance_of_burst(expected: np.ndarray, score: float, seed: int, trials: int = TRIALS) -> float:
    """The share of random histories, with these expected failures a day, that hold a stretch scoring ``score`` or more.

    With 10,000 trials the share is off by less than 0.02 in all but one of 10,000 cases.
    """
    if score <= EQUAL:
        return 1.0
    until = np.concatenate(([0.0], np.cumsum(expected)))
    least = [_least_failures(until[n:] - until[:-n], score - EQUAL) for n in range(1, len(until))]
    rng, hits = np.random.default_rng(seed), 0
    for start in range(0, trials, TRIALS_AT_ONCE):
        size = min(TRIALS_AT_ONCE, trials - start)
        counts = np.zeros((size, len(until)), np.int64)
        np.cumsum(rng.poisson(expected, (size, len(expected))), axis=1, out=counts[:, 1:])
        found = np.zeros(size, bool)
        for n, needed in enumerate(least, 1):
            found |= (counts[:, n:] - counts[:, :-n] >= needed).any(axis=1)
        hits += int(found.sum())
    return hits / trials


def _worst_stretch(rate: float):
    def search(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        expected, failed = rate * days["drives"].to_numpy(), days["failed"].to_numpy()
        until, failed_until = np.cumsum(expected), np.cumsum(failed)
        ends = np.flatnonzero(failed)
        best = (-1.0,)
        for first in ends:
            last = ends[ends >= first]
            c, e = failed_until[last] - failed_until[first] + failed[first], until[last] - until[first] + expected[first]
            scores = burst_score(c, e)
            i = int(np.argmax(scores >= scores.max() - EQUAL))
            if scores[i] > best[0] + EQUAL:
                best = (float(scores[i]), first, last[i], int(c[i]), float(e[i]))
        score, first, last, c, e = best
        vault, day = int(days["vault_id"].iloc[0]), days["day"].to_numpy()
        chance = chance_of_burst(expected, score, abs(vault))
        return pd.DataFrame([(vault, day[first], day[last], c, e, score, chance)], columns=[f.split()[0] for f in BURSTS.split(", ")])

    return search


def failure_bursts(readings: DataFrame) -> DataFrame:
    """Per vault with a failure, the stretch of days whose failures exceed the fleet's rate most.

    A drive counts once a day, however often it reported. ``expected`` is what
    the fleet's rate gives for the stretch, and ``p_value`` the chance that a
    vault with as many drives shows such a stretch anywhere by chance alone.
    Readings without a vault, drive or date take no part.
    """
    known = readings.where("vault_id IS NOT NULL AND serial_number IS NOT NULL AND date IS NOT NULL")
    failed = F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failed")
    drive_days = known.groupBy("vault_id", event_day("date").alias("day"), "serial_number").agg(failed)
    days = drive_days.groupBy("vault_id", "day").agg(F.count(F.lit(1)).alias("drives"), F.sum("failed").alias("failed"))
    total = days.agg(F.sum("failed"), F.sum("drives")).first()
    rate = total[0] / total[1] if total[1] else 0.0
    vaults = days.groupBy("vault_id").agg(F.sum("failed").alias("failures")).where("failures > 0").select("vault_id")
    return days.join(vaults, "vault_id", "left_semi").groupBy("vault_id").applyInPandas(_worst_stretch(rate), BURSTS)


def best_cuts(n: np.ndarray, total: np.ndarray, penalty: float) -> list[int]:
    """Where to cut days with ``n`` values of sum ``total``, so that spread within segments plus penalties is least.

    Of equally cheap ways, one with the fewest segments.
    """
    count, sums = np.concatenate(([0], np.cumsum(n))), np.concatenate(([0.0], np.cumsum(total)))
    squares = np.concatenate(([0.0], np.cumsum(total * total / n)))
    cost, segments, start = np.full(len(count), -penalty), np.zeros(len(count), int), np.zeros(len(count), int)
    for end in range(1, len(count)):
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (count[end] - count[:end])
        costs = cost[:end] + np.maximum(within, 0) + penalty
        cheap = np.flatnonzero(costs <= costs.min() + EQUAL * max(1.0, squares[-1]))
        start[end] = cheap[np.argmin(segments[cheap])]
        cost[end], segments[end] = costs[start[end]], segments[start[end]] + 1
    cuts, end = [], len(count) - 1
    while end > 0 and start[end] > 0:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def _shifts(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    n, total = days["n"].to_numpy(), days["total"].to_numpy()
    # Temperatures are measured from a whole degree near their mean, which keeps the squares small.
    middle = round(total.sum() / n.sum())
    near = (total - middle * n).astype(float)
    squares = float((days["squares"].to_numpy() - 2 * middle * total + middle * middle * n).sum())
    variance = max(squares - near.sum() ** 2 / n.sum(), 0.0) / max(n.sum() - 1, 1)
    cuts = best_cuts(n, near, PENALTY * variance * np.log(len(n)))
    bounds = [0, *cuts, len(n)]
    means = [total[a:b].sum() / n[a:b].sum() for a, b in zip(bounds, bounds[1:])]
    day = days["day"].to_numpy()
    rows = [(int(days["vault_id"].iloc[0]), day[c], before, after) for c, before, after in zip(cuts, means, means[1:])]
    return pd.DataFrame(rows, columns=["vault_id", "shift_day", "mean_before", "mean_after"])


def temperature_shifts(readings: DataFrame) -> DataFrame:
    """The days on which a vault's temperature moved to another level and stayed there, with the levels.

    Every reading from 1 to 100 degrees counts. A new level must explain more
    than a penalty that grows with the vault's own variance, so that a slightly
    warmer day is none. Vaults that kept their level give no row.
    """
    known = readings.where(F.col(TEMPERATURE).between(1, 100) & F.col("vault_id").isNotNull() & F.col("date").isNotNull())
    degrees = F.col(TEMPERATURE).cast("long")
    days = known.groupBy("vault_id", event_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(degrees).alias("total"), F.sum(degrees * degrees).alias("squares")
    )
    return days.groupBy("vault_id").applyInPandas(_shifts, SHIFTS)


def vault_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vault's worst stretch of failures in the typed readings table."""
    return failure_bursts(read_table(spark, tables_dir, "smart_typed"))


def vault_temperature_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting temperature changes of all vaults in the typed readings table."""
    return temperature_shifts(read_table(spark, tables_dir, "smart_typed"))
