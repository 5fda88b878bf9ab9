"""Aggregate columns of the three queries.

All are Spark built-ins with mergeable partial state, so groups are combined
map-side before the shuffle and a hot vault never gathers its rows in one
task: count, avg and stddev_samp keep (n, mean, M2) as Welford's method
does, percentile_approx keeps a bounded Greenwald-Khanna summary, and a KLL
sketch can be stored and merged later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEMPERATURE = "s194_temperature_celsius"
HOURS = "s9_power_on_hours"

# Relative rank error of quartile estimates is 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 10_000

# Size parameter of stored KLL sketches (rank error about 1.65 / k).
SKETCH_K = 2_000


def event_count() -> Column:
    """Rows in the group, repeats and null temperatures included."""
    return F.count(F.lit(1)).alias("n_events")


def first_event_time(column: str = "date") -> Column:
    """The earliest event time in the group."""
    return F.min(column).alias("first_event_ts")


def mean_stddev(column: str = TEMPERATURE, ddof: int = 1) -> list[Column]:
    """Count, mean and standard deviation of the non-null values.

    ``ddof=1`` gives the sample deviation (null below two values), ``ddof=0``
    the population deviation.
    """
    c = F.col(column)
    deviation = F.stddev_samp(c) if ddof == 1 else F.stddev_pop(c)
    return [
        F.count(c).alias("n_temps"),
        F.avg(c).cast("double").alias("mean_temp"),
        deviation.cast("double").alias("stddev_temp"),
    ]


def temperature_stats(ddof: int = 1) -> list[Column]:
    """Query 1's measures."""
    return [first_event_time(), event_count(), *mean_stddev(TEMPERATURE, ddof)]


def is_failure() -> Column:
    return F.col("failure") == F.lit(1)


def failed_disk() -> Column:
    """The (model, serial_number) pair of a failure reading, null otherwise."""
    return F.when(is_failure(), F.struct("model", "serial_number"))


def failure_count() -> Column:
    """Rows reporting a failure; a repeated row counts again."""
    return F.count_if(is_failure()).alias("failures")


def failed_disks() -> Column:
    """Distinct (model, serial_number) of the failure rows, sorted by model, then serial."""
    return F.array_sort(F.collect_set(failed_disk())).alias("failed_disks")


def min_max(column: str = HOURS) -> list[Column]:
    return [F.min(column).alias("min_hours"), F.max(column).alias("max_hours")]


def quartiles(column: str = HOURS, accuracy: int = QUARTILE_ACCURACY) -> Column:
    """Estimated 25th, 50th and 75th percentiles as one array column ``_q``.

    Each estimate is a value of the group whose rank is within
    ``n / accuracy`` of ``ceil(q * n)``; groups of at most ``accuracy`` rows
    get the exact value at that rank.
    """
    return F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy).alias("_q")


def hours_distribution(accuracy: int = QUARTILE_ACCURACY) -> list[Column]:
    """Query 3's aggregate columns; ``split_quartiles`` names the estimates."""
    return [event_count(), *min_max(HOURS), quartiles(HOURS, accuracy)]


def split_quartiles() -> list[Column]:
    q = F.col("_q")
    return [q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75")]


def hours_sketch(k: int = SKETCH_K) -> Column:
    """A mergeable KLL quantile sketch of power-on hours, as binary."""
    return F.kll_sketch_agg_double(HOURS, k).alias("hours_sketch")
