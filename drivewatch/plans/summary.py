"""Daily vault health: the three queries' measures in one row per day and vault.

One aggregation computes readings, temperature statistics, failures and the
power-on hours spread for every vault and UTC day. Distinct failed disks are
counted from the failure rows alone (the failure filter reaches the scan) in
two aggregation steps, first per disk and day, so no task holds a set of
disks; the two small per-(day, vault) results are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.functions.scalars import event_day
from drivewatch.operators.aggregates import (
    HOURS,
    QUARTILE_ACCURACY,
    event_count,
    failure_count,
    is_failure,
    mean_stddev,
    min_max,
)
from drivewatch.operators.windows import group_keys
from drivewatch.sources.files import read_table


def vault_day_summary(readings: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """One row per (UTC day, vault) with a reading."""
    grouped = readings.groupBy(*group_keys("1d", "vault_id")).agg(
        event_count(),
        *mean_stddev(),
        failure_count(),
        *min_max(),
        F.percentile_approx(HOURS, 0.5, accuracy).alias("median_hours"),
    ).select(event_day("window.start").alias("day"), "*")
    disks = (
        readings.where(is_failure())
        .groupBy(event_day("date").alias("day"), "vault_id", "model", "serial_number")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("day", "vault_id")
        .agg(F.count(F.lit(1)).alias("failed_disk_count"))
    )
    joined = grouped.join(disks, ["day", "vault_id"], "left")
    return joined.select(
        "day",
        "vault_id",
        "n_events",
        "n_temps",
        "mean_temp",
        "stddev_temp",
        "failures",
        F.coalesce("failed_disk_count", F.lit(0)).cast("bigint").alias("failed_disk_count"),
        "min_hours",
        "median_hours",
        "max_hours",
    )


def vault_day_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily vault health over the typed readings table."""
    return vault_day_summary(read_table(spark, tables_dir, "smart_typed"))


# Daily vault health with the exact rank-ceil(n/2) median, for DuckDB over smart_typed.
VAULT_DAY_SUMMARY_SQL = """
WITH t AS (
  SELECT *, CAST(make_timestamp(epoch_us(date) - (((epoch_us(date) % 86400000000) + 86400000000) % 86400000000)) AS DATE) AS day,
         row_number() OVER (PARTITION BY CAST(make_timestamp(epoch_us(date) - (((epoch_us(date) % 86400000000) + 86400000000) % 86400000000)) AS DATE), vault_id ORDER BY s9_power_on_hours) AS r
  FROM smart_typed
)
SELECT day, vault_id, count(*) AS n_events,
       count(s194_temperature_celsius) AS n_temps,
       avg(s194_temperature_celsius)::DOUBLE AS mean_temp,
       stddev_samp(s194_temperature_celsius)::DOUBLE AS stddev_temp,
       count(*) FILTER (WHERE failure = 1) AS failures,
       count(DISTINCT CASE WHEN failure = 1 THEN {'model': model, 'serial_number': serial_number} END) AS failed_disk_count,
       min(s9_power_on_hours) AS min_hours,
       min(s9_power_on_hours) FILTER (WHERE r = ceil(0.5 * n)) AS median_hours,
       max(s9_power_on_hours) AS max_hours
FROM (SELECT *, count(*) OVER (PARTITION BY day, vault_id) AS n FROM t) g
GROUP BY day, vault_id
"""
