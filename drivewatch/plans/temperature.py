"""Query 1: temperature statistics per vault.

For vaults 1000 to 1020 (inclusive): reading count, earliest event time, and
count, mean and sample standard deviation of the temperatures present, per
1-day or 3-day tumbling window or over all readings. Missing temperatures
count as readings but not in the statistics.

Plan: the vault range is pushed into the Parquet scan, the three needed
columns are read, a partial aggregate per (window, vault) runs before the
shuffle, so the hot vault is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from drivewatch.operators.aggregates import TEMPERATURE, temperature_stats
from drivewatch.operators.scope import drop_out_of_scope, vault_scope
from drivewatch.operators.windows import group_keys, window_start_column
from drivewatch.sources.files import read_table

# Query 1's vault range, inclusive.
VAULT_LOW, VAULT_HIGH = 1000, 1020

OUTPUT_COLUMNS = ["vault_id", "first_event_ts", "n_events", "n_temps", "mean_temp", "stddev_temp"]


def vault_temperature(
    readings: DataFrame,
    size: str | None,
    lo: int = VAULT_LOW,
    hi: int = VAULT_HIGH,
    ddof: int = 1,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Per (window, vault) temperature statistics; ``size=None`` is the global window.

    ``extra`` adds named aggregate columns (a stream's latest entry time,
    say) to the output.
    """
    scoped, scope_keys = vault_scope(readings, lo, hi, (TEMPERATURE,))
    extra = extra or {}
    grouped = scoped.groupBy(*group_keys(size, "vault_id", *scope_keys)).agg(
        *temperature_stats(ddof), *[c.alias(name) for name, c in extra.items()]
    )
    grouped = drop_out_of_scope(grouped, scope_keys)
    return grouped.select(*window_start_column(size), *OUTPUT_COLUMNS, *extra)


def vault_temperature_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 1 per 1-day window over the typed readings table."""
    return vault_temperature(read_table(spark, tables_dir, "smart_typed"), "1d")


def vault_temperature_3d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 1 per 3-day window (starts at the epoch plus multiples of 3 days)."""
    return vault_temperature(read_table(spark, tables_dir, "smart_typed"), "3d")


def vault_temperature_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 1 over all readings, whatever their date."""
    return vault_temperature(read_table(spark, tables_dir, "smart_typed"), None)


_WINDOWED_SQL = """
SELECT make_timestamp(w) AS window_start, vault_id,
       timezone('UTC', min(date)) AS first_event_ts,
       count(*) AS n_events,
       count(s194_temperature_celsius) AS n_temps,
       avg(s194_temperature_celsius)::DOUBLE AS mean_temp,
       stddev_samp(s194_temperature_celsius)::DOUBLE AS stddev_temp
FROM (SELECT *, epoch_us(date) - (((epoch_us(date) % {us}) + {us}) % {us}) AS w
      FROM smart_typed WHERE vault_id BETWEEN 1000 AND 1020) t
GROUP BY w, vault_id
"""

# Query 1 per 1-day window, for DuckDB over the smart_typed view.
VAULT_TEMPERATURE_1D_SQL = _WINDOWED_SQL.format(us=86_400_000_000)

# Query 1 per 3-day window, for DuckDB over the smart_typed view.
VAULT_TEMPERATURE_3D_SQL = _WINDOWED_SQL.format(us=3 * 86_400_000_000)

# Query 1 over all readings, for DuckDB over the smart_typed view.
VAULT_TEMPERATURE_GLOBAL_SQL = """
SELECT vault_id,
       timezone('UTC', min(date)) AS first_event_ts,
       count(*) AS n_events,
       count(s194_temperature_celsius) AS n_temps,
       avg(s194_temperature_celsius)::DOUBLE AS mean_temp,
       stddev_samp(s194_temperature_celsius)::DOUBLE AS stddev_temp
FROM smart_typed WHERE vault_id BETWEEN 1000 AND 1020
GROUP BY vault_id
"""
