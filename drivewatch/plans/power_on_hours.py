"""Query 3: distribution of power-on hours.

For vaults 1090 to 1120 (inclusive), per 30-minute, 1-hour or 1-day tumbling
window, per vault or pooled over the range: reading count, exact minimum and
maximum, and estimated quartiles. Quartiles come from a bounded-memory,
mergeable summary (``percentile_approx``), never from sorting all rows: each
estimate is a value of the group whose rank is within ``n / 10000`` of
``ceil(q * n)``, exact for groups of up to 10,000 rows.

Stored sketches (``power_on_hours_sketches``) keep a KLL summary per
30-minute window and vault so that coarser windows and later data merge
without rereading rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.functions.scalars import event_day
from drivewatch.operators.aggregates import (
    HOURS,
    QUARTILE_ACCURACY,
    SKETCH_K,
    event_count,
    hours_distribution,
    hours_sketch,
    min_max,
    split_quartiles,
)
from drivewatch.operators.scope import drop_out_of_scope, vault_scope
from drivewatch.operators.windows import group_keys, tumbling, window_start_column
from drivewatch.session import run_folder
from drivewatch.sinks.files import read_days, replace_days
from drivewatch.sources.files import read_table

# Query 3's vault range, inclusive.
VAULT_LOW, VAULT_HIGH = 1090, 1120

def power_on_hours_quartiles(
    readings: DataFrame,
    size: str,
    lo: int = VAULT_LOW,
    hi: int = VAULT_HIGH,
    by_vault: bool = True,
    accuracy: int = QUARTILE_ACCURACY,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Min, estimated quartiles and max of power-on hours per (window[, vault]).

    ``extra`` adds named aggregate columns to the output.
    """
    extra = extra or {}
    scoped, scope_keys = vault_scope(readings, lo, hi, (HOURS,))
    keys = ("vault_id",) if by_vault else ()
    grouped = scoped.groupBy(*group_keys(size, *keys, *scope_keys)).agg(
        *hours_distribution(accuracy), *[c.alias(name) for name, c in extra.items()]
    )
    grouped = drop_out_of_scope(grouped, scope_keys)
    return grouped.select(
        *window_start_column(size),
        *keys,
        "n_events",
        "min_hours",
        *split_quartiles(),
        "max_hours",
        *extra,
    )


def hours_sketches(
    readings: DataFrame,
    size: str = "30m",
    lo: int | None = None,
    hi: int | None = None,
    k: int = SKETCH_K,
) -> DataFrame:
    """A stored KLL sketch of power-on hours per (window, vault), with count and extremes."""
    if lo is not None and hi is not None:
        readings = readings.where(F.col("vault_id").between(lo, hi))
    grouped = readings.groupBy(*group_keys(size, "vault_id")).agg(
        event_count(), *min_max(), hours_sketch(k)
    )
    return grouped.select(
        *window_start_column(size), "vault_id", "n_events", "min_hours", "max_hours", "hours_sketch"
    )


def merge_hours_sketches(
    sketches: DataFrame, size: str, lo: int = VAULT_LOW, hi: int = VAULT_HIGH, by_vault: bool = True
) -> DataFrame:
    """Quartiles over coarser windows from stored sketches, without the rows.

    ``size`` must be a multiple of the stored window size.
    """
    in_range = sketches.where(F.col("vault_id").between(lo, hi))
    keys = ["vault_id"] if by_vault else []
    grouped = in_range.groupBy(
        tumbling(size, "window_start").alias("window"), *keys
    ).agg(
        F.sum("n_events").alias("n_events"),
        F.min("min_hours").alias("min_hours"),
        F.max("max_hours").alias("max_hours"),
        F.kll_merge_agg_double("hours_sketch").alias("sketch"),
    )
    def quantile(q: float):
        return F.kll_sketch_get_quantile_double("sketch", F.lit(q))

    return grouped.select(
        F.col("window.start").alias("window_start"),
        *keys,
        "n_events",
        "min_hours",
        quantile(0.25).alias("p25"),
        quantile(0.5).alias("p50"),
        quantile(0.75).alias("p75"),
        "max_hours",
    )


def _job(size: str, by_vault: bool):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        readings = read_table(spark, tables_dir, "smart_typed")
        return power_on_hours_quartiles(readings, size, by_vault=by_vault)

    return run


def power_on_hours_quartiles_30m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 3 per 30-minute window and vault."""
    return _job("30m", True)(spark, tables_dir)


def power_on_hours_quartiles_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 3 per 1-hour window and vault."""
    return _job("1h", True)(spark, tables_dir)


def power_on_hours_quartiles_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 3 per 1-day window and vault."""
    return _job("1d", True)(spark, tables_dir)


def pooled_power_on_hours_quartiles_30m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 3 per 30-minute window, all vaults of the range together."""
    return _job("30m", False)(spark, tables_dir)


def pooled_power_on_hours_quartiles_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 3 per 1-hour window, all vaults of the range together."""
    return _job("1h", False)(spark, tables_dir)


def pooled_power_on_hours_quartiles_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 3 per 1-day window, all vaults of the range together."""
    return _job("1d", False)(spark, tables_dir)


def store_hours_sketches(readings: DataFrame, table: str) -> DataFrame:
    """Write the 30-minute sketches of ``readings`` into ``table``, kept by UTC day; the whole table.

    Days that ``readings`` holds are replaced and others stay, so a later day
    is added by reading that day's readings alone.
    """
    sketches = hours_sketches(readings, "30m").withColumn("day", event_day("window_start"))
    replace_days(sketches, table)
    return read_days(readings.sparkSession, table, sketches.schema).drop("day")


def power_on_hours_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store KLL sketches of power-on hours per 30-minute window and vault (all vaults); the table."""
    table = f"{run_folder(spark, 'power_on_hours_sketches')}/sketches"
    return store_hours_sketches(read_table(spark, tables_dir, "smart_typed"), table)


_QUARTILES_SQL = """
WITH g AS (
  SELECT {keys}, s9_power_on_hours AS h,
         row_number() OVER (PARTITION BY {keys} ORDER BY s9_power_on_hours) AS r,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM (SELECT *, epoch_us(date) - (((epoch_us(date) % {us}) + {us}) % {us}) AS w
        FROM smart_typed WHERE vault_id BETWEEN 1090 AND 1120) t
)
SELECT make_timestamp(w) AS window_start, {out_keys}
       max(n) AS n_events, min(h) AS min_hours,
       min(h) FILTER (WHERE r = ceil(0.25 * n)) AS p25,
       min(h) FILTER (WHERE r = ceil(0.5 * n)) AS p50,
       min(h) FILTER (WHERE r = ceil(0.75 * n)) AS p75,
       max(h) AS max_hours
FROM g GROUP BY {keys}
"""


def _quartiles_sql(us: int, by_vault: bool) -> str:
    keys = "w, vault_id" if by_vault else "w"
    out_keys = "vault_id," if by_vault else ""
    return _QUARTILES_SQL.format(keys=keys, out_keys=out_keys, us=us)


# Exact rank-ceil(q*n) quartiles per window and vault, for DuckDB over smart_typed.
# percentile_approx matches them on groups of up to 10,000 rows.
POWER_ON_HOURS_QUARTILES_30M_SQL = _quartiles_sql(1_800_000_000, True)
POWER_ON_HOURS_QUARTILES_1H_SQL = _quartiles_sql(3_600_000_000, True)
POWER_ON_HOURS_QUARTILES_1D_SQL = _quartiles_sql(86_400_000_000, True)

# Exact rank-ceil(q*n) quartiles per window, vaults pooled, for DuckDB over smart_typed.
POOLED_POWER_ON_HOURS_QUARTILES_30M_SQL = _quartiles_sql(1_800_000_000, False)
POOLED_POWER_ON_HOURS_QUARTILES_1H_SQL = _quartiles_sql(3_600_000_000, False)
POOLED_POWER_ON_HOURS_QUARTILES_1D_SQL = _quartiles_sql(86_400_000_000, False)


def merged_power_on_hours_quartiles_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 3 per 1-day window and vault, merged from the stored 30-minute sketches.

    Counts and extremes are exact; quartiles carry the KLL sketch's rank error.
    """
    return merge_hours_sketches(power_on_hours_sketches(spark, tables_dir), "1d")
