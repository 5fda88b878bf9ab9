"""All twelve query results in one run, from three scans.

Query 1's three windows, Query 2's three windows and Query 3's six variants
are each one aggregation with grouping sets over precomputed window starts:
one scan of the readings, an expansion per grouping set ahead of the
map-side partial aggregate, and one small shuffle of partial states. Each
family is written once; the individual results are cheap filters of it.
The results equal those of the individual queries in ``temperature``,
``failures`` and ``power_on_hours``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.operators.aggregates import (
    failed_disks,
    failure_count,
    hours_distribution,
    is_failure,
    split_quartiles,
    temperature_stats,
)
from drivewatch.operators.ranking import rank_vaults
from drivewatch.plans import power_on_hours as q3
from drivewatch.plans import temperature as q1
from drivewatch.plans.exploration import explore_and_clean
from drivewatch.plans.failures import TOP_K
from drivewatch.session import run_folder
from drivewatch.sinks.files import write_csv_counted
from drivewatch.sinks.topics import json_messages
from drivewatch.sources.files import read_table

MICROS = {"30m": 1_800_000_000, "1h": 3_600_000_000, "1d": 86_400_000_000, "3d": 259_200_000_000}

# The twelve batch results: name -> (family, window size, pooled).
RESULTS = {
    "vault_temperature_1d": ("temperature", "1d", False),
    "vault_temperature_3d": ("temperature", "3d", False),
    "vault_temperature_global": ("temperature", "global", False),
    "failing_vaults_1d": ("failures", "1d", False),
    "failing_vaults_3d": ("failures", "3d", False),
    "failing_vaults_global": ("failures", "global", False),
    "power_on_hours_quartiles_30m": ("hours", "30m", False),
    "power_on_hours_quartiles_1h": ("hours", "1h", False),
    "power_on_hours_quartiles_1d": ("hours", "1d", False),
    "pooled_power_on_hours_quartiles_30m": ("hours", "30m", True),
    "pooled_power_on_hours_quartiles_1h": ("hours", "1h", True),
    "pooled_power_on_hours_quartiles_1d": ("hours", "1d", True),
}

COLUMNS = {
    "temperature": ["window_start", "vault_id", "first_event_ts", "n_events", "n_temps", "mean_temp", "stddev_temp"],
    "failures": ["window_start", "rank", "vault_id", "failures", "failed_disks"],
    "hours": ["window_start", "vault_id", "n_events", "min_hours", "p25", "p50", "p75", "max_hours"],
}


def window_start_of(size: str, column: str = "date") -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ``column``."""
    us = F.unix_micros(F.col(column))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS[size])))


def _label(sizes: list[str]) -> Column:
    label = F.lit("global")
    for size in reversed(sizes):
        label = F.when(F.grouping(f"w_{size}") == 0, F.lit(size)).otherwise(label)
    return label


def _start(sizes: list[str]) -> Column:
    return F.coalesce(*[F.col(f"w_{s}") for s in sizes])


def temperature_family(readings: DataFrame) -> DataFrame:
    """Query 1 for 1-day, 3-day and global windows, from one scan."""
    sizes = ["1d", "3d"]
    staged = readings.where(F.col("vault_id").between(q1.VAULT_LOW, q1.VAULT_HIGH)).select(
        *[window_start_of(s).alias(f"w_{s}") for s in sizes], "vault_id", "date", "s194_temperature_celsius"
    )
    sets = [["w_1d", "vault_id"], ["w_3d", "vault_id"], ["vault_id"]]
    grouped = staged.groupingSets(sets, "w_1d", "w_3d", "vault_id").agg(
        _label(sizes).alias("window_size"), _start(sizes).alias("window_start"), *temperature_stats()
    )
    return grouped.select("window_size", *COLUMNS["temperature"])


def failures_family(readings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Query 2 leaderboards for 1-day, 3-day and global windows, from one scan of failure rows."""
    sizes = ["1d", "3d"]
    staged = readings.where(is_failure()).select(
        *[window_start_of(s).alias(f"w_{s}") for s in sizes], "vault_id", "failure", "model", "serial_number"
    )
    sets = [["w_1d", "vault_id"], ["w_3d", "vault_id"], ["vault_id"]]
    counts = staged.groupingSets(sets, "w_1d", "w_3d", "vault_id").agg(
        _label(sizes).alias("window_size"), _start(sizes).alias("window_start"), failure_count(), failed_disks()
    )
    keyed = counts.withColumn("_window", F.struct("window_size", "window_start"))
    ranked = rank_vaults(keyed, k, window_column="_window")
    return ranked.select("window_size", *COLUMNS["failures"])


def hours_family(readings: DataFrame) -> DataFrame:
    """Query 3 per vault and pooled for 30-minute, 1-hour and 1-day windows, from one scan."""
    sizes = ["30m", "1h", "1d"]
    staged = readings.where(F.col("vault_id").between(q3.VAULT_LOW, q3.VAULT_HIGH)).select(
        *[window_start_of(s).alias(f"w_{s}") for s in sizes], "vault_id", "s9_power_on_hours"
    )
    sets = [[f"w_{s}", "vault_id"] for s in sizes] + [[f"w_{s}"] for s in sizes]
    grouped = staged.groupingSets(sets, *[f"w_{s}" for s in sizes], "vault_id").agg(
        _label(sizes).alias("window_size"),
        (F.grouping("vault_id") == 1).alias("pooled"),
        _start(sizes).alias("window_start"),
        *hours_distribution(),
    )
    return grouped.select("window_size", "pooled", *COLUMNS["hours"][:-4], *split_quartiles(), "max_hours")


def compute_families(readings: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the three result families under ``folder`` and read them back."""
    spark = readings.sparkSession
    builders = {"temperature": temperature_family, "failures": failures_family, "hours": hours_family}
    families = {}
    for name, build in builders.items():
        build(readings).write.mode("overwrite").parquet(f"{folder}/{name}")
        families[name] = spark.read.parquet(f"{folder}/{name}")
    return families


def result_of(families: dict[str, DataFrame], query: str) -> DataFrame:
    """One of the twelve results, cut from its family."""
    family, size, pooled = RESULTS[query]
    rows = families[family].where(F.col("window_size") == size)
    columns = list(COLUMNS[family])
    if family == "hours":
        rows = rows.where(F.col("pooled") == F.lit(pooled))
        if pooled:
            columns.remove("vault_id")
    if size == "global":
        columns.remove("window_start")
    return rows.select(*columns)


def all_results(readings: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The twelve results of ``readings``, computed from three scans."""
    families = compute_families(readings, folder)
    return {query: result_of(families, query) for query in RESULTS}


def batch_results_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw readings once, compute all twelve results, write each as
    a table; the number of rows of each."""
    folder = run_folder(spark, "batch_results_from_raw")
    readings = explore_and_clean(read_table(spark, tables_dir, "smart_raw"), f"{folder}/clean")
    counts = []
    for query, rows in all_results(readings, f"{folder}/families").items():
        rows.write.mode("overwrite").parquet(f"{folder}/results/{query}")
        counts.append((query, spark.read.parquet(f"{folder}/results/{query}").count()))
    return spark.createDataFrame(counts, "query string, n_rows bigint")


def export_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the twelve results on the typed readings as CSV folders; rows written per query."""
    folder = run_folder(spark, "export_results_csv")
    readings = read_table(spark, tables_dir, "smart_typed")
    counts = []
    for query, rows in all_results(readings, f"{folder}/families").items():
        counts.append((query, write_csv_counted(rows, f"{folder}/csv/{query}")))
    return spark.createDataFrame(counts, "query string, rows_written bigint")


def publish_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each of the twelve results on the typed readings as JSON
    messages, one topic per query; the messages."""
    folder = run_folder(spark, "publish_results_json")
    readings = read_table(spark, tables_dir, "smart_typed")
    for query, rows in all_results(readings, f"{folder}/families").items():
        json_messages(rows, query).write.mode("overwrite").parquet(f"{folder}/topics/{query}")
    return spark.read.parquet(f"{folder}/topics/*")


def _counts_sql(prefix: str = "") -> str:
    from drivewatch.plans import failures as q2

    sql = {
        "vault_temperature_1d": q1.VAULT_TEMPERATURE_1D_SQL,
        "vault_temperature_3d": q1.VAULT_TEMPERATURE_3D_SQL,
        "vault_temperature_global": q1.VAULT_TEMPERATURE_GLOBAL_SQL,
        "failing_vaults_1d": q2.FAILING_VAULTS_1D_SQL,
        "failing_vaults_3d": q2.FAILING_VAULTS_3D_SQL,
        "failing_vaults_global": q2.FAILING_VAULTS_GLOBAL_SQL,
        "power_on_hours_quartiles_30m": q3.POWER_ON_HOURS_QUARTILES_30M_SQL,
        "power_on_hours_quartiles_1h": q3.POWER_ON_HOURS_QUARTILES_1H_SQL,
        "power_on_hours_quartiles_1d": q3.POWER_ON_HOURS_QUARTILES_1D_SQL,
        "pooled_power_on_hours_quartiles_30m": q3.POOLED_POWER_ON_HOURS_QUARTILES_30M_SQL,
        "pooled_power_on_hours_quartiles_1h": q3.POOLED_POWER_ON_HOURS_QUARTILES_1H_SQL,
        "pooled_power_on_hours_quartiles_1d": q3.POOLED_POWER_ON_HOURS_QUARTILES_1D_SQL,
    }
    parts = [f"SELECT '{name}' AS query, (SELECT count(*) FROM ({q}) x) AS n" for name, q in sql.items()]
    return prefix + "\nUNION ALL\n".join(parts)


def _clean_prefix() -> str:
    from drivewatch.plans.exploration import CLEAN_RAW_READINGS_SQL

    return f"WITH smart_typed AS ({CLEAN_RAW_READINGS_SQL})\n"


# Result row counts of the twelve queries on cleaned smart_raw, for DuckDB.
BATCH_RESULTS_FROM_RAW_SQL = f"SELECT query, n AS n_rows FROM ({_counts_sql(_clean_prefix())}) c"

# Result row counts of the twelve queries on smart_typed, for DuckDB.
EXPORT_RESULTS_CSV_SQL = f"SELECT query, n AS rows_written FROM ({_counts_sql()}) c"
