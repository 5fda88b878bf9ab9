"""Query 2: the vaults with the most failed-disk readings.

Per 1-day or 3-day tumbling window, or over all readings: the ten vaults
with the most rows reporting a failure (repeats count again), ranked most
first with ties to the lower vault id, with the distinct (model, serial)
pairs of their failed disks sorted by model, then serial.

Batch plan: the ``failure = 1`` filter reaches the Parquet scan, so only
failure rows are read and shuffled; counts and disk sets are combined
map-side; ranking shuffles one row per (window, vault) and keeps the top k
per partition before the exchange. A stream cannot filter first (only
failures would advance event time), so it aggregates every row
conditionally and drops vaults without failures afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivewatch.functions.scalars import event_day
from drivewatch.operators.aggregates import failed_disks, failure_count, is_failure
from drivewatch.operators.ranking import rank_vaults
from drivewatch.operators.windows import group_keys, window_start_column
from drivewatch.sources.files import read_table

TOP_K = 10


def failure_counts(
    readings: DataFrame,
    size: str | None,
    with_disks: bool = True,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Failures (and failed disks) per (window, vault), for vaults with a failure.

    ``extra`` adds named aggregate columns to the output.
    """
    extra = extra or {}
    source = readings if readings.isStreaming else readings.where(is_failure())
    aggs = [failure_count()] + ([failed_disks()] if with_disks else [])
    aggs += [c.alias(name) for name, c in extra.items()]
    grouped = source.groupBy(*group_keys(size, "vault_id")).agg(*aggs)
    columns = ["vault_id", "failures"] + (["failed_disks"] if with_disks else []) + list(extra)
    return grouped.where(F.col("failures") > 0).select(*window_start_column(size), *columns)


def top_failing_vaults(readings: DataFrame, size: str | None, k: int = TOP_K) -> DataFrame:
    """The top ``k`` vaults by failures per window, with rank and failed disks."""
    return leaderboard(failure_counts(readings, size), k)


def leaderboard(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank per-(window, vault) failure counts and keep the top ``k`` per window.

    A stream emits each closed window's counts together in one micro-batch,
    so applying this to every micro-batch ranks complete windows.
    """
    ranked = rank_vaults(counts, k)
    prefix = ["window_start"] if "window_start" in counts.columns else []
    rest = [c for c in counts.columns if c not in ("window_start", "vault_id", "failures", "failed_disks")]
    return ranked.select(*prefix, "rank", "vault_id", "failures", "failed_disks", *rest)


def vault_failure_ranks(readings: DataFrame, size: str = "1d") -> DataFrame:
    """Every vault with a failure, ranked within each window (no cut)."""
    ranked = rank_vaults(failure_counts(readings, size, with_disks=False), None)
    return ranked.select("window_start", "rank", "vault_id", "failures")


def flatten_failed_disks(results: DataFrame) -> DataFrame:
    """Replace ``failed_disks`` by ``disks``: ``model:serial`` items joined by ``;``."""
    disks = F.array_join(
        F.transform("failed_disks", lambda d: F.concat(d["model"], F.lit(":"), d["serial_number"])),
        ";",
    )
    columns = [F.col(c) for c in results.columns if c != "failed_disks"]
    return results.select(*columns, disks.alias("disks"))


def failure_streaks(readings: DataFrame) -> DataFrame:
    """Runs of consecutive UTC days on which a vault had at least one failure.

    Failure rows are counted per (day, vault) first, so the window that
    follows sees at most one row per vault and day; within a vault, a day
    minus its rank is constant along a run of consecutive days, which
    identifies the run.
    """
    daily = (
        readings.where(is_failure())
        .groupBy(event_day("date").alias("day"), "vault_id")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    rank = F.row_number().over(Window.partitionBy("vault_id").orderBy("day"))
    islands = daily.withColumn("_run", F.date_sub("day", rank))
    return (
        islands.groupBy("vault_id", "_run")
        .agg(
            F.min("day").alias("streak_start"),
            F.max("day").alias("streak_end"),
            F.count(F.lit(1)).alias("days"),
            F.sum("failures").alias("failures"),
        )
        .drop("_run")
    )


def vault_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days with failures, per vault, over the typed readings."""
    return failure_streaks(read_table(spark, tables_dir, "smart_typed"))


def model_failure_rates(readings: DataFrame) -> DataFrame:
    """Per drive model: drives, drive-days observed, drives that failed, and
    the annualized failure rate (failed drives per drive-year, in percent).

    A drive that reports its failure again counts once; ``failure_readings``
    counts each report.

    A drive-day is a (serial, UTC day) with at least one reading. Readings
    are first reduced to one row per (model, serial, day), combining map-side,
    then summed per model, so a dominant model is aggregated in parallel.
    Model text is compared exactly.
    """
    per_day = readings.groupBy("model", "serial_number", event_day("date").alias("day")).agg(
        F.count_if(is_failure()).alias("_failures")
    )
    per_drive = per_day.groupBy("model", "serial_number").agg(
        F.count(F.lit(1)).alias("_days"), F.sum("_failures").alias("_failures")
    )
    per_model = per_drive.groupBy("model").agg(
        F.count(F.lit(1)).alias("drives"),
        F.sum("_days").cast("bigint").alias("drive_days"),
        F.count_if(F.col("_failures") > 0).alias("failed_drives"),
        F.sum("_failures").cast("bigint").alias("failure_readings"),
    )
    return per_model.withColumn(
        "annualized_failure_rate", F.col("failed_drives") * F.lit(36500.0) / F.col("drive_days")
    )


def model_failure_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rates per drive model over the typed readings."""
    return model_failure_rates(read_table(spark, tables_dir, "smart_typed"))


def failing_vaults_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 2 per 1-day window."""
    return top_failing_vaults(read_table(spark, tables_dir, "smart_typed"), "1d")


def failing_vaults_3d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 2 per 3-day window."""
    return top_failing_vaults(read_table(spark, tables_dir, "smart_typed"), "3d")


def failing_vaults_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 2 over all readings."""
    return top_failing_vaults(read_table(spark, tables_dir, "smart_typed"), None)


def failing_vaults_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 2 per 1-day window, with the failed disks flattened to one text field."""
    return flatten_failed_disks(failing_vaults_1d(spark, tables_dir))


def vault_failure_ranks_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full daily failure ranking of every vault with a failure."""
    return vault_failure_ranks(read_table(spark, tables_dir, "smart_typed"), "1d")


_COUNTS_SQL = """
SELECT {w} AS w, vault_id, count(*) AS failures,
       list(DISTINCT {{'model': model, 'serial_number': serial_number}}) AS disks
FROM smart_typed WHERE failure = 1
GROUP BY ALL
"""

_WINDOWED_SQL = """
SELECT make_timestamp(w) AS window_start, rank::INTEGER AS rank, vault_id, failures,
       list_sort(disks) AS failed_disks
FROM (SELECT *, row_number() OVER (PARTITION BY w ORDER BY failures DESC, vault_id) AS rank
      FROM ({counts}) c) r
WHERE rank <= 10
"""

_BUCKET = "epoch_us(date) - (((epoch_us(date) % {us}) + {us}) % {us})"

# Query 2 per 1-day window, for DuckDB over the smart_typed view.
FAILING_VAULTS_1D_SQL = _WINDOWED_SQL.format(
    counts=_COUNTS_SQL.format(w=_BUCKET.format(us=86_400_000_000))
)

# Query 2 per 3-day window, for DuckDB over the smart_typed view.
FAILING_VAULTS_3D_SQL = _WINDOWED_SQL.format(
    counts=_COUNTS_SQL.format(w=_BUCKET.format(us=3 * 86_400_000_000))
)

# Query 2 over all readings, for DuckDB over the smart_typed view.
FAILING_VAULTS_GLOBAL_SQL = """
SELECT rank::INTEGER AS rank, vault_id, failures, list_sort(disks) AS failed_disks
FROM (SELECT *, row_number() OVER (ORDER BY failures DESC, vault_id) AS rank
      FROM ({counts}) c) r
WHERE rank <= 10
""".format(counts=_COUNTS_SQL.format(w="0"))

# Query 2 per 1-day window with disks flattened, for DuckDB over smart_typed.
FAILING_VAULTS_CSV_ROWS_SQL = """
SELECT window_start, rank, vault_id, failures,
       array_to_string(list_transform(failed_disks, lambda d: d.model || ':' || d.serial_number), ';') AS disks
FROM ({q}) q
""".format(q=FAILING_VAULTS_1D_SQL)

# Full daily failure ranking, for DuckDB over the smart_typed view.
VAULT_FAILURE_RANKS_1D_SQL = """
SELECT make_timestamp(w) AS window_start,
       (row_number() OVER (PARTITION BY w ORDER BY failures DESC, vault_id))::INTEGER AS rank,
       vault_id, failures
FROM (SELECT {w} AS w, vault_id, count(*) AS failures
      FROM smart_typed WHERE failure = 1 GROUP BY ALL) c
""".format(w=_BUCKET.format(us=86_400_000_000))

# Runs of consecutive failure days per vault, for DuckDB over the smart_typed view.
VAULT_FAILURE_STREAKS_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS day, vault_id, count(*) AS failures
  FROM smart_typed WHERE failure = 1 GROUP BY ALL
), r AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY vault_id ORDER BY day) AS INTEGER) AS run FROM d
)
SELECT vault_id, min(day) AS streak_start, max(day) AS streak_end, count(*) AS days,
       sum(failures)::BIGINT AS failures
FROM r GROUP BY vault_id, run
"""

# Drives, drive-days, failed drives and annualized failure rate per model, for DuckDB over smart_typed.
MODEL_FAILURE_RATES_SQL = """
WITH d AS (
  SELECT model, serial_number, CAST(timezone('UTC', date) AS DATE) AS day,
         count(*) FILTER (WHERE failure = 1) AS failures
  FROM smart_typed GROUP BY ALL
)
SELECT model, count(DISTINCT serial_number) AS drives, count(*) AS drive_days,
       count(DISTINCT serial_number) FILTER (WHERE failures > 0) AS failed_drives,
       sum(failures)::BIGINT AS failure_readings,
       count(DISTINCT serial_number) FILTER (WHERE failures > 0) * 36500.0 / count(*) AS annualized_failure_rate
FROM d GROUP BY model
"""
