"""How each vault's fleet changes from week to week, from stored summaries of its drives.

A summary is a theta sketch: a small sample of the drives' hashes, from which
the size of unions and differences can be estimated. Summaries are stored per
vault and day, so any two periods can be compared without listing drives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.functions.scalars import event_day
from drivewatch.session import run_folder
from drivewatch.sources.files import read_table

# 2 ** 14 hashes: exact up to as many drives, and beyond them off by about 0.8 % of the drives compared.
SKETCH_BITS = 14


def store_drive_sketches(readings: DataFrame, table: str) -> None:
    """Write one summary of the drives that reported per vault and UTC day to ``table``."""
    drives = F.theta_sketch_agg("serial_number", SKETCH_BITS).alias("drives")
    readings.groupBy("vault_id", event_day("date").alias("day")).agg(drives).write.mode("overwrite").parquet(table)


def drives_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """One summary per vault and ``period``, an expression over ``day``."""
    return sketches.groupBy("vault_id", period.alias("period")).agg(F.theta_union_agg("drives", SKETCH_BITS).alias("drives"))


def weekly_changes(sketches: DataFrame) -> DataFrame:
    """Per vault and week, from Monday: its drives, those new since the week before and those gone since then.

    Weeks in which no vault reported are left out.
    """
    weeks = drives_by_period(sketches, F.trunc("day", "week"))
    before = weeks.select("vault_id", F.date_add("period", 7).alias("period"), F.col("drives").alias("earlier"))
    reported = weeks.select("period").distinct()
    both = weeks.join(before, ["vault_id", "period"], "full").join(reported, "period", "left_semi")
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))
    without = lambda a, b: F.when(F.col(b).isNull(), size(a)).otherwise(size(F.theta_difference(a, b)))
    return both.select(
        "vault_id",
        F.col("period").alias("week"),
        size("drives").alias("drives"),
        without("drives", "earlier").alias("joined"),
        without("earlier", "drives").alias("departed"),
    )


def fleet_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly changes of every vault in the typed readings table."""
    table = f"{run_folder(spark, 'fleet_changes')}/sketches"
    store_drive_sketches(read_table(spark, tables_dir, "smart_typed"), table)
    return weekly_changes(spark.read.parquet(table))


# Drives per vault and week that came and went, for DuckDB over the smart_typed view.
FLEET_CHANGES_SQL = """
WITH seen AS (SELECT DISTINCT vault_id, CAST(date_trunc('week', timezone('UTC', date)) AS DATE) AS week, serial_number FROM smart_typed),
pairs AS (
  SELECT vault_id, week, serial_number, 1 AS now, 0 AS earlier FROM seen
  UNION ALL SELECT vault_id, CAST(week + INTERVAL 7 DAY AS DATE), serial_number, 0, 1 FROM seen
),
drives AS (SELECT vault_id, week, serial_number, max(now) AS now, max(earlier) AS earlier FROM pairs GROUP BY ALL)
SELECT vault_id, week, sum(now)::BIGINT AS drives, count(*) FILTER (WHERE earlier = 0) AS joined, count(*) FILTER (WHERE now = 0) AS departed
FROM drives WHERE week IN (SELECT week FROM seen) GROUP BY ALL
"""
