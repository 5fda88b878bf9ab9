"""Query 1's daily results, corrected for readings that came after their window had closed.

A day closes when the first reading of a later day enters the topic. Results
sent out at that time lack the readings still to come; the corrected ones
hold them all, next to what was known at the close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivewatch.operators.aggregates import TEMPERATURE, event_count, mean_stddev
from drivewatch.operators.windows import tumbling
from drivewatch.plans.messages import TOPIC_READINGS_SQL
from drivewatch.plans.temperature import VAULT_HIGH, VAULT_LOW
from drivewatch.session import run_folder
from drivewatch.sinks.files import read_csv_result, write_csv
from drivewatch.streaming.readings import decoded_topic


def closing_times(readings: DataFrame) -> DataFrame:
    """Per 1-day window, when the first reading of a later day entered; the last day is still open and left out.

    The running minimum goes over one row for each day, not over readings.
    """
    first = readings.groupBy(tumbling("1d").alias("window")).agg(F.min("ingest_time").alias("first_ingest"))
    later = Window.orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, -1)
    days = first.select(F.col("window.start").alias("window_start"), "first_ingest")
    closed = days.select("window_start", F.min("first_ingest").over(later).alias("closed_at"))
    return closed.where("closed_at IS NOT NULL")


def late_corrections(readings: DataFrame, lo: int = VAULT_LOW, hi: int = VAULT_HIGH) -> DataFrame:
    """Corrected statistics of each (day, vault) with a late reading, for typed readings with ``ingest_time``."""
    in_range = readings.where(F.col("vault_id").between(lo, hi))
    in_range = in_range.withColumn("window_start", tumbling("1d")["start"])
    # One row for each day, so small enough for every task.
    joined = in_range.join(F.broadcast(closing_times(readings)), "window_start")
    late = F.col("ingest_time") > F.col("closed_at")
    return (
        joined.groupBy("window_start", "vault_id", "closed_at")
        .agg(
            F.count_if(late).alias("late_readings"),
            F.count_if(~late).alias("n_events_at_close"),
            F.avg(F.when(~late, F.col(TEMPERATURE))).alias("mean_temp_at_close"),
            event_count(),
            *mean_stddev(),
        )
        .where("late_readings > 0")
    )


def late_temperature_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corrections for all of the topic as CSV; the rows of the CSV."""
    folder = run_folder(spark, "late_temperature_corrections")
    corrections = late_corrections(spark.read.parquet(decoded_topic(spark, tables_dir, folder)))
    write_csv(corrections, f"{folder}/corrections")
    return read_csv_result(spark, f"{folder}/corrections", corrections.schema)


# Corrected daily results of vaults with late readings, for DuckDB over the topic_messages view.
LATE_TEMPERATURE_CORRECTIONS_SQL = f"""
WITH r AS (SELECT *, date_trunc('day', date) AS w FROM ({TOPIC_READINGS_SQL}) t),
d AS (SELECT w, min(ingest_time) AS first_ingest FROM r GROUP BY w),
c AS (SELECT a.w, min(b.first_ingest) AS closed_at FROM d a JOIN d b ON b.w > a.w GROUP BY a.w)
SELECT w AS window_start, vault_id, closed_at,
       count(*) FILTER (WHERE ingest_time > closed_at) AS late_readings,
       count(*) FILTER (WHERE ingest_time <= closed_at) AS n_events_at_close,
       avg(s194_temperature_celsius) FILTER (WHERE ingest_time <= closed_at) AS mean_temp_at_close,
       count(*) AS n_events, count(s194_temperature_celsius) AS n_temps,
       avg(s194_temperature_celsius) AS mean_temp, stddev_samp(s194_temperature_celsius) AS stddev_temp
FROM r JOIN c USING (w) WHERE vault_id BETWEEN 1000 AND 1020
GROUP BY w, vault_id, closed_at HAVING count(*) FILTER (WHERE ingest_time > closed_at) > 0
"""
