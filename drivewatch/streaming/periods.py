"""When each drive reported, and alerts for drives that fell silent, from the input topic.

A period is a run of a drive's readings without a break as long as the limit.
Every micro-batch adds its readings to a table of periods, which may begin new
ones, prolong old ones or join two that a late reading lies between. So no
reading comes too late, and what is kept grows with the number of breaks, not of
readings. The break after a period is a silence; it raises an alert as soon as
any drive has reported that much later.

Each batch writes a new version of the tables from the version before it, so a
retried or restarted batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drivewatch.plans.messages import TOPIC_READINGS_SQL
from drivewatch.session import run_folder
from drivewatch.streaming.readings import reading_stream, topic_table_stream
from drivewatch.streaming.snapshots import read_snapshot, write_version

LIMIT_HOURS = 24
MICROS_PER_HOUR = 3_600_000_000

_LATEST = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("vault_id", T.IntegerType()),
    ]
)
# ``latest`` is a period's last reading; of several at one time, the one that entered the topic last.
PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("latest", _LATEST),
        T.StructField("n_readings", T.LongType()),
        T.StructField("least_hours", T.DoubleType()),
        T.StructField("most_hours", T.DoubleType()),
        T.StructField("failed", T.IntegerType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType()),
        T.StructField("silent_since", T.TimestampType()),
        T.StructField("resumed_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("vault_id", T.IntegerType()),
        T.StructField("failed", T.IntegerType()),
    ]
)


def _micros(limit_hours: float) -> int:
    return int(limit_hours * MICROS_PER_HOUR)


def period_parts(readings: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """Readings summed up per drive and slot of time as long as the limit, within which no break fits.

    Counting comes before any sorting, so a drive with very many readings is
    no burden for one task.
    """
    slot = F.floor(F.unix_micros("date") / F.lit(_micros(limit_hours)))
    return readings.groupBy("serial_number", slot.alias("slot")).agg(
        F.min("date").alias("started_at"),
        F.max(F.struct(*_LATEST.names)).alias("latest"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("s9_power_on_hours").alias("least_hours"),
        F.max("s9_power_on_hours").alias("most_hours"),
        F.max("failure").alias("failed"),
    ).drop("slot")


def join_periods(periods: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """The periods that remain when those less than the limit apart become one."""
    in_time = Window.partitionBy("serial_number").orderBy("started_at")
    latest_before = F.max("latest.date").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros(latest_before) >= _micros(limit_hours)
    begins = periods.withColumn("begins", F.coalesce(apart, F.lit(False)).cast("int"))
    number = F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return (
        begins.withColumn("number", number)
        .groupBy("serial_number", "number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("latest").alias("latest"),
            F.sum("n_readings").alias("n_readings"),
            F.min("least_hours").alias("least_hours"),
            F.max("most_hours").alias("most_hours"),
            F.max("failed").alias("failed"),
        )
        .drop("number")
    )


def silences(periods: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """One row per silence of at least the limit: since when, until when if the drive came back, and whether it had failed."""
    newest = periods.agg(F.max("latest.date")).first()[0]
    in_time = Window.partitionBy("serial_number").orderBy("started_at")
    ended = F.col("latest.date")
    told = F.lead("started_at").over(in_time)
    long_ago = F.unix_micros(ended) + _micros(limit_hours) <= F.unix_micros(F.lit(newest).cast("timestamp"))
    failed = F.max("failed").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    found = periods.select(
        "serial_number",
        ended.alias("silent_since"),
        told.alias("resumed_at"),
        "latest.model",
        "latest.vault_id",
        failed.alias("failed"),
        long_ago.alias("long_ago"),
    )
    return found.where("resumed_at IS NOT NULL OR long_ago").drop("long_ago")


def start_reporting_periods(
    readings: DataFrame,
    folder: str,
    checkpoint: str,
    limit_hours: float = LIMIT_HOURS,
    with_alerts: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``{folder}/periods`` up to date with the stream and, after each batch, the alerts in ``{folder}/alerts``."""
    made_periods: list[str] = []
    made_alerts: list[str] = []

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = f"{folder}/periods"
        known = read_snapshot(spark, table, PERIOD_SCHEMA, before=batch_id)
        periods = join_periods(known.unionByName(period_parts(batch, limit_hours)), limit_hours)
        write_version(periods, batch_id, table, made_periods)
        if with_alerts:
            alerts = silences(read_snapshot(spark, table, PERIOD_SCHEMA, before=batch_id + 1), limit_hours)
            write_version(alerts, batch_id, f"{folder}/alerts", made_alerts)

    writer = readings.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName("reporting_periods")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_reporting_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The periods kept in ``folder``, with the readings and power-on hours of each."""
    return read_snapshot(spark, f"{folder}/periods", PERIOD_SCHEMA).select(
        "serial_number",
        "started_at",
        F.col("latest.date").alias("ended_at"),
        "n_readings",
        (F.col("most_hours") - F.col("least_hours")).alias("hours_gained"),
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts kept in ``folder``."""
    return read_snapshot(spark, f"{folder}/alerts", ALERT_SCHEMA)


def silent_drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over all of the topic; every silence of a day or longer."""
    folder = run_folder(spark, "silent_drives")
    readings = reading_stream(topic_table_stream(spark, tables_dir), None)
    start_reporting_periods(readings, folder, f"{folder}/checkpoint").awaitTermination()
    return read_alerts(spark, folder)


def drive_reporting_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over all of the topic; the periods in which each drive reported at least daily."""
    folder = run_folder(spark, "drive_reporting_periods")
    readings = reading_stream(topic_table_stream(spark, tables_dir), None)
    start_reporting_periods(readings, folder, f"{folder}/checkpoint", with_alerts=False).awaitTermination()
    return read_reporting_periods(spark, folder)


# Silences of a day or longer, for DuckDB over the topic_messages view.
SILENT_DRIVES_SQL = f"""
WITH r AS ({TOPIC_READINGS_SQL}),
last_of AS (
  SELECT *, row_number() OVER (PARTITION BY serial_number, date ORDER BY ingest_time DESC, partition DESC, "offset" DESC) AS n,
         max(failure) OVER (PARTITION BY serial_number ORDER BY date) AS failed
  FROM r
),
steps AS (SELECT *, lead(date) OVER (PARTITION BY serial_number ORDER BY date) AS following FROM last_of WHERE n = 1)
SELECT serial_number, date AS silent_since, following AS resumed_at, model, vault_id, failed FROM steps
WHERE following >= date + INTERVAL 24 HOUR OR following IS NULL AND date + INTERVAL 24 HOUR <= (SELECT max(date) FROM r)
"""

# Runs of readings less than a day apart, for DuckDB over the topic_messages view.
DRIVE_REPORTING_PERIODS_SQL = f"""
WITH r AS (SELECT *, lag(date) OVER (PARTITION BY serial_number ORDER BY date) AS previous FROM ({TOPIC_READINGS_SQL}) t),
p AS (
  SELECT *, sum(CASE WHEN date >= previous + INTERVAL 24 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY serial_number ORDER BY date) AS n
  FROM r
)
SELECT serial_number, min(date) AS started_at, max(date) AS ended_at, count(*) AS n_readings,
       max(s9_power_on_hours) - min(s9_power_on_hours) AS hours_gained
FROM p GROUP BY serial_number, n
"""
