"""What a drive reported before it failed, delivered as soon as its failure is known.

Readings and failures may reach the topic in any order and more than once. Each
micro-batch is therefore added to a table of recent distinct readings, and
delivers what one of its own readings or failures completes. A reading that
arrives longer after its time than ``wait`` is left out, so the table needs to
reach back only by that and by the span of a history. Batches must come in order
of ingest time, as a topic's do.

A batch writes its histories, and the table that the next one starts from, under
its own id, so a retried or restarted batch neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drivewatch.plans.messages import TOPIC_READINGS_SQL
from drivewatch.schemas import READING_COLUMNS, READING_SCHEMA
from drivewatch.session import run_folder
from drivewatch.streaming.readings import reading_stream, topic_table_stream
from drivewatch.streaming.snapshots import read_snapshot, write_version

SPAN_HOURS = 48
WAIT_HOURS = 48
MICROS_PER_HOUR = 3_600_000_000

# ``is_new`` marks readings that came with the table's own batch.
RECENT_SCHEMA = T.StructType([*READING_SCHEMA.fields, T.StructField("is_new", T.BooleanType())])
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType()),
        T.StructField("failed_at", T.TimestampType()),
        *(READING_SCHEMA[c] for c in ("date", "vault_id", "s9_power_on_hours", "s194_temperature_celsius")),
    ]
)


def _micros(hours: float) -> int:
    return int(hours * MICROS_PER_HOUR)


def add_recent(known: DataFrame, batch: DataFrame, span_hours: float = SPAN_HOURS, wait_hours: float = WAIT_HOURS) -> DataFrame:
    """The distinct readings of ``known`` and ``batch`` that this batch or a later one can still need."""
    first_ingest = batch.agg(F.min("ingest_time")).first()[0]
    if first_ingest is not None:
        oldest = F.unix_micros(F.lit(first_ingest).cast("timestamp")) - _micros(span_hours) - _micros(wait_hours)
        known = known.where(F.unix_micros("date") >= oldest)
    in_time = F.unix_micros("ingest_time") - F.unix_micros("date") <= _micros(wait_hours)
    came = batch.where(in_time).select(*READING_COLUMNS, F.lit(True).alias("is_new"))
    every = known.withColumn("is_new", F.lit(False)).unionByName(came)
    return every.groupBy(*READING_COLUMNS).agg(F.min("is_new").alias("is_new"))


def new_histories(recent: DataFrame, span_hours: float = SPAN_HOURS) -> DataFrame:
    """Each failure with each reading of its drive in the span before it, where either is new.

    Both are matched by drive and slot of time as long as the span, so a drive
    with very many readings is spread over its slots.
    """
    span = _micros(span_hours)
    failures = (
        recent.where("failure = 1")
        .groupBy("serial_number", F.col("date").alias("failed_at"))
        .agg(F.min("is_new").alias("is_new_failure"))
    )
    slot = F.floor(F.unix_micros("failed_at") / F.lit(span))
    failures = failures.withColumn("slot", F.explode(F.array(slot - 1, slot)))
    before = F.unix_micros("failed_at") - F.unix_micros("date")
    return (
        recent.withColumn("slot", F.floor(F.unix_micros("date") / F.lit(span)))
        .join(failures, ["serial_number", "slot"])
        .where((before > 0) & (before <= span) & (F.col("is_new") | F.col("is_new_failure")))
        .select(*HISTORY_SCHEMA.names)
    )


def start_failure_histories(
    readings: DataFrame,
    folder: str,
    checkpoint: str,
    span_hours: float = SPAN_HOURS,
    wait_hours: float = WAIT_HOURS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Add to ``{folder}/histories`` what the stream's failed drives reported before their failures."""
    table, made = f"{folder}/recent", []

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_snapshot(spark, table, RECENT_SCHEMA, before=batch_id)
        write_version(add_recent(known, batch, span_hours, wait_hours), batch_id, table, made)
        recent = read_snapshot(spark, table, RECENT_SCHEMA, before=batch_id + 1)
        new_histories(recent, span_hours).write.mode("overwrite").parquet(f"{folder}/histories/batch_id={batch_id}")

    writer = readings.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName("failure_histories")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_failure_histories(spark: SparkSession, folder: str) -> DataFrame:
    """All histories delivered to ``folder`` so far."""
    stored = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(stored).parquet(f"{folder}/histories").drop("batch_id")


def failing_drive_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over all of the topic; the two days before every failure."""
    folder = run_folder(spark, "failing_drive_histories")
    readings = reading_stream(topic_table_stream(spark, tables_dir), None)
    start_failure_histories(readings, folder, f"{folder}/checkpoint").awaitTermination()
    return read_failure_histories(spark, folder)


# Readings of the two days before each failure, for DuckDB over the topic_messages view.
FAILING_DRIVE_HISTORIES_SQL = f"""
WITH r AS (
  SELECT {', '.join(READING_COLUMNS)} FROM ({TOPIC_READINGS_SQL}) t
  GROUP BY {', '.join(READING_COLUMNS)} HAVING min(ingest_time) <= date + INTERVAL 48 HOUR
),
f AS (SELECT DISTINCT serial_number, date AS failed_at FROM r WHERE failure = 1)
SELECT serial_number, failed_at, date, vault_id, s9_power_on_hours, s194_temperature_celsius
FROM r JOIN f USING (serial_number) WHERE date < failed_at AND date >= failed_at - INTERVAL 48 HOUR
"""
