"""The input topic as a table that holds every reading once.

The topic delivers some readings more than once, any time apart. Instead of
keeping all readings ever seen as state, each micro-batch stores its distinct
readings with their number of deliveries, by UTC day, and then makes the days
it touched anew from all that is stored of them. A retried batch first
replaces what it had stored, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drivewatch.functions.scalars import event_day
from drivewatch.plans.messages import TOPIC_READINGS_SQL
from drivewatch.schemas import READING_COLUMNS, READING_SCHEMA
from drivewatch.session import run_folder
from drivewatch.sinks.files import read_days, replace_days
from drivewatch.streaming.readings import reading_stream, topic_table_stream

DELIVERED_SCHEMA = T.StructType(
    [*READING_SCHEMA.fields, T.StructField("first_ingest", T.TimestampType()), T.StructField("deliveries", T.LongType())]
)
_DAY = T.StructField("day", T.DateType())
_BATCH = T.StructField("batch_id", T.LongType())


def add_deliveries(readings: DataFrame, batch_id: int, folder: str) -> None:
    """Store one batch of readings and renew the days it touches in ``{folder}/readings``."""
    spark = readings.sparkSession
    distinct = readings.groupBy(*READING_COLUMNS).agg(
        F.min("ingest_time").alias("first_ingest"), F.count(F.lit(1)).alias("deliveries")
    )
    stored = f"{folder}/deliveries"
    by_day = distinct.withColumn("day", event_day("date")).hint("rebalance", F.col("day"))
    by_day.write.mode("overwrite").partitionBy("day").parquet(f"{stored}/batch_id={batch_id}")

    batches = spark.read.schema(T.StructType([*DELIVERED_SCHEMA.fields, _BATCH, _DAY])).parquet(stored)
    touched = batches.where(F.col("batch_id") == batch_id).select("day").distinct()
    renewed = batches.join(F.broadcast(touched), "day", "left_semi").groupBy("day", *READING_COLUMNS).agg(
        F.min("first_ingest").alias("first_ingest"), F.sum("deliveries").alias("deliveries")
    )
    replace_days(renewed, f"{folder}/readings")


def start_distinct_readings(
    readings: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``{folder}/readings`` equal to the distinct readings of the stream so far."""
    writer = readings.writeStream.foreachBatch(lambda batch, batch_id: add_deliveries(batch, batch_id, folder))
    writer = writer.option("checkpointLocation", checkpoint).queryName("distinct_readings")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct readings kept in ``folder``, with their first ingest time and number of deliveries."""
    table = read_days(spark, f"{folder}/readings", T.StructType([*DELIVERED_SCHEMA.fields, _DAY]))
    return table.drop("day")


def deduplicated_topic_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over all of the topic; every reading once."""
    folder = run_folder(spark, "deduplicated_topic_readings")
    readings = reading_stream(topic_table_stream(spark, tables_dir), None)
    start_distinct_readings(readings, folder, f"{folder}/checkpoint").awaitTermination()
    return read_distinct_readings(spark, folder)


# Distinct readings with their deliveries, for DuckDB over the topic_messages view.
DEDUPLICATED_TOPIC_READINGS_SQL = f"""
SELECT {', '.join(READING_COLUMNS)}, min(ingest_time) AS first_ingest, count(*) AS deliveries
FROM ({TOPIC_READINGS_SQL}) t GROUP BY {', '.join(READING_COLUMNS)}
"""
