"""Topic messages and posted lines: decoding, quarantine, ingestion, encoding.

The input topic carries one reading per message as seven comma-separated
fields. ``topic_readings`` turns messages into typed readings with the same
checks as batch cleaning; it is stateless, so the streaming job and batch
audits share it. Posted lines (39 raw fields) are narrowed to the seven
reading fields, typed, and re-encoded as topic messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.functions.scalars import elapsed_seconds
from drivewatch.operators.cleaning import clean_readings, with_checks
from drivewatch.plans.exploration import CHECKED_READINGS_SQL_TEMPLATE
from drivewatch.schemas import RAW_COLUMNS, READING_COLUMNS
from drivewatch.session import run_folder
from drivewatch.sinks.topics import topic_messages_from_lines, write_topic_batch
from drivewatch.sources import messages as codec
from drivewatch.sources.files import read_table

INPUT_TOPIC = "disk-readings"

# Lateness buckets (name, lower bound in seconds inclusive, upper bound exclusive).
LATENESS_BUCKETS = [
    ("negative", None, 0.0),
    ("under_1m", 0.0, 60.0),
    ("under_1h", 60.0, 3600.0),
    ("under_1d", 3600.0, 86400.0),
    ("over_1d", 86400.0, None),
]


def topic_readings(messages: DataFrame) -> DataFrame:
    """Typed readings of the messages that pass the checks, with partition,
    offset and ingest time. Works on batch and streaming frames."""
    decoded = codec.decode_topic_messages(messages, keep=("partition", "offset", "timestamp"))
    decoded = decoded.withColumnRenamed("timestamp", "ingest_time")
    return clean_readings(decoded, keep=["partition", "offset", "ingest_time"])


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become typed readings, with the first failing check."""
    decoded = codec.decode_topic_messages(
        messages.withColumn("value", F.col("value").cast("string")),
        keep=("partition", "offset", "timestamp", "value"),
    )
    checked = with_checks(decoded)
    return checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "value", "reason"
    )


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): message count, offset range and ingest-time range."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ingest"),
        F.max("timestamp").alias("last_ingest"),
    )


def lateness_profile(readings: DataFrame) -> DataFrame:
    """Readings and largest lateness (ingest time minus event time) per fixed bucket.

    One aggregation computes every bucket side by side, so all five rows are
    present even when a bucket is empty.
    """
    lateness = elapsed_seconds("date", "ingest_time")
    staged = readings.select(lateness.alias("lateness"))
    aggs = []
    rows = []
    for i, (name, lo, hi) in enumerate(LATENESS_BUCKETS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lateness") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("lateness") < F.lit(hi))
        aggs.append(F.count_if(cond).alias(f"n{i}"))
        aggs.append(F.max(F.when(cond, F.col("lateness"))).alias(f"m{i}"))
        rows.append(f"'{name}', n{i}, m{i}")
    wide = staged.agg(*aggs)
    return wide.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (bucket, n_readings, max_lateness_seconds)"
    ).select(
        "bucket",
        F.col("n_readings").cast("bigint"),
        F.col("max_lateness_seconds").cast("double"),
    )


def posted_readings(posts: DataFrame) -> DataFrame:
    """Typed readings of the posts that pass the checks, keyed by post id."""
    decoded = codec.decode_listener_posts(posts, READING_COLUMNS)
    return clean_readings(decoded, keep=["post_id", "received_at"])


def topic_line(readings: DataFrame) -> F.Column:
    """A typed reading as a topic message value: seven fields joined by ', '.

    The event time keeps microseconds; a null temperature is an empty field.
    Decoding the value with ``topic_readings`` gives the typed fields back.
    """
    fields = [
        F.to_csv(F.struct("date"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}),
        F.col("serial_number"),
        F.col("model"),
        F.col("failure").cast("string"),
        F.col("vault_id").cast("string"),
        F.col("s9_power_on_hours").cast("string"),
        F.coalesce(F.col("s194_temperature_celsius").cast("string"), F.lit("")),
    ]
    return F.concat_ws(", ", *fields)


def unpublishable_reason() -> F.Column:
    """Why no topic message can carry a typed reading, or null if one can.

    A message separates its fields by commas without quoting, and white space
    around a field is dropped when it is decoded.
    """
    reason = F.lit(None).cast("string")
    for name in ("model", "serial_number"):
        field = F.col(name)
        reason = (
            F.when(field.contains(","), f"comma_in_{name}")
            .when(F.btrim(field, F.lit(codec.FIELD_SPACE)) == "", f"blank_{name}")
            .otherwise(reason)
        )
    return reason


def publish_posts(posts: DataFrame, folder: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """The ingestion flow: type posted lines and publish them as topic messages.

    The typed readings are written once to ``{folder}/readings``; from that
    table, each reading becomes one topic message in ``{folder}/topic``. Those
    that no message can carry go to ``{folder}/set_aside`` with the reason
    instead. Returns all the written readings.
    """
    spark = posts.sparkSession
    posted_readings(posts).write.mode("overwrite").parquet(f"{folder}/readings")
    readings = spark.read.parquet(f"{folder}/readings")
    judged = readings.withColumn("reason", unpublishable_reason())
    judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/set_aside")
    sound = judged.where("reason IS NULL")
    lines = sound.select(F.col("post_id").alias("key"), topic_line(sound).alias("line"), "received_at")
    write_topic_batch(topic_messages_from_lines(lines, topic), f"{folder}/topic", mode="overwrite")
    return readings


def published_readings(published: DataFrame) -> DataFrame:
    """Decode published messages back into keyed typed readings."""
    keyed = published.select(
        F.col("key").cast("string").alias("post_id"), F.col("timestamp").alias("received_at"), "value"
    )
    decoded = codec.decode_topic_messages(keyed, keep=("post_id", "received_at"))
    return clean_readings(decoded, keep=["post_id", "received_at"])


def decode_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic message split into the seven reading fields, as text."""
    return codec.decode_topic_messages(read_table(spark, tables_dir, "topic_messages"))


def malformed_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages that fail the checks to a quarantine table."""
    path = f"{run_folder(spark, 'malformed_topic_messages')}/quarantine"
    malformed_messages(read_table(spark, tables_dir, "topic_messages")).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset and ingest-time ranges per topic partition."""
    return partition_offsets(read_table(spark, tables_dir, "topic_messages"))


def message_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings reach the input topic, in fixed buckets."""
    return lateness_profile(topic_readings(read_table(spark, tables_dir, "topic_messages")))


def decode_listener_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posted line split into the 39 raw fields, as text."""
    return codec.decode_listener_posts(read_table(spark, tables_dir, "listener_posts"))


def listener_posts_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type posted lines and publish them to the input topic; the typed readings."""
    folder = run_folder(spark, "listener_posts_to_topic")
    return publish_posts(read_table(spark, tables_dir, "listener_posts"), folder)


def encode_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed reading as one standard CSV line."""
    return codec.encode_reading_lines(read_table(spark, tables_dir, "smart_typed"))


# Decoded topic fields, for DuckDB over the topic_messages view.
DECODE_TOPIC_MESSAGES_SQL = """
SELECT partition, "offset",
  {fields}
FROM (SELECT partition, "offset", string_split(CAST(value AS VARCHAR), ',') AS f FROM topic_messages) t
""".format(
    fields=",\n  ".join(
        f"nullif(trim(f[{i + 1}], ' \t\r\n\f' || chr(11)), '') AS {c}"
        for i, c in enumerate(READING_COLUMNS)
    )
)

# Offset and ingest ranges per partition, for DuckDB over the topic_messages view.
TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, partition, count(*) AS n_messages, min("offset") AS min_offset,
       max("offset") AS max_offset, timezone('UTC', min(timestamp)) AS first_ingest,
       timezone('UTC', max(timestamp)) AS last_ingest
FROM topic_messages GROUP BY topic, partition
"""

# Typed readings of the topic messages that pass the checks, for DuckDB over topic_messages.
TOPIC_READINGS_SQL = """
SELECT partition, "offset", ingest_time, c_date AS date, t_serial AS serial_number,
       t_model AS model, c_failure AS failure, c_vault AS vault_id,
       c_hours AS s9_power_on_hours, c_temp AS s194_temperature_celsius
FROM ({checked}) k WHERE reason IS NULL
""".format(
    checked=CHECKED_READINGS_SQL_TEMPLATE.replace(
        "{source}",
        "(SELECT *, timezone('UTC', m.timestamp) AS ingest_time FROM ({decoded}) d "
        "JOIN topic_messages m USING (partition, \"offset\"))".format(decoded=DECODE_TOPIC_MESSAGES_SQL),
    )
)

# Messages failing the checks with their reason, for DuckDB over topic_messages.
MALFORMED_TOPIC_MESSAGES_SQL = """
SELECT partition, "offset", timezone('UTC', timestamp) AS timestamp, CAST(value AS VARCHAR) AS value, reason
FROM ({checked}) k WHERE reason IS NOT NULL
""".format(
    checked=CHECKED_READINGS_SQL_TEMPLATE.replace(
        "{source}",
        "(SELECT d.*, m.timestamp, m.value FROM ({decoded}) d "
        "JOIN topic_messages m USING (partition, \"offset\"))".format(decoded=DECODE_TOPIC_MESSAGES_SQL),
    )
)

# Readings per lateness bucket, for DuckDB over topic_messages.
MESSAGE_LATENESS_PROFILE_SQL = """
WITH r AS (SELECT (epoch_us(ingest_time) - epoch_us(date)) / 1e6 AS l FROM ({readings}) x),
b AS (SELECT * FROM (VALUES ('negative', NULL, 0.0), ('under_1m', 0.0, 60.0),
      ('under_1h', 60.0, 3600.0), ('under_1d', 3600.0, 86400.0), ('over_1d', 86400.0, NULL)) AS t(bucket, lo, hi))
SELECT bucket, count(l) AS n_readings, max(l) AS max_lateness_seconds
FROM b LEFT JOIN r ON (lo IS NULL OR l >= lo) AND (hi IS NULL OR l < hi)
GROUP BY bucket
""".format(readings=TOPIC_READINGS_SQL)

# The 39 raw fields of each post, for DuckDB over listener_posts.
DECODE_LISTENER_POSTS_SQL = """
SELECT post_id, timezone('UTC', received_at) AS received_at,
  {fields}
FROM (SELECT post_id, received_at, string_split(body, ', ') AS f FROM listener_posts) p
""".format(fields=",\n  ".join(f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(RAW_COLUMNS)))

# Typed readings of the posts that pass the checks, for DuckDB over listener_posts.
LISTENER_POSTS_TO_TOPIC_SQL = """
SELECT post_id, received_at, c_date AS date, t_serial AS serial_number, t_model AS model,
       c_failure AS failure, c_vault AS vault_id, c_hours AS s9_power_on_hours,
       c_temp AS s194_temperature_celsius
FROM ({checked}) k WHERE reason IS NULL
""".format(
    checked=CHECKED_READINGS_SQL_TEMPLATE.replace("{source}", "(" + DECODE_LISTENER_POSTS_SQL + ")")
)
