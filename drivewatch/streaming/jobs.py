"""Streaming jobs over the topic message table of a folder of tables.

Each job reads the topic table as a stream source, runs to the end of what
is there (``availableNow``) and returns what it wrote. Output and checkpoint
folders live under the session's shared checkpoint folder, one fresh folder
per run; ``drivewatch.cli`` runs the same jobs continuously against fixed
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.session import run_folder
from drivewatch.streaming.readings import (
    decoded_topic,
    reading_stream,
    readings_table_stream,
    start_reading_table,
    topic_table_stream,
)
from drivewatch.streaming.results import (
    OUTPUT_TOPICS,
    QUERY_SIZES,
    ResultStream,
    await_all,
    labelled_results,
    size_label,
    start_result_stream,
)
from drivewatch.streaming.snapshots import read_snapshot, start_snapshot_upsert

# Output columns of each streamed query, after window_size.
STREAM_COLUMNS = {
    "vault_temperature": [
        "window_start", "vault_id", "first_event_ts", "n_events", "n_temps", "mean_temp", "stddev_temp",
    ],
    "failing_vaults": ["window_start", "rank", "vault_id", "failures", "failed_disks"],
    "power_on_hours_quartiles": [
        "window_start", "vault_id", "n_events", "min_hours", "p25", "p50", "p75", "max_hours",
    ],
}


def run_query_streams(readings_for, query: str, folder: str, **options) -> list[ResultStream]:
    """Start one stream per window size of ``query``; ``readings_for()`` gives a fresh reading stream.

    ``options`` are those of ``start_result_stream``.
    """
    return [
        start_result_stream(
            readings_for(),
            query,
            size,
            f"{folder}/{query}/{size_label(size)}",
            f"{folder}/checkpoints/{query}_{size_label(size)}",
            **options,
        )
        for size in QUERY_SIZES[query]
    ]


def run_all_streams(readings_for, folder: str, **options) -> list[ResultStream]:
    """Start every query at every window size over ``readings_for()`` and wait for all."""
    streams = [s for query in QUERY_SIZES for s in run_query_streams(readings_for, query, folder, **options)]
    await_all(streams)
    return streams


def row_counts(spark: SparkSession, streams: list[ResultStream]) -> DataFrame:
    """Rows written per query and window size (for global, the last snapshot)."""
    from drivewatch.streaming.results import read_results

    counts = [(s.query, size_label(s.size), read_results(spark, s).count()) for s in streams]
    return spark.createDataFrame(counts, "query string, window_size string, n_rows bigint")


def stream_query_results(spark: SparkSession, tables_dir: str, query: str) -> DataFrame:
    """Run ``query`` as streams over the topic table; rows of every window size."""
    folder = run_folder(spark, f"stream_{query}")
    table = decoded_topic(spark, tables_dir, folder)
    streams = run_query_streams(lambda: readings_table_stream(spark, table), query, folder)
    await_all(streams)
    return labelled_results(spark, streams).select("window_size", *STREAM_COLUMNS[query])


def topic_reading_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic into typed readings, appended to a table; the table."""
    folder = run_folder(spark, "topic_reading_stream")
    query = start_reading_table(
        topic_table_stream(spark, tables_dir), f"{folder}/readings", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/readings")


def stream_vault_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 1 as streams (1d, 3d, global) over the topic."""
    return stream_query_results(spark, tables_dir, "vault_temperature")


def stream_failing_vaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 2 as streams (1d, 3d, global) over the topic."""
    return stream_query_results(spark, tables_dir, "failing_vaults")


def stream_power_on_hours_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query 3 as streams (30m, 1h, 1d) over the topic."""
    return stream_query_results(spark, tables_dir, "power_on_hours_quartiles")


def stream_results_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three queries as streams over the topic, each result row published
    as JSON to its query's output topic; the published messages."""
    folder = run_folder(spark, "stream_results_to_topics")
    topics, table = f"{folder}/topics", decoded_topic(spark, tables_dir, folder)
    streams = []
    for query in QUERY_SIZES:
        streams += run_query_streams(
            lambda: readings_table_stream(spark, table),
            query,
            folder,
            topic_folder=topics,
        )
    await_all(streams)
    frames = []
    for query, topic in OUTPUT_TOPICS.items():
        for size in QUERY_SIZES[query]:
            path = f"{topics}/{topic}/{size_label(size)}"
            messages = spark.read.schema("topic string, value string, batch_id bigint").parquet(path)
            if size is None:
                latest = messages.agg(F.max("batch_id").alias("batch_id"))
                messages = messages.join(F.broadcast(latest), "batch_id")
            frames.append(messages.select("topic", "value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def global_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-stream per-vault temperature statistics, upserted after each batch."""
    folder = run_folder(spark, "global_snapshot_upsert")
    readings = reading_stream(topic_table_stream(spark, tables_dir), None)
    query, schema = start_snapshot_upsert(readings, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_snapshot(spark, f"{folder}/table", schema)


def _over_topic(sql: str) -> str:
    from drivewatch.plans.messages import TOPIC_READINGS_SQL

    readings = f"SELECT * REPLACE (timezone('UTC', date) AS date) FROM ({TOPIC_READINGS_SQL}) r"
    return f"WITH smart_typed AS ({readings}),\nmx AS (SELECT max(epoch_us(date)) AS m FROM smart_typed)\n{sql}"


def _closed(sql: str, label: str, micros: int, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (
        f"SELECT '{label}' AS window_size, {cols} FROM ({sql}) q "
        f"WHERE epoch_us(window_start) + {micros} <= (SELECT m FROM mx)"
    )


def _global(sql: str, columns: list[str]) -> str:
    cols = ", ".join(c if c != "window_start" else "CAST(NULL AS TIMESTAMP) AS window_start" for c in columns)
    return f"SELECT 'global' AS window_size, {cols} FROM ({sql}) q"


def _stream_sql() -> dict[str, str]:
    from drivewatch.plans import failures as q2
    from drivewatch.plans import power_on_hours as q3
    from drivewatch.plans import temperature as q1

    day = 86_400_000_000
    c1, c2, c3 = (STREAM_COLUMNS[k] for k in ("vault_temperature", "failing_vaults", "power_on_hours_quartiles"))
    return {
        "vault_temperature": _over_topic(
            "\nUNION ALL\n".join(
                [
                    _closed(q1.VAULT_TEMPERATURE_1D_SQL, "1d", day, c1),
                    _closed(q1.VAULT_TEMPERATURE_3D_SQL, "3d", 3 * day, c1),
                    _global(q1.VAULT_TEMPERATURE_GLOBAL_SQL, c1),
                ]
            )
        ),
        "failing_vaults": _over_topic(
            "\nUNION ALL\n".join(
                [
                    _closed(q2.FAILING_VAULTS_1D_SQL, "1d", day, c2),
                    _closed(q2.FAILING_VAULTS_3D_SQL, "3d", 3 * day, c2),
                    _global(q2.FAILING_VAULTS_GLOBAL_SQL, c2),
                ]
            )
        ),
        "power_on_hours_quartiles": _over_topic(
            "\nUNION ALL\n".join(
                [
                    _closed(q3.POWER_ON_HOURS_QUARTILES_30M_SQL, "30m", 1_800_000_000, c3),
                    _closed(q3.POWER_ON_HOURS_QUARTILES_1H_SQL, "1h", 3_600_000_000, c3),
                    _closed(q3.POWER_ON_HOURS_QUARTILES_1D_SQL, "1d", day, c3),
                ]
            )
        ),
    }


_SQL = _stream_sql()

# Query 1 streamed over the topic (closed windows, global snapshot), for DuckDB over topic_messages.
STREAM_VAULT_TEMPERATURE_SQL = _SQL["vault_temperature"]

# Query 2 streamed over the topic (closed windows, global snapshot), for DuckDB over topic_messages.
STREAM_FAILING_VAULTS_SQL = _SQL["failing_vaults"]

# Query 3 streamed over the topic (closed windows), for DuckDB over topic_messages.
STREAM_POWER_ON_HOURS_QUARTILES_SQL = _SQL["power_on_hours_quartiles"]
