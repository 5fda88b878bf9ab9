"""The three queries as streams.

Each (query, window size) is one streaming query over typed readings:

* windowed sizes run in append mode behind an event-time watermark, so a
  window's rows are emitted once, in the micro-batch after event time passes
  its end; later rows for a closed window are dropped and counted;
* the global window runs in complete mode: every micro-batch emits the full
  per-vault table, written as a snapshot versioned by batch id; its CSV copy
  is replaced, so the CSV folder holds each vault once.

Rows are written from ``foreachBatch`` into ``{output}/rows/batch_id=N``
(Parquet, typed) and ``{output}/csv/batch_id=N`` (CSV, flattened), each
overwritten on a retry of the same batch, so a restart from the checkpoint
neither loses nor repeats a window. The leaderboard (rank, top k) is a batch
operation applied inside ``foreachBatch``: all vaults of a closed window
arrive in the same micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drivewatch.operators.windows import emit_on_close, true_times
from drivewatch.plans.failures import TOP_K, failure_counts, leaderboard
from drivewatch.plans.power_on_hours import power_on_hours_quartiles
from drivewatch.plans.temperature import vault_temperature
from drivewatch.session import few_state_partitions, hashed_groups
from drivewatch.sinks.files import write_csv
from drivewatch.sinks.topics import keyed_messages, publish_kafka

# Window sizes of each query.
QUERY_SIZES = {
    "vault_temperature": ["1d", "3d", None],
    "failing_vaults": ["1d", "3d", None],
    "power_on_hours_quartiles": ["30m", "1h", "1d"],
}

# Output topic of each query.
OUTPUT_TOPICS = {
    "vault_temperature": "query1_out",
    "failing_vaults": "query2_out",
    "power_on_hours_quartiles": "query3_out",
}

# State holds one row for each vault and open window, however many readings there are.
# Each partition costs every micro-batch a few files, whatever it holds.
STATE_PARTITIONS = 4

# A task of a micro-batch meets a group for each vault and window its readings fall in.
HASHED_GROUPS = 10_000


def size_label(size: str | None) -> str:
    return size or "global"


def result_frame(
    readings: DataFrame, query: str, size: str | None, entry_column: str | None = None
) -> DataFrame:
    """The streaming aggregate of ``query`` at window ``size``.

    With ``entry_column``, each result also carries ``last_entry``, the latest
    time one of its readings entered the system.
    """
    extra = {"last_entry": F.max(entry_column)} if entry_column else None
    if query == "vault_temperature":
        return vault_temperature(readings, size, extra=extra)
    if query == "failing_vaults":
        return failure_counts(readings, size, extra=extra)
    if query == "power_on_hours_quartiles":
        return power_on_hours_quartiles(readings, size, extra=extra)
    raise ValueError(f"unknown query {query}")


def finish_batch(query: str, rows: DataFrame, k: int | None = TOP_K) -> DataFrame:
    """Batch-only steps applied to each micro-batch of results (the leaderboard)."""
    if query == "failing_vaults":
        return leaderboard(rows, k)
    return rows


@dataclass
class ResultStream:
    """A started result stream and where it writes."""

    query: str
    size: str | None
    output: str
    schema: T.StructType
    handle: StreamingQuery
    timed: bool = False


def start_result_stream(
    readings: DataFrame,
    query: str,
    size: str | None,
    output: str,
    checkpoint: str,
    delay: str = "0 seconds",
    trigger: dict | None = None,
    topic_folder: str | None = None,
    entry_column: str | None = None,
    csv: bool = True,
    kafka_servers: str | None = None,
    top_k: int | None = TOP_K,
    state_partitions: int = STATE_PARTITIONS,
) -> ResultStream:
    """Start the stream of ``query`` at ``size`` over streaming typed readings.

    ``trigger`` defaults to ``availableNow`` (process what is there, then
    stop); pass ``{"processingTime": "1 minute"}`` for a continuous job.
    With ``topic_folder``, each result row is also published as a JSON
    message of its query's output topic (Parquet files per topic and batch);
    with ``kafka_servers`` the messages go to Kafka instead. A retried batch
    rewrites its own files, whereas Kafka may receive a retried batch twice,
    with the same message keys. ``csv=False`` skips the CSV copy (for runs that only
    measure). ``top_k=None`` keeps all failing vaults of a window.
    ``state_partitions`` bounds the number of partitions of the stream's state;
    raise it for fleets of very many vaults.

    With ``entry_column``, ``{output}/emitted`` also holds one row per batch,
    written after all its results: the time at which they were out.
    """
    spark = readings.sparkSession
    watermarked = emit_on_close(readings, delay)
    frame = result_frame(watermarked, query, size, entry_column)
    label = size_label(size)
    finished_schema = finish_batch(query, spark.createDataFrame([], frame.schema), top_k).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = finish_batch(query, true_times(batch), top_k)
        target = f"{output}/rows/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(target)
        written = batch.sparkSession.read.schema(finished_schema).parquet(target)
        if csv:
            write_csv(written, f"{output}/csv" if size is None else f"{output}/csv/batch_id={batch_id}")
        if topic_folder or kafka_servers:
            labelled = written.select(F.lit(label).alias("window_size"), *written.columns)
            messages = keyed_messages(labelled.drop("last_entry"), OUTPUT_TOPICS[query], batch_id)
            if kafka_servers:
                publish_kafka(messages, kafka_servers)
            else:
                messages.write.mode("overwrite").parquet(
                    f"{topic_folder}/{OUTPUT_TOPICS[query]}/{label}/batch_id={batch_id}"
                )
        if entry_column:
            done = batch.sparkSession.range(1).select(F.current_timestamp().alias("emitted_at"))
            done.write.mode("overwrite").parquet(f"{output}/emitted/batch_id={batch_id}")

    mode = "complete" if size is None else "append"
    writer = (
        frame.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{query}_{label}")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with few_state_partitions(spark, state_partitions), hashed_groups(spark, HASHED_GROUPS):
        handle = writer.start()
    return ResultStream(query, size, output, finished_schema, handle, bool(entry_column))


def read_results(spark: SparkSession, stream: ResultStream) -> DataFrame:
    """Rows a result stream has written: every emitted window, or for the
    global window the latest snapshot. Those of a timed stream carry ``emitted_at``."""
    schema = T.StructType(stream.schema.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).parquet(f"{stream.output}/rows")
    if stream.size is None:
        latest = rows.agg(F.max("batch_id").alias("batch_id"))
        rows = rows.join(F.broadcast(latest), "batch_id")
    if stream.timed:
        emitted = spark.read.schema("emitted_at timestamp, batch_id bigint").parquet(f"{stream.output}/emitted")
        rows = rows.join(emitted, "batch_id")
    return rows.drop("batch_id")


def labelled_results(spark: SparkSession, streams: list[ResultStream]) -> DataFrame:
    """All result rows of ``streams`` with ``window_size``; global rows have a null ``window_start``."""
    frames = []
    for s in streams:
        rows = read_results(spark, s)
        if "window_start" not in rows.columns:
            rows = rows.withColumn("window_start", F.lit(None).cast("timestamp"))
        frames.append(rows.withColumn("window_size", F.lit(size_label(s.size))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def await_all(streams: list[ResultStream]) -> None:
    """Wait for every stream to finish and raise the first failure."""
    for s in streams:
        s.handle.awaitTermination()
    for s in streams:
        if s.handle.exception() is not None:
            raise RuntimeError(f"stream {s.handle.name} failed: {s.handle.exception()}")
