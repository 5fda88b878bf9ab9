"""Run metrics of streaming queries: throughput, late readings and result latency.

Spark reports on every micro-batch but remembers only the latest reports, so
``ProgressLog`` stores each one as it comes. Late readings are those that
arrived for a closed window and are not in its result. Latency is measured per
emitted result: the time from the latest of its readings entering the system
(``last_entry``) to its batch being written (``emitted_at``).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from drivewatch.operators.aggregates import is_failure
from drivewatch.operators.cleaning import vault_range
from drivewatch.operators.windows import tumbling
from drivewatch.plans import power_on_hours, temperature
from drivewatch.session import file_system
from drivewatch.streaming.results import ResultStream, read_results, size_label

# The fields of a stored progress report that are read back.
PROGRESS_FIELDS = "name string, batchId bigint, numInputRows bigint, durationMs struct<triggerExecution: bigint>"


class ProgressLog(StreamingQueryListener):
    """Stores the progress report of every micro-batch as a JSON file in ``folder``.

    Covers all queries started in the session from its creation to ``finish``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._ended: set[str] = set()
        self._change = threading.Condition()
        files, path = file_system(spark, folder)
        files.mkdirs(path)
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        files, path = file_system(self.spark, f"{self.folder}/{progress.runId}-{progress.batchId}.json")
        stream = files.create(path, True)
        stream.write(bytearray(" ".join(progress.json.split("\n")), "utf-8"))
        stream.close()

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def finish(self, queries: list[StreamingQuery]) -> DataFrame:
        """Wait for the last reports of ended ``queries``, stop listening and read all reports."""
        runs = {str(q.runId) for q in queries}
        with self._change:
            self._change.wait_for(lambda: runs <= self._ended)
        self.spark.streams.removeListener(self)
        return read_progress(self.spark, self.folder)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that ``ProgressLog`` stored, one row per micro-batch."""
    reports = spark.read.schema(PROGRESS_FIELDS).json(folder)
    return reports.select(
        F.col("name").alias("query"),
        F.col("batchId").alias("batch_id"),
        F.col("numInputRows").alias("num_input_rows"),
        F.coalesce("durationMs.triggerExecution", F.lit(0)).alias("duration_ms"),
    )


def throughput(progress: DataFrame) -> DataFrame:
    """Rows per second per micro-batch, and overall per query (``batch_id`` null)."""
    overall = progress.groupBy("query").agg(
        F.lit(None).cast("bigint").alias("batch_id"),
        F.sum("num_input_rows").alias("num_input_rows"),
        F.sum("duration_ms").alias("duration_ms"),
    )
    rate = F.when(F.col("duration_ms") > 0, F.col("num_input_rows") * 1000.0 / F.col("duration_ms"))
    return progress.unionByName(overall).withColumn("rows_per_second", rate)


def _in_query(readings: DataFrame, query: str) -> DataFrame:
    """The readings that count towards the results of ``query``."""
    if query == "failing_vaults":
        return readings.where(is_failure())
    plan = temperature if query == "vault_temperature" else power_on_hours
    return vault_range(readings, plan.VAULT_LOW, plan.VAULT_HIGH)


def late_readings(readings: DataFrame, streams: list[ResultStream]) -> DataFrame:
    """Per query and window size, the readings of its closed windows and how many of them came too late.

    ``streams`` have read all of ``readings`` with no delay of the watermark,
    and kept all failing vaults (``top_k=None``). Readings outside a query's
    scope do not count.
    """
    spark = readings.sparkSession
    last = readings.agg(F.max(F.unix_micros("date"))).first()[0]
    counts = []
    for s in streams:
        arrived = _in_query(readings, s.query)
        if s.size is not None:
            arrived = arrived.where(F.unix_micros(tumbling(s.size)["end"]) <= F.lit(last))
        measure = "failures" if s.query == "failing_vaults" else "n_events"
        results = read_results(spark, s).agg(F.coalesce(F.sum(measure), F.lit(0)).alias("n"))
        for frame, sign in ((arrived.agg(F.count(F.lit(1)).alias("n")), 1), (results, -1)):
            labels = F.lit(s.query).alias("query"), F.lit(size_label(s.size)).alias("window_size")
            counts.append(frame.select(*labels, (F.col("n") * sign).alias("n")))
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("query", "window_size").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("closed_readings"), F.sum("n").alias("late_readings")
    )


def latency_summary(latencies: DataFrame) -> DataFrame:
    """Median and 95th percentile of result latency per query and window size."""
    return latencies.groupBy("query", "window_size").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.percentile_approx("latency_seconds", 0.5).alias("median_seconds"),
        F.percentile_approx("latency_seconds", 0.95).alias("p95_seconds"),
        F.max("latency_seconds").alias("max_seconds"),
    )


def with_latency(results: DataFrame, last_entry: str = "last_entry", emitted_at: str = "emitted_at") -> DataFrame:
    """Add ``latency_seconds`` to emitted results carrying their latest entry
    time (``result_frame(..., entry_column=...)``) and their emit time."""
    return results.withColumn(
        "latency_seconds", (F.unix_micros(emitted_at) - F.unix_micros(last_entry)) / F.lit(1e6)
    )
