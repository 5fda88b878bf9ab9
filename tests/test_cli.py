"""Starting and stopping jobs by name."""

from __future__ import annotations

import os
import threading
import time

from drivewatch import cli


def test_batch_jobs_by_name(spark, sf001, tmp_path):
    work = str(tmp_path)
    cli.start(cli.parser().parse_args(
        ["start", "clean", "--work", work, "--raw", f"{sf001}/smart_raw.parquet", "--raw-format", "parquet"]
    ))
    readings = spark.read.parquet(f"{work}/clean/readings")
    assert readings.count() > 0
    cli.start(cli.parser().parse_args(["start", "results", "--work", work, "--readings", f"{work}/clean/readings"]))
    assert os.path.isdir(f"{work}/results/csv/failing_vaults_1d")
    assert spark.read.parquet(f"{work}/results/tables/vault_temperature_global").count() > 0


def test_stream_job_stops_on_request(spark, sf001, tmp_path):
    work = str(tmp_path)
    args = cli.parser().parse_args(
        ["start", "topic_reading_stream", "--work", work, "--topic-folder", sf001,
         "--topic-glob", "topic_messages.parquet", "--trigger", "1 second"]
    )
    runner = threading.Thread(target=cli.start, args=(args,), daemon=True)
    runner.start()
    deadline = time.time() + 120
    while time.time() < deadline and not os.path.isdir(f"{work}/topic_reading_stream/readings/_spark_metadata"):
        time.sleep(1)
    time.sleep(3)
    cli.main(["stop", "topic_reading_stream", "--work", work])
    runner.join(timeout=60)
    assert not runner.is_alive()
    assert spark.read.parquet(f"{work}/topic_reading_stream/readings").count() > 0


def test_queries_from_decoded_table(spark, sf001, tmp_path):
    from drivewatch.streaming.readings import readings_table_stream, start_reading_table, topic_table_stream
    from drivewatch.streaming.results import read_results, start_result_stream

    table = str(tmp_path / "readings")
    start_reading_table(topic_table_stream(spark, sf001), table, str(tmp_path / "ckpt")).awaitTermination()
    stream = start_result_stream(
        readings_table_stream(spark, table), "failing_vaults", None, str(tmp_path / "out"), str(tmp_path / "ckpt2")
    )
    stream.handle.awaitTermination()
    from drivewatch.plans.failures import top_failing_vaults
    from drivewatch.plans.messages import topic_readings
    from drivewatch.sources.files import read_table
    from tests.compare import spark_rows

    batch = top_failing_vaults(topic_readings(read_table(spark, sf001, "topic_messages")), None)
    assert spark_rows(read_results(spark, stream)) == spark_rows(batch)
