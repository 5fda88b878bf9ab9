"""Stream scenarios over reading files landing one day at a time.

Readings are made up for the test. Files are written one per step with
increasing modification times and read one file per trigger, with a zero
watermark delay, append mode and 1-day windows.
"""

from __future__ import annotations

import datetime as dt
import os

from drivewatch.schemas import READING_SCHEMA
from drivewatch.sources.files import stream_parquet
from drivewatch.streaming.readings import start_reading_table, topic_table_stream
from drivewatch.streaming.results import STATE_PARTITIONS, read_results, start_result_stream
from drivewatch.streaming.snapshots import read_snapshot, start_snapshot_upsert


def _day(d: int, hour: int = 12, failure: int = 0, vault: int = 1000, serial: str = "S1"):
    return (dt.datetime(2024, 1, d, hour), serial, "MA", failure, vault, 100.0 * d, 20 + d)


def _land(spark, folder: str, step: int, rows) -> None:
    target = os.path.join(folder, f"step-{step:03d}")
    spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(target)
    for name in os.listdir(target):
        if name.endswith(".parquet"):
            os.replace(os.path.join(target, name), os.path.join(folder, f"step-{step:03d}.parquet"))
            stamp = 1_700_000_000 + step * 10
            os.utime(os.path.join(folder, f"step-{step:03d}.parquet"), (stamp, stamp))


def _source(spark, landing):
    return stream_parquet(spark, landing, READING_SCHEMA, file_glob="step-*.parquet", files_per_trigger=1)


def _run(spark, landing, out, query="vault_temperature", size="1d"):
    stream = start_result_stream(_source(spark, landing), query, size, f"{out}/rows", f"{out}/ckpt")
    stream.handle.awaitTermination()
    return stream


def test_windows_close_and_late_rows_drop(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for step, d in enumerate([1, 2, 3]):
        _land(spark, landing, step, [_day(d)])
    stream = _run(spark, landing, out)
    days = sorted(r["window_start"].day for r in read_results(spark, stream).collect())
    assert days == [1, 2]

    _land(spark, landing, 3, [_day(1, hour=20)])
    again = _run(spark, landing, out)
    rows = read_results(spark, again).collect()
    assert sorted(r["window_start"].day for r in rows) == [1, 2]
    day1 = next(r for r in rows if r["window_start"].day == 1)
    assert day1["n_events"] == 1
    dropped = sum(
        s.get("numRowsDroppedByWatermark", 0)
        for p in again.handle.recentProgress
        for s in p.get("stateOperators", [])
    )
    assert dropped == 1


def test_leaderboard_closes_without_further_failures(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    _land(spark, landing, 0, [_day(1, failure=1, vault=1003, serial="F1")])
    _land(spark, landing, 1, [_day(2, vault=1004)])
    _land(spark, landing, 2, [_day(3, vault=1005)])
    rows = read_results(spark, _run(spark, landing, out, "failing_vaults")).collect()
    assert [(r["window_start"].day, r["rank"], r["vault_id"], r["failures"]) for r in rows] == [(1, 1, 1003, 1)]


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    _land(spark, landing, 0, [_day(1), _day(1, vault=1001)])
    _land(spark, landing, 1, [_day(2)])
    first = read_results(spark, _run(spark, landing, out)).collect()
    assert sorted((r["window_start"].day, r["vault_id"]) for r in first) == [(1, 1000), (1, 1001)]
    _land(spark, landing, 2, [_day(3)])
    _land(spark, landing, 3, [_day(4)])
    rows = read_results(spark, _run(spark, landing, out)).collect()
    keys = sorted((r["window_start"].day, r["vault_id"]) for r in rows)
    assert keys == [(1, 1000), (1, 1001), (2, 1000), (3, 1000)]


def test_global_snapshot_upserts_by_vault(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    os.makedirs(landing)
    _land(spark, landing, 0, [_day(1), _day(1, vault=1001)])
    _land(spark, landing, 1, [_day(2)])
    _land(spark, landing, 2, [_day(3)])
    query, schema = start_snapshot_upsert(_source(spark, landing), table, str(tmp_path / "ckpt"))
    query.awaitTermination()
    rows = {r["vault_id"]: r for r in read_snapshot(spark, table, schema).collect()}
    assert set(rows) == {1000, 1001}
    assert rows[1000]["n_events"] == 3 and rows[1001]["n_events"] == 1
    assert rows[1000]["batch_id"] > rows[1001]["batch_id"]
    assert len(os.listdir(table)) == 2


def test_topic_jobs_agree_with_batch(spark, sf001):
    import json

    from drivewatch.plans.messages import topic_readings
    from drivewatch.plans.temperature import vault_temperature
    from drivewatch.sources.files import read_table
    from drivewatch.streaming import jobs
    from tests.compare import spark_rows

    readings = topic_readings(read_table(spark, sf001, "topic_messages"))
    snapshot = jobs.global_snapshot_upsert(spark, sf001)
    assert spark_rows(snapshot.drop("batch_id")) == spark_rows(vault_temperature(readings, None))

    messages = jobs.stream_results_to_topics(spark, sf001)
    assert {r["topic"] for r in messages.select("topic").distinct().collect()} == {
        "query1_out", "query2_out", "query3_out",
    }
    published = [json.loads(r["value"]) for r in messages.where("topic = 'query1_out'").collect()]
    streamed = jobs.stream_vault_temperature(spark, sf001).collect()
    assert len(published) == len(streamed)
    keys = {(p["window_size"], p.get("window_start"), p["vault_id"], p["n_events"]) for p in published}
    for r in streamed:
        start = r["window_start"].strftime("%Y-%m-%dT%H:%M:%S.%fZ") if r["window_start"] else None
        assert (r["window_size"], start, r["vault_id"], r["n_events"]) in keys


def test_csv_ingest_restart_adds_each_file_once(spark, tmp_path):
    from drivewatch.schemas import RAW_COLUMNS
    from drivewatch.streaming.ingest import start_csv_ingest

    landing = tmp_path / "landing"
    landing.mkdir()

    def land(step: int, rows: list[tuple[str, str]]) -> None:
        lines = [",".join(RAW_COLUMNS)]
        for date, serial in rows:
            fields = {c: "" for c in RAW_COLUMNS}
            fields.update(date=date, serial_number=serial, model="MA", failure="0", vault_id="1000",
                          s9_power_on_hours="10.0", s194_temperature_celsius="30.0")
            lines.append(",".join(fields[c] for c in RAW_COLUMNS))
        path = landing / f"part-{step:03d}.csv"
        path.write_text("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + step * 10, 1_700_000_000 + step * 10))

    # Readings made up for the test; the second file repeats a header line inside the data.
    land(0, [("2026-03-01T00:00:00.000001", "A"), ("2026-03-01T01:00:00.5", "B")])
    land(1, [("date", "serial_number"), ("2026-03-02T00:00:00.25", "C")])
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    start_csv_ingest(spark, str(landing), table, ckpt, files_per_trigger=1).awaitTermination()
    assert sorted(r["serial_number"] for r in spark.read.parquet(table).collect()) == ["A", "B", "C"]
    land(2, [("2026-03-03T00:00:00.1", "D")])
    start_csv_ingest(spark, str(landing), table, ckpt, files_per_trigger=1).awaitTermination()
    assert sorted(r["serial_number"] for r in spark.read.parquet(table).collect()) == ["A", "B", "C", "D"]


def test_snapshot_upsert_is_idempotent(spark, tmp_path):
    import datetime as dt

    from drivewatch.streaming.snapshots import read_snapshot, upsert_batch

    schema = "vault_id int, first_event_ts timestamp, n_events bigint, n_temps bigint, mean_temp double, stddev_temp double"
    full = spark.createDataFrame([], schema + ", batch_id bigint").schema
    table = str(tmp_path / "table")
    t = dt.datetime(2026, 3, 1)
    first = spark.createDataFrame([(1000, t, 1, 1, 20.0, None), (1001, t, 2, 2, 21.0, 1.0)], schema)
    second = spark.createDataFrame([(1000, t, 3, 3, 22.0, 2.0)], schema)
    upsert_batch(first, 0, table, full)
    upsert_batch(second, 1, table, full)
    once = sorted(tuple(r) for r in read_snapshot(spark, table, full).collect())
    upsert_batch(second, 1, table, full)
    again = sorted(tuple(r) for r in read_snapshot(spark, table, full).collect())
    assert once == again
    assert [(r[0], r[2], r[-1]) for r in once] == [(1000, 3, 1), (1001, 2, 0)]


def test_late_readings_are_counted_one_by_one(spark, tmp_path):
    from drivewatch.streaming.metrics import late_readings

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    steps = [[_day(d, failure=1)] for d in (1, 2, 3, 4)] + [[_day(1, hour=h, failure=1) for h in range(10)]]
    for step, rows in enumerate(steps):
        _land(spark, landing, step, rows)
    readings = spark.read.schema(READING_SCHEMA).option("pathGlobFilter", "step-*.parquet").parquet(landing)
    streams = []
    for query, size in [("vault_temperature", "1d"), ("failing_vaults", "1d"), ("vault_temperature", None)]:
        target = f"{out}/{query}-{size}"
        stream = start_result_stream(_source(spark, landing), query, size, target, f"{target}-ckpt", top_k=None)
        stream.handle.awaitTermination()
        streams.append(stream)
    got = {(r["query"], r["window_size"]): tuple(r)[2:] for r in late_readings(readings, streams).collect()}
    assert got == {
        ("vault_temperature", "1d"): (13, 10),
        ("failing_vaults", "1d"): (13, 10),
        ("vault_temperature", "global"): (14, 0),
    }


def test_every_batch_is_reported_and_timed_after_its_write(spark, tmp_path):
    from pyspark.sql import functions as F

    from drivewatch.streaming.metrics import ProgressLog, throughput, with_latency

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for step in range(4):
        _land(spark, landing, step, [_day(step + 1), _day(step + 1, vault=1001)])
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    log = ProgressLog(spark, str(tmp_path / "progress"))
    source = _source(spark, landing).withColumn("entered_at", F.current_timestamp())
    stream = start_result_stream(source, "vault_temperature", None, out, f"{out}-ckpt", entry_column="entered_at")
    stream.handle.awaitTermination()
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    rows = throughput(log.finish([stream.handle])).collect()
    assert [r["num_input_rows"] for r in rows if r["batch_id"] is None] == [8]
    assert sum(r["num_input_rows"] for r in rows if r["batch_id"] is not None) == 8

    timed = with_latency(read_results(spark, stream)).collect()
    newest = max(os.path.getmtime(p) for p in (tmp_path / "out" / "rows" / "batch_id=3").glob("part-*.parquet"))
    assert len(timed) == 2
    assert all(r["latency_seconds"] > 0 and r["emitted_at"].timestamp() >= newest for r in timed)


def test_state_partitions_do_not_follow_the_shuffle_setting(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    _land(spark, landing, 0, [_day(1)])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _run(spark, landing, out)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([n for n in os.listdir(f"{out}/ckpt/state/0") if n.isdigit()]) == STATE_PARTITIONS


def test_topic_is_decoded_by_compiled_code_in_any_session(spark, sf001, tmp_path):
    key = "spark.sql.codegen.hugeMethodLimit"
    usual = spark.conf.get(key)
    spark.conf.set(key, "65535")
    try:
        stream = start_reading_table(topic_table_stream(spark, sf001), f"{tmp_path}/readings", f"{tmp_path}/checkpoint")
        stream.awaitTermination()
        assert spark.conf.get(key) == "65535"
    finally:
        spark.conf.set(key, usual)
    # The Java machine compiles no method of more than 8,000 bytes.
    assert int(stream._jsq.streamingQuery().sparkSessionForStream().conf().get(key)) <= 8000


def test_groups_of_a_batch_are_hashed_in_any_session(spark, tmp_path):
    key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    _land(spark, landing, 0, [_day(1)])
    usual = spark.conf.get(key)
    stream = start_result_stream(_source(spark, landing), "power_on_hours_quartiles", "30m", out, f"{out}-ckpt")
    stream.handle.awaitTermination()
    assert spark.conf.get(key) == usual
    # Four days of half hours for the 31 vaults of the query.
    assert int(stream.handle._jsq.streamingQuery().sparkSessionForStream().conf().get(key)) >= 4 * 48 * 31
