"""Command line: start and stop jobs by name.

    python -m drivewatch.cli start NAME --work DIR [options]
    python -m drivewatch.cli stop NAME --work DIR

``start`` runs a job with its output and checkpoints under ``--work``. Batch
jobs run to completion. Streaming jobs run with ``--trigger`` (default: a
micro-batch every 30 seconds) until ``stop`` is called for the same name and
folder, or with ``--once`` process what is there and end. ``stop`` leaves a
time-stamped stop request in the job's folder; a running job started before
it sees it and stops its queries cleanly, so the next ``start`` resumes from
the checkpoint without skipping or repeating input.

Jobs:

* ``clean``: the exploration and cleaning job over ``--raw`` (CSV files or a
  Parquet table with ``--raw-format parquet``);
* ``results``: all twelve batch results over ``--readings`` (Parquet), as
  Parquet tables and CSV folders;
* ``topic_reading_stream``: decode the input topic into a readings table;
* ``stream_queries``: the three queries as streams over the input topic,
  results as CSV (and JSON messages with ``--publish``: to Kafka output
  topics when ``--servers`` is given, else to Parquet files per topic); with
  ``--readings-table`` they read the table ``topic_reading_stream`` appends
  to, so each message is decoded once for all nine streams;
* ``drive_status``: keep the current status of every drive on the input topic
  in one CSV;
* ``distinct_readings``: keep a table that holds every reading of the input
  topic once;
* ``backfill``: load the reading CSV files in ``--raw`` into the table
  ``--readings``, kept by day;
* ``csv_ingest``: append cleaned readings of CSV files landing in ``--landing``.

The input topic is Kafka (``--servers``, ``--topic``, ``--starting-offsets``)
or a folder of topic message files (``--topic-folder``). One micro-batch takes
at most ``--max-offsets-per-trigger`` messages or ``--files-per-trigger`` files.
"""

from __future__ import annotations

import argparse
import os
import time

from drivewatch.session import build_session, file_system

STOP_PREFIX = "stop-requested-"


def _stop_dir(work: str, name: str) -> str:
    return os.path.join(work, name, "control")


def _stop_requested(spark, work: str, name: str, since_ms: int) -> bool:
    """True when ``stop`` was called for this job after it started."""
    files, folder = file_system(spark, _stop_dir(work, name))
    if not files.exists(folder):
        return False
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return any(int(n[len(STOP_PREFIX):]) >= since_ms for n in names if n.startswith(STOP_PREFIX))


def _messages(spark, args):
    from drivewatch.sources.kafka import stream_kafka, stream_topic_files

    if args.servers:
        return stream_kafka(
            spark, args.servers, args.topic, args.starting_offsets, args.group_prefix, args.max_offsets_per_trigger
        )
    return stream_topic_files(spark, args.topic_folder, args.topic_glob, args.files_per_trigger)


def _wait(spark, queries, work: str, name: str, poll_seconds: float = 5.0) -> None:
    started_ms = int(time.time() * 1000)
    while any(q.isActive for q in queries):
        if _stop_requested(spark, work, name, started_ms):
            for q in queries:
                q.stop()
            break
        time.sleep(poll_seconds)
    for q in queries:
        if q.exception() is not None:
            raise SystemExit(f"{q.name} failed: {q.exception()}")


def start(args) -> None:
    spark = build_session(app_name=f"drivewatch-{args.name}")
    folder = os.path.join(args.work, args.name)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    if args.name == "clean":
        from drivewatch.plans.exploration import explore_and_clean
        from drivewatch.sources.files import scan_csv, scan_parquet

        raw = scan_parquet(spark, args.raw) if args.raw_format == "parquet" else scan_csv(spark, args.raw, multi_line=not args.split_files)
        explore_and_clean(raw, folder)
    elif args.name == "results":
        from drivewatch.plans.results import all_results
        from drivewatch.sinks.files import write_csv

        readings = spark.read.parquet(args.readings)
        for query, rows in all_results(readings, f"{folder}/families").items():
            rows.write.mode("overwrite").parquet(f"{folder}/tables/{query}")
            write_csv(spark.read.parquet(f"{folder}/tables/{query}"), f"{folder}/csv/{query}")
    elif args.name == "topic_reading_stream":
        from drivewatch.streaming.readings import start_reading_table

        query = start_reading_table(_messages(spark, args), f"{folder}/readings", f"{folder}/checkpoint", trigger)
        _wait(spark, [query], args.work, args.name)
    elif args.name == "stream_queries":
        from drivewatch.streaming.jobs import run_query_streams
        from drivewatch.streaming.readings import reading_stream, readings_table_stream
        from drivewatch.streaming.results import QUERY_SIZES

        if args.readings_table:
            def readings_for():
                return readings_table_stream(spark, args.readings_table, args.files_per_trigger)
        else:
            def readings_for():
                return reading_stream(_messages(spark, args), None)

        handles = []
        for query in QUERY_SIZES:
            handles += run_query_streams(
                readings_for,
                query,
                folder,
                delay=args.delay,
                topic_folder=f"{folder}/topics" if args.publish and not args.servers else None,
                kafka_servers=args.servers if args.publish else None,
                trigger=trigger,
            )
        _wait(spark, [h.handle for h in handles], args.work, args.name)
    elif args.name == "drive_status":
        from drivewatch.streaming.drives import start_drive_status
        from drivewatch.streaming.readings import reading_stream

        readings = reading_stream(_messages(spark, args), None)
        query = start_drive_status(readings, f"{folder}/status", f"{folder}/checkpoint", trigger)
        _wait(spark, [query], args.work, args.name)
    elif args.name == "reporting_periods":
        from drivewatch.streaming.periods import start_reporting_periods
        from drivewatch.streaming.readings import reading_stream

        readings = reading_stream(_messages(spark, args), None)
        query = start_reporting_periods(readings, folder, f"{folder}/checkpoint", args.silence_hours, trigger=trigger)
        _wait(spark, [query], args.work, args.name)
    elif args.name == "failure_histories":
        from drivewatch.streaming.histories import start_failure_histories
        from drivewatch.streaming.readings import reading_stream

        readings = reading_stream(_messages(spark, args), None)
        query = start_failure_histories(readings, folder, f"{folder}/checkpoint", trigger=trigger)
        _wait(spark, [query], args.work, args.name)
    elif args.name == "distinct_readings":
        from drivewatch.streaming.distinct import start_distinct_readings
        from drivewatch.streaming.readings import reading_stream

        readings = reading_stream(_messages(spark, args), None)
        query = start_distinct_readings(readings, folder, f"{folder}/checkpoint", trigger)
        _wait(spark, [query], args.work, args.name)
    elif args.name == "backfill":
        from drivewatch.plans.backfill import backfill_readings

        backfill_readings(spark, args.raw, args.readings, multi_line=not args.split_files)
    elif args.name == "csv_ingest":
        from drivewatch.streaming.ingest import start_csv_ingest

        query = start_csv_ingest(
            spark, args.landing, f"{folder}/readings", f"{folder}/checkpoint", args.files_per_trigger, trigger, not args.split_files
        )
        _wait(spark, [query], args.work, args.name)
    else:
        raise SystemExit(f"unknown job {args.name}")
    return spark


def stop(args) -> None:
    request = os.path.join(_stop_dir(args.work, args.name), f"{STOP_PREFIX}{int(time.time() * 1000)}")
    files, path = file_system(build_session(app_name=f"drivewatch-stop-{args.name}"), request)
    files.create(path).close()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="drivewatch", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("start")
    s.add_argument("name")
    s.add_argument("--work", required=True)
    s.add_argument("--raw")
    s.add_argument("--raw-format", default="csv", choices=["csv", "parquet"])
    s.add_argument(
        "--split-files",
        action="store_true",
        help="let several tasks read one CSV file; for files without line breaks inside quoted fields",
    )
    s.add_argument("--readings")
    s.add_argument(
        "--readings-table",
        help="stream_queries: read the decoded readings table of topic_reading_stream instead of the topic",
    )
    s.add_argument("--landing")
    s.add_argument("--servers")
    s.add_argument("--topic", default="disk-readings")
    s.add_argument("--starting-offsets", default="latest")
    s.add_argument("--group-prefix", default="drivewatch")
    s.add_argument("--max-offsets-per-trigger", type=int, default=1_000_000)
    s.add_argument("--topic-folder")
    s.add_argument("--topic-glob", help="only files of the topic folder matching this name pattern")
    s.add_argument("--files-per-trigger", type=int, default=1)
    s.add_argument("--delay", default="0 seconds")
    s.add_argument("--trigger", default="30 seconds")
    s.add_argument("--silence-hours", type=float, default=24.0, help="how long a drive may be silent without an alert")
    s.add_argument("--once", action="store_true")
    s.add_argument("--publish", action="store_true")
    t = sub.add_parser("stop")
    t.add_argument("name")
    t.add_argument("--work", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.command == "start":
        start(args).stop()
    else:
        stop(args)


if __name__ == "__main__":
    main()
