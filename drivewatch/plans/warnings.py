"""Early warnings of failures: what drives reported before they failed, and whose error counters grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivewatch.functions.scalars import event_day
from drivewatch.operators.cleaning import clean_readings
from drivewatch.operators.running import running_totals
from drivewatch.plans.attributes import attribute_readings
from drivewatch.plans.exploration import CHECKED_RAW_SQL
from drivewatch.schemas import ATTRIBUTE_COLUMNS
from drivewatch.session import cut_lineage
from drivewatch.sources.files import read_table

LEAD_HOURS = 24

ERROR_COUNTERS = [
    "s5_reallocated_sector_count",
    "s187_reported_uncorrectable_errors",
    "s188_command_timeout",
    "s197_current_pending_sector",
    "s198_offline_uncorrectable",
]


def readings_before_failure(raw: DataFrame, lead_hours: int = LEAD_HOURS) -> DataFrame:
    """Per drive and failure, the attributes it last reported at least ``lead_hours`` before.

    ``read_at`` says when. Of several readings at that time each attribute takes
    its largest value. A failure without an earlier reading keeps its row, with
    nulls. Only drives that failed are read in full.
    """
    failures = clean_readings(raw.where("failure = '1'")).select("serial_number", F.col("date").alias("failed_at")).distinct()
    failures = cut_lineage(failures)
    of_failed = raw.join(failures.select("serial_number").distinct(), "serial_number", "left_semi")
    by_time = attribute_readings(of_failed).groupBy("serial_number", "date").agg(*[F.max(c).alias(c) for c in ATTRIBUTE_COLUMNS])
    by_time = cut_lineage(by_time)

    # A failure looks back from lead_hours before it, as one more time among those of the drive's readings.
    nothing = F.lit(None).cast("timestamp")
    times = by_time.select("serial_number", F.col("date").alias("at"), F.col("date").alias("read"), nothing.alias("failed_at"))
    looks = failures.select("serial_number", (F.col("failed_at") - F.expr(f"INTERVAL {int(lead_hours)} HOURS")).alias("at"), nothing.alias("read"), "failed_at")
    last = running_totals(times.unionByName(looks), ["serial_number"], "at", event_day("at"), {"read_at": (F.max, "read")})
    found = last.where("failed_at IS NOT NULL").select("serial_number", "failed_at", "read_at")
    return found.join(by_time.withColumnRenamed("date", "read_at"), ["serial_number", "read_at"], "left").select(
        "serial_number", "failed_at", "read_at", *ATTRIBUTE_COLUMNS
    )


def rising_counters(readings: DataFrame, counters: list[str] = ERROR_COUNTERS) -> DataFrame:
    """Per drive and counter that ever rose: by how much in all, on how many days, when last, and its last value.

    A drive's value on a day is the largest one it reported. A fall, as after a
    reset, takes nothing away. ``readings`` are those of ``attribute_readings``.
    """
    by_day = readings.groupBy("serial_number", event_day("date").alias("day")).agg(
        F.max("failure").alias("failed"), *[F.max(c).alias(c) for c in counters]
    )
    by_day = by_day.withColumn("failed", F.max("failed").over(Window.partitionBy("serial_number")))
    values = by_day.unpivot(["serial_number", "day", "failed"], counters, "counter", "value").where("value IS NOT NULL")
    before = F.lag("value").over(Window.partitionBy("serial_number", "counter").orderBy("day"))
    rise = F.when(F.col("value") > before, F.col("value") - before)
    return (
        values.withColumn("rise", rise)
        .groupBy("serial_number", "counter")
        .agg(
            F.sum("rise").alias("increase"),
            F.count("rise").alias("rises"),
            F.max(F.when(F.col("rise").isNotNull(), F.col("day"))).alias("last_rise"),
            F.max_by("value", "day").alias("last_value"),
            F.max("failed").alias("failed"),
        )
        .where("rises > 0")
    )


def attributes_before_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every failed drive in the raw readings table reported a day before it failed."""
    return readings_before_failure(read_table(spark, tables_dir, "smart_raw"))


def rising_error_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drives in the raw readings table whose error counters grew."""
    return rising_counters(attribute_readings(read_table(spark, tables_dir, "smart_raw")))


def _number_sql(column: str) -> str:
    text = f"regexp_full_match({column}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')"
    number = f"CASE WHEN {text} THEN try_cast(trim({column}) AS DOUBLE) END"
    return f"max({number}) FILTER (WHERE isfinite({number})) AS {column}"


# Attributes last read a day before each failure, for DuckDB over the smart_raw view.
ATTRIBUTES_BEFORE_FAILURE_SQL = f"""
WITH kept AS (SELECT * FROM ({CHECKED_RAW_SQL}) k WHERE reason IS NULL),
failures AS (SELECT DISTINCT t_serial, c_date AS failed_at FROM kept WHERE c_failure = 1),
found AS (
  SELECT t_serial, failed_at, (SELECT max(c_date) FROM kept k WHERE k.t_serial = f.t_serial
                               AND c_date <= failed_at - INTERVAL 24 HOUR) AS read_at
  FROM failures f
)
SELECT f.t_serial AS serial_number, failed_at, read_at, {', '.join(map(_number_sql, ATTRIBUTE_COLUMNS))}
FROM found f LEFT JOIN kept k ON k.t_serial = f.t_serial AND k.c_date = read_at GROUP BY ALL
"""

# Error counters that grew, per drive, for DuckDB over the smart_raw view.
RISING_ERROR_COUNTERS_SQL = f"""
WITH kept AS (SELECT * FROM ({CHECKED_RAW_SQL}) k WHERE reason IS NULL),
days AS (
  SELECT t_serial, CAST(c_date AS DATE) AS d, {', '.join(map(_number_sql, ERROR_COUNTERS))} FROM kept GROUP BY t_serial, d
),
vals AS (UNPIVOT days ON {', '.join(ERROR_COUNTERS)} INTO NAME counter VALUE v),
steps AS (SELECT *, v - lag(v) OVER (PARTITION BY t_serial, counter ORDER BY d) AS rise FROM vals),
failed AS (SELECT t_serial, max(c_failure) AS failed FROM kept GROUP BY ALL)
SELECT t_serial AS serial_number, counter, sum(rise) FILTER (WHERE rise > 0) AS increase, count(*) FILTER (WHERE rise > 0) AS rises,
       max(d) FILTER (WHERE rise > 0) AS last_rise, max_by(v, d) AS last_value, any_value(failed) AS failed
FROM steps JOIN failed USING (t_serial) GROUP BY t_serial, counter HAVING count(*) FILTER (WHERE rise > 0) > 0
"""
