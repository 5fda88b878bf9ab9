"""How long drives live, by power-on hours, and how many will fail soon.

Most drives are still running when they are counted, and many were old when
they were first seen. Each drive therefore counts only for the hours in which it
was observed: it enters at its first reading and leaves when it fails or with
its last one. This is the product-limit (Kaplan-Meier) estimate of survival and
the Nelson-Aalen estimate of the cumulative hazard, with late entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.functions.parsing import is_finite
from drivewatch.operators.running import running_totals
from drivewatch.session import cut_lineage
from drivewatch.sources.files import read_table
from drivewatch.sources.messages import FIELD_SPACE

HORIZON_HOURS = 720.0
# Running totals sort the distinct hours of a model in stretches of this length.
STRETCH_HOURS = 1000


def _stretch():
    return F.floor(F.col("hours") / STRETCH_HOURS)


def drive_lives(readings: DataFrame) -> DataFrame:
    """Per model and serial number: the hours at which the drive entered and left, and whether it left by failing."""
    hours = F.col("s9_power_on_hours")
    return readings.where(is_finite(hours)).groupBy(F.btrim("model", F.lit(FIELD_SPACE)).alias("model"), "serial_number").agg(
        F.min(hours).alias("entered"),
        F.coalesce(F.min(F.when(F.col("failure") == 1, hours)), F.max(hours)).alias("left"),
        F.max("failure").alias("failed"),
    )


def survival_curve(lives: DataFrame) -> DataFrame:
    """Per model and number of hours at which drives fail: failures, drives at risk, survival and cumulative hazard."""
    comes = F.struct(F.col("entered").alias("hours"), F.lit(1).alias("came"), F.lit(0).alias("went"), F.lit(0).alias("failures"))
    goes = F.struct(F.col("left").alias("hours"), F.lit(0).alias("came"), F.lit(1).alias("went"), F.col("failed").alias("failures"))
    marks = lives.select("model", F.inline(F.array(comes, goes)))
    by_hours = marks.groupBy("model", "hours").agg(*[F.sum(c).alias(c) for c in ("came", "went", "failures")])
    counted = running_totals(by_hours, ["model"], "hours", _stretch(), {"entries": (F.sum, "came"), "exits": (F.sum, "went")})
    # Drives that leave at these very hours are still at risk.
    at_risk = F.col("entries") - F.col("exits") + F.col("went")
    steps = counted.where("failures > 0").select("model", "hours", "failures", at_risk.alias("at_risk"))
    chance = F.col("failures") / F.col("at_risk")
    steps = steps.withColumns({"chance": chance, "stays": 1 - chance})
    totals = {"survival": (F.product, "stays"), "cumulative_hazard": (F.sum, "chance")}
    return running_totals(steps, ["model"], "hours", _stretch(), totals).drop("chance", "stays")


def expected_failures(lives: DataFrame, curve: DataFrame, horizon_hours: float = HORIZON_HOURS) -> DataFrame:
    """Per model with running drives: their number, and how many should fail within ``horizon_hours`` more hours.

    A drive's chance follows from how much the cumulative hazard of its model
    rises between its age and the end of the horizon. Beyond the greatest age at
    which a drive failed nothing is known, and the hazard stays level.
    """
    ages = lives.where("failed = 0").groupBy("model", F.col("left").alias("age")).agg(F.count(F.lit(1)).alias("drives"))
    nothing = F.lit(0.0).alias("chance")
    points = ages.select("model", F.explode(F.array(F.col("age"), F.col("age") + horizon_hours)).alias("hours"), "age", "drives", nothing)
    steps = curve.select(
        "model", "hours", F.lit(None).cast("double").alias("age"), F.lit(0).cast("long").alias("drives"),
        (F.col("failures") / F.col("at_risk")).alias("chance"),
    )
    hazards = running_totals(points.unionByName(steps), ["model"], "hours", _stretch(), {"hazard": (F.sum, "chance")})
    rise = F.max("hazard") - F.min("hazard")
    by_age = hazards.where("age IS NOT NULL").groupBy("model", "age").agg(F.max("drives").alias("drives"), rise.alias("rise"))
    return by_age.groupBy("model").agg(
        F.sum("drives").alias("running_drives"), F.sum(F.col("drives") * -F.expm1(-F.col("rise"))).alias("expected_failures")
    )


def drive_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survival curve of every drive model in the typed readings table."""
    return survival_curve(drive_lives(read_table(spark, tables_dir, "smart_typed")))


def spare_drive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many drives of each model should fail within the next 30 days of power-on time."""
    lives = cut_lineage(drive_lives(read_table(spark, tables_dir, "smart_typed")))
    return expected_failures(lives, survival_curve(lives))


_LIVES_SQL = """
SELECT trim(model, ' ' || chr(9) || chr(10) || chr(13)) AS drive_model, serial_number, min(s9_power_on_hours) AS entered,
       coalesce(min(s9_power_on_hours) FILTER (WHERE failure = 1), max(s9_power_on_hours)) AS gone, max(failure) AS failed
FROM smart_typed WHERE isfinite(s9_power_on_hours) GROUP BY ALL
"""

# Survival per model and hours at which its drives fail, for DuckDB over the smart_typed view.
DRIVE_SURVIVAL_SQL = f"""
WITH lives AS ({_LIVES_SQL}),
steps AS (SELECT drive_model, gone AS hours, count(*) AS failures FROM lives WHERE failed = 1 GROUP BY ALL),
risks AS (
  SELECT s.drive_model, s.hours, any_value(failures) AS failures, count(*) AS at_risk
  FROM steps s JOIN lives l ON l.drive_model = s.drive_model AND entered <= hours AND hours <= gone GROUP BY ALL
)
SELECT drive_model AS model, hours, failures, at_risk, product(1 - failures / at_risk) OVER w AS survival,
       sum(failures / at_risk) OVER w AS cumulative_hazard
FROM risks WINDOW w AS (PARTITION BY drive_model ORDER BY hours)
"""

# Expected failures per model within 720 more hours, for DuckDB over the smart_typed view.
SPARE_DRIVE_FORECAST_SQL = f"""
WITH lives AS ({_LIVES_SQL}), curve AS ({DRIVE_SURVIVAL_SQL}),
hazards AS (
  SELECT drive_model, serial_number, coalesce(max(cumulative_hazard) FILTER (WHERE hours <= gone), 0) AS now,
         coalesce(max(cumulative_hazard) FILTER (WHERE hours <= gone + 720), 0) AS later
  FROM lives LEFT JOIN curve ON curve.model = drive_model WHERE failed = 0 GROUP BY ALL
)
SELECT drive_model AS model, count(*) AS running_drives, sum(1 - exp(now - later)) AS expected_failures FROM hazards GROUP BY ALL
"""
