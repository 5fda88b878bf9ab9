"""Which drives are likely to fail soon.

Readings are summed up per drive and period, a period being as long as the
horizon of the forecast and counted back from the cutoff: period 0 ends at the
cutoff, period 1 where period 0 begins. What a drive showed in one period is
an example of whether it failed in the next, so the past gives the model its
examples, and the latest period of a drive still running gives its risk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivewatch.plans.attributes import attribute_readings
from drivewatch.schemas import ATTRIBUTE_COLUMNS
from drivewatch.session import run_folder
from drivewatch.sources.files import read_table

CUTOFF = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 7

# Weight of the two neutral examples that keep the model defined when the past holds no failure.
NEUTRAL_WEIGHT = 0.001


def drive_periods(readings: DataFrame, cutoff: dt.datetime = CUTOFF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per drive and period: whether it failed, and the largest value of each attribute.

    Period -1 is the horizon itself; later readings are left out.
    """
    length = F.lit(horizon_days * 86_400_000_000)
    before_cutoff = F.unix_micros(F.lit(cutoff)) - F.unix_micros("date") - 1
    period = ((before_cutoff - F.pmod(before_cutoff, length)) / length).cast("int").alias("period")
    return readings.select("*", period).where("period >= -1").groupBy("serial_number", "period").agg(
        F.max("failure").alias("failed"), *[F.max(c).alias(c) for c in ATTRIBUTE_COLUMNS]
    )


def with_outcomes(periods: DataFrame) -> DataFrame:
    """The periods before the cutoff of drives that had not failed by their end, with what came next.

    ``failed_next`` is 1 if the drive failed in the period that follows, and is
    what the model learns from. ``latest`` marks a drive's last period before
    the cutoff, and only there ``failed_later`` tells of the horizon.
    """
    in_time = Window.partitionBy("serial_number").orderBy(F.desc("period"))
    following, failed = F.lead("period").over(in_time), F.lead("failed").over(in_time)
    latest = F.coalesce(following < 0, F.lit(True))
    known_by_cutoff = (F.col("period") > 0) & (following == F.col("period") - 1)
    return (
        periods.withColumns(
            {
                "latest": latest,
                "failed_next": F.coalesce(F.when(known_by_cutoff, failed), F.lit(0)),
                "failed_later": F.coalesce(F.when(following < 0, failed), F.lit(0)),
                "failed_so_far": F.max("failed").over(in_time.rowsBetween(Window.unboundedPreceding, 0)),
            }
        )
        .where("period >= 0 AND failed_so_far = 0")
        .drop("failed", "failed_so_far")
    )


def with_features(periods: DataFrame) -> DataFrame:
    """Add ``features``: each attribute on a logarithmic scale, and whether it is missing."""
    columns = {}
    for c in ATTRIBUTE_COLUMNS:
        columns[f"{c}_size"] = F.coalesce(F.signum(c) * F.log1p(F.abs(c)), F.lit(0.0))
        columns[f"{c}_missing"] = F.col(c).isNull().cast("double")
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    return assembler.transform(periods.withColumns(columns)).drop(*columns)


def train_failure_model(outcomes: DataFrame) -> LogisticRegressionModel:
    """Learn the chance of a failure in the next period from periods whose next one ended by the cutoff."""
    past = outcomes.where("period >= 1").select("failed_next", *ATTRIBUTE_COLUMNS, F.lit(1.0).alias("weight"))
    neutral = outcomes.sparkSession.range(2).select(
        F.col("id").cast("int").alias("failed_next"),
        *[F.lit(None).cast("double").alias(c) for c in ATTRIBUTE_COLUMNS],
        F.lit(NEUTRAL_WEIGHT).alias("weight"),
    )
    learner = LogisticRegression(labelCol="failed_next", weightCol="weight", regParam=0.01, maxIter=50)
    return learner.fit(with_features(past.unionByName(neutral)))


def score_drives(outcomes: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Each drive still running at the cutoff, whether it failed within the horizon, and its learned risk."""
    scored = model.transform(with_features(outcomes.where("latest")))
    risk = vector_to_array("probability")[1].alias("risk")
    return scored.select("serial_number", "failed_later", risk)


def failure_risk(
    raw: DataFrame, folder: str, cutoff: dt.datetime = CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Learn from raw readings before ``cutoff``, store the model in ``{folder}/model`` and score all running drives.

    The drives' periods are written to ``{folder}/periods`` first, since
    training goes over them many times.
    """
    spark = raw.sparkSession
    drive_periods(attribute_readings(raw), cutoff, horizon_days).write.mode("overwrite").parquet(f"{folder}/periods")
    outcomes = with_outcomes(spark.read.parquet(f"{folder}/periods"))
    train_failure_model(outcomes).write().overwrite().save(f"{folder}/model")
    return score_drives(outcomes, LogisticRegressionModel.load(f"{folder}/model"))


def drive_failure_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk of failing within a week of every drive in the raw readings table."""
    return failure_risk(read_table(spark, tables_dir, "smart_raw"), run_folder(spark, "drive_failure_risk"))
