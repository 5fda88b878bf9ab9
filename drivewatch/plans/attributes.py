"""S.M.A.R.T. attributes of drives that failed, next to those of drives that did not.

All 34 attributes of the cleaned raw readings are compared per drive model, to
find those that warn of a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.functions.parsing import parse_finite_double
from drivewatch.operators.cleaning import typed_columns, with_checks
from drivewatch.plans.exploration import CHECKED_RAW_SQL
from drivewatch.schemas import ATTRIBUTE_COLUMNS, IDENTITY_COLUMNS
from drivewatch.sources.files import read_table
from drivewatch.sources.messages import FIELD_SPACE


def attribute_readings(raw: DataFrame) -> DataFrame:
    """Raw readings that pass cleaning: typed identity columns and all attributes as doubles.

    An attribute that is not a finite number is null.
    """
    passed = with_checks(raw).where(F.col("reason").isNull())
    identity = typed_columns()[: len(IDENTITY_COLUMNS)]
    return passed.select(*identity, *[parse_finite_double(c).alias(c) for c in ATTRIBUTE_COLUMNS])


def failure_contrast(readings: DataFrame) -> DataFrame:
    """Per model and attribute, the mean over failed drives and over healthy ones.

    A drive is a model (white space at its ends ignored) and a serial number,
    and counts once, with its largest value. Attributes that no drive of a
    model reports give no row.
    """
    model = F.btrim("model", F.lit(FIELD_SPACE)).alias("model")
    drives = readings.groupBy(model, "serial_number").agg(
        F.max("failure").alias("failed"), *[F.max(c).alias(c) for c in ATTRIBUTE_COLUMNS]
    )
    values = drives.unpivot(["model", "failed"], ATTRIBUTE_COLUMNS, "attribute", "value").where("value IS NOT NULL")
    failed = F.col("failed") == 1
    return values.groupBy("model", "attribute").agg(
        F.count_if(failed).alias("failed_drives"),
        F.count_if(~failed).alias("healthy_drives"),
        F.avg(F.when(failed, F.col("value"))).alias("failed_mean"),
        F.avg(F.when(~failed, F.col("value"))).alias("healthy_mean"),
    )


def attribute_failure_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attributes of failed and healthy drives in the raw readings table."""
    return failure_contrast(attribute_readings(read_table(spark, tables_dir, "smart_raw")))


# Means over failed and healthy drives per model and attribute, for DuckDB over the smart_raw view.
ATTRIBUTE_FAILURE_CONTRAST_SQL = r"""
WITH kept AS (SELECT * FROM ({checked}) k WHERE reason IS NULL),
texts AS (
  UNPIVOT (SELECT trim(t_model, ' ' || chr(9) || chr(10) || chr(13)) AS drive_model, t_serial, c_failure, {attributes} FROM kept)
  ON {attributes} INTO NAME attribute VALUE txt
),
numbers AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 THEN try_cast(trim(txt) AS DOUBLE) END AS number
  FROM texts
),
failed AS (
  SELECT trim(t_model, ' ' || chr(9) || chr(10) || chr(13)) AS drive_model, t_serial, max(c_failure) AS failed FROM kept GROUP BY ALL
),
drives AS (
  SELECT drive_model, t_serial, attribute, max(number) AS v
  FROM numbers WHERE isfinite(number) GROUP BY ALL
)
SELECT drive_model AS model, attribute,
       count(*) FILTER (WHERE failed = 1) AS failed_drives, count(*) FILTER (WHERE failed = 0) AS healthy_drives,
       avg(v) FILTER (WHERE failed = 1) AS failed_mean, avg(v) FILTER (WHERE failed = 0) AS healthy_mean
FROM drives JOIN failed USING (drive_model, t_serial) GROUP BY ALL
""".replace("{checked}", CHECKED_RAW_SQL).replace("{attributes}", ", ".join(ATTRIBUTE_COLUMNS))
