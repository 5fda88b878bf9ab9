"""The cleaning steps applied one by one agree with the fused cleaning and
its step counts, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from drivewatch.functions import safe_cast
from drivewatch.operators import cleaning
from drivewatch.sources.files import read_table
from tests.compare import spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stepwise_equals_fused(spark, tables):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables), "smart_raw")
    stepwise = cleaning.clean_readings_stepwise(raw)
    assert spark_rows(stepwise) == spark_rows(cleaning.clean_readings(raw))
    counts = [r["rows_left"] for r in cleaning.cleaning_step_counts(raw).orderBy("step_no").collect()]
    narrowed = cleaning.narrow_readings(raw)
    s1 = cleaning.drop_incomplete(narrowed)
    s2 = cleaning.drop_header_rows(s1)
    s3 = cleaning.drop_bad_timestamps(s2)
    assert counts == [raw.count(), s1.count(), s2.count(), s3.count(), stepwise.count()]


def test_cleaning_parses_each_date_once(spark, sf001):
    readings = cleaning.clean_readings(read_table(spark, sf001, "smart_raw"))
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 1


def test_range_and_failures(spark, sf001):
    typed = read_table(spark, sf001, "smart_typed")
    assert cleaning.vault_range(typed, 1000, 1020).where(~F.col("vault_id").between(1000, 1020)).count() == 0
    assert cleaning.failed_readings(typed).where(F.col("failure") != 1).count() == 0


def test_safe_cast(spark):
    # Texts made up for the test.
    df = spark.createDataFrame([("0",), ("1",), ("7",), ("x",), ("2.5",)], "v string")
    rows = df.select(
        safe_cast("v", "boolean"), safe_cast("v", "int"), safe_cast("v", "double"), safe_cast("v", "string")
    ).collect()
    assert [tuple(r) for r in rows] == [
        (False, 0, 0.0, "0"),
        (True, 1, 1.0, "1"),
        (True, 7, 7.0, "7"),
        (None, None, None, "x"),
        (None, None, 2.5, "2.5"),
    ]
