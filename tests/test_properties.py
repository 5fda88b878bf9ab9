"""Properties over generated readings: results ignore row order and
partitioning, quartiles are ordered, and cleaning leaves clean data unchanged.
All readings are generated for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drivewatch.operators.cleaning import clean_readings
from drivewatch.plans.failures import top_failing_vaults
from drivewatch.plans.power_on_hours import power_on_hours_quartiles
from drivewatch.plans.temperature import vault_temperature
from drivewatch.schemas import RAW_COLUMNS, READING_SCHEMA
from tests.compare import spark_rows

BASE = dt.datetime(2026, 3, 1)

reading = st.tuples(
    st.integers(min_value=0, max_value=6 * 86400 * 1_000_000),
    st.sampled_from(["S1", "S2", "S3", "S-4", "s5 "]),
    st.sampled_from(["MA", "MB", "MA ", "unknown"]),
    st.sampled_from([0, 0, 0, 1]),
    st.integers(min_value=995, max_value=1125),
    st.one_of(st.integers(min_value=-1, max_value=70000).map(float), st.just(4512.5), st.just(4.29e9)),
    st.one_of(st.none(), st.integers(min_value=-1, max_value=127)),
)


def _frame(spark, rows):
    data = [(BASE + dt.timedelta(microseconds=us), s, m, f, v, h, t) for us, s, m, f, v, h, t in rows]
    return spark.createDataFrame(data, READING_SCHEMA)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=60), parts=st.integers(min_value=1, max_value=7))
def test_results_ignore_partitioning(spark, rows, parts):
    one = _frame(spark, rows).coalesce(1)
    many = _frame(spark, list(reversed(rows))).repartition(parts)
    for size in ("1d", "3d", None):
        assert spark_rows(vault_temperature(one, size)) == spark_rows(vault_temperature(many, size))
        assert spark_rows(top_failing_vaults(one, size)) == spark_rows(top_failing_vaults(many, size))
    for size in ("30m", "1d"):
        a = power_on_hours_quartiles(one, size, lo=995, hi=1125)
        b = power_on_hours_quartiles(many, size, lo=995, hi=1125)
        assert spark_rows(a) == spark_rows(b)
        bad = a.where(
            ~((F.col("min_hours") <= F.col("p25")) & (F.col("p25") <= F.col("p50"))
              & (F.col("p50") <= F.col("p75")) & (F.col("p75") <= F.col("max_hours")))
        )
        assert bad.count() == 0


def _as_raw_text(typed):
    text = {
        "date": F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        "serial_number": F.col("serial_number"),
        "model": F.col("model"),
        "failure": F.col("failure").cast("string"),
        "vault_id": F.col("vault_id").cast("string"),
        "s9_power_on_hours": F.col("s9_power_on_hours").cast("string"),
        "s194_temperature_celsius": F.concat(F.col("s194_temperature_celsius").cast("string"), F.lit(".0")),
    }
    return typed.select(*[text.get(c, F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS])


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=40))
def test_cleaning_keeps_clean_readings(spark, rows):
    typed = _frame(spark, rows)
    assert spark_rows(clean_readings(_as_raw_text(typed))) == spark_rows(typed)
