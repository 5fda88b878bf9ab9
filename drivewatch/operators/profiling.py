"""Profiling raw and typed readings.

Each profile is one aggregation over one scan, however many columns it
covers: per-column counts are computed side by side and then unpivoted into
rows, so the work is a single map-side partial aggregate and a tiny merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewatch.functions.parsing import blank_to_null, is_finite, parse_finite_double, parse_int32
from drivewatch.functions.scalars import has_fraction, has_hyphen
from drivewatch.operators.cleaning import (
    HEADER_MARK,
    drop_header_rows,
    drop_incomplete,
    is_header_row,
    typed_values,
    with_checks,
)
from drivewatch.schemas import READING_COLUMNS, READING_SCHEMA


def _missing_text(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def _unpivot(counts: DataFrame, rows: list[tuple], columns: str) -> DataFrame:
    """Turn one wide row into ``len(rows)`` rows with ``stack``."""
    body = ", ".join(", ".join(str(v) for v in row) for row in rows)
    return counts.selectExpr(f"stack({len(rows)}, {body}) AS ({columns})")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column (null or empty text), one row per column.

    White space and texts such as ``NA`` are values, not missing.
    """
    columns = list(columns or df.columns)
    aggs = [F.count_if(_missing_text(c)).alias(f"n{i}") for i, c in enumerate(columns)]
    rows = [(_sql_text(c), i + 1, f"n{i}") for i, c in enumerate(columns)]
    return _unpivot(df.agg(*aggs), rows, "column_name, position, null_count").select(
        "column_name",
        F.col("position").cast("int"),
        F.col("null_count").cast("bigint"),
    )


def header_row_count(df: DataFrame) -> DataFrame:
    """Rows whose vault_id is exactly the text ``vault_id``."""
    return df.agg(F.count_if(F.col("vault_id") == F.lit(HEADER_MARK)).alias("header_rows"))


def hyphenated_serial_count(df: DataFrame) -> DataFrame:
    """Rows whose serial number contains ``-``; null serials do not count."""
    return df.agg(F.count_if(has_hyphen("serial_number")).alias("hyphenated_serials"))


def low_hours_count(readings: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Typed readings with power-on hours strictly below ``threshold``."""
    return readings.agg(
        F.count_if(F.col("s9_power_on_hours") < F.lit(float(threshold))).alias("low_hours")
    )


def table_profile(readings: DataFrame) -> DataFrame:
    """Each typed column's SQL type, with the table's row and cell counts."""
    columns = [c for c in READING_COLUMNS if c in readings.columns]
    total = readings.agg(F.count(F.lit(1)).alias("n_rows"))
    rows = [
        (_sql_text(c), i + 1, _sql_text(type_name(readings.schema[c].dataType)))
        for i, c in enumerate(columns)
    ]
    listed = _unpivot(total, [r + ("n_rows",) for r in rows], "column_name, position, data_type, n_rows")
    return listed.select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") * F.lit(len(columns))).cast("bigint").alias("n_cells"),
    )


def type_name(data_type: T.DataType) -> str:
    names = {
        T.TimestampType: "TIMESTAMP",
        T.StringType: "STRING",
        T.IntegerType: "INT",
        T.LongType: "BIGINT",
        T.DoubleType: "DOUBLE",
        T.BooleanType: "BOOLEAN",
        T.DateType: "DATE",
    }
    return names.get(type(data_type), data_type.simpleString().upper())


def cleaning_profile(raw: DataFrame) -> DataFrame:
    """Null counts, row counts and header rows of the reading columns, before
    (stage ``raw``) and after (stage ``clean``) cleaning, from one scan."""
    checked = with_checks(raw)
    clean = F.col("reason").isNull()
    aggs = [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(is_header_row("vault_id")).alias("raw_headers"),
    ]
    for i, c in enumerate(READING_COLUMNS):
        aggs.append(F.count_if(_missing_text(c)).alias(f"raw_{i}"))
        aggs.append(F.count_if(clean & F.col(f"_typed_{c}").isNull()).alias(f"clean_{i}"))
    rows = []
    for i, c in enumerate(READING_COLUMNS):
        rows.append(("'raw'", _sql_text(c), "raw_rows", f"raw_{i}", "raw_headers"))
    for i, c in enumerate(READING_COLUMNS):
        rows.append(("'clean'", _sql_text(c), "clean_rows", f"clean_{i}", "0L"))
    return _unpivot(
        checked.agg(*aggs), rows, "stage, column_name, n_rows, null_count, header_rows"
    ).select(
        "stage",
        "column_name",
        F.col("n_rows").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("header_rows").cast("bigint"),
    )


def non_integer_values(raw: DataFrame, column: str = "vault_id") -> DataFrame:
    """Distinct texts of ``column`` that are not 32-bit integers, with their counts.

    Only rows that pass the completeness and header checks are examined;
    texts are compared exactly.
    """
    bad = drop_header_rows(drop_incomplete(raw)).where(parse_int32(F.col(column)).isNull())
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))


def fractional_values(readings: DataFrame, column: str = "s9_power_on_hours") -> DataFrame:
    """Typed readings whose ``column`` has a non-zero fractional part."""
    return readings.where(has_fraction(column))


def unparseable_event_times(raw: DataFrame) -> DataFrame:
    """Distinct present date texts that do not parse, with how often each occurs."""
    text = blank_to_null("date")
    dates = raw.select(text.alias("value")).where(F.col("value").isNotNull())
    typed = typed_values({c: F.lit(None) for c in READING_COLUMNS} | {"date": F.col("value")})
    bad = dates.where(typed["date"].isNull())
    return bad.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows"))


def cast_failure_counts(raw: DataFrame) -> DataFrame:
    """Per typed column, present raw values and those failing their cast.

    Repeated header rows are left out. Serial number and model are never bad;
    a temperature is bad when it is not a finite number.
    """
    rows_in = raw.where(~is_header_row("vault_id"))
    text = {c: blank_to_null(c) for c in READING_COLUMNS}
    typed = typed_values(text)
    aggs = []
    table = []
    for i, c in enumerate(READING_COLUMNS):
        present = text[c].isNotNull()
        if c in ("serial_number", "model"):
            bad = F.lit(False)
        elif c == "s194_temperature_celsius":
            bad = present & parse_finite_double(text[c]).isNull()
        else:
            bad = present & typed[c].isNull()
        aggs.append(F.count_if(present).alias(f"p{i}"))
        aggs.append(F.count_if(bad).alias(f"b{i}"))
        table.append((_sql_text(c), f"p{i}", f"b{i}"))
    return _unpivot(rows_in.agg(*aggs), table, "column_name, present, bad").select(
        "column_name", F.col("present").cast("bigint"), F.col("bad").cast("bigint")
    )


def validation_rules() -> list[tuple[str, Column]]:
    """Validation rules of the typed reading table, in report order."""
    return [
        ("date_null", F.col("date").isNull()),
        ("serial_number_null", F.col("serial_number").isNull()),
        ("model_null", F.col("model").isNull()),
        ("failure_null", F.col("failure").isNull()),
        ("vault_id_null", F.col("vault_id").isNull()),
        ("hours_null", F.col("s9_power_on_hours").isNull()),
        ("failure_not_0_1", F.col("failure").isNotNull() & ~F.col("failure").isin(0, 1)),
        (
            "hours_not_finite",
            F.col("s9_power_on_hours").isNotNull() & ~is_finite("s9_power_on_hours"),
        ),
    ]


def check_reading_schema(readings: DataFrame) -> None:
    """Raise ``ValueError`` when a typed reading column is missing or has another type."""
    for field in READING_SCHEMA.fields:
        if field.name not in readings.columns:
            raise ValueError(f"typed readings lack column {field.name}")
        actual = readings.schema[field.name].dataType
        if actual != field.dataType:
            raise ValueError(
                f"column {field.name} is {actual.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def typed_readings_validation(readings: DataFrame) -> DataFrame:
    """Rows breaking each rule of the typed reading table; fails on a wrong schema."""
    check_reading_schema(readings)
    rules = validation_rules()
    aggs = [F.count_if(cond).alias(f"v{i}") for i, (_, cond) in enumerate(rules)]
    rows = [(_sql_text(name), f"v{i}") for i, (name, _) in enumerate(rules)]
    return _unpivot(readings.agg(*aggs), rows, "rule, violations").select(
        "rule", F.col("violations").cast("bigint")
    )
