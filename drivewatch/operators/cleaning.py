"""Cleaning raw reading text into typed readings.

A raw reading passes four checks, in order, and the first one it fails names
why it is rejected:

1. ``missing_field``: date, serial_number, model, failure, vault_id and
   s9_power_on_hours are present (empty text counts as missing);
2. ``header_row``: vault_id is not the text ``vault_id`` (a header line
   repeated inside the data);
3. ``bad_date``: the date parses (``functions.parse_event_time``);
4. ``bad_failure``, ``bad_vault_id``, ``bad_hours``: failure is 0 or 1,
   vault_id a 32-bit integer, power-on hours a finite number.

The temperature never rejects a row: it is the integer part of its numeric
value, or null. Every step is a stateless column expression, so batch and
streaming inputs share it, and one pass computes the checks, the typed
values and the reason together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivewatch.functions.parsing import (
    blank_to_null,
    integer_part,
    parse_event_time,
    parse_failure_flag,
    parse_finite_double,
    parse_int32,
)
from drivewatch.operators.stage import computed_once
from drivewatch.schemas import RAW_COLUMNS, READING_COLUMNS, REQUIRED_COLUMNS

# Rejection reasons, in the order the checks run.
REASONS = [
    "missing_field",
    "header_row",
    "bad_date",
    "bad_failure",
    "bad_vault_id",
    "bad_hours",
]

# Cleaning steps and the reasons each one removes, in order.
STEPS = [
    (0, "input", []),
    (1, "drop_incomplete", ["missing_field"]),
    (2, "drop_header_rows", ["header_row"]),
    (3, "drop_bad_timestamps", ["bad_date"]),
    (4, "cast", ["bad_failure", "bad_vault_id", "bad_hours"]),
]

HEADER_MARK = "vault_id"

_TYPED = "_typed"


def narrow_readings(raw: DataFrame, with_temperature: bool = True) -> DataFrame:
    """The reading fields chosen by name, still as text; empty text becomes null."""
    names = READING_COLUMNS if with_temperature else REQUIRED_COLUMNS
    return raw.select(*[blank_to_null(c).alias(c) for c in names])


def is_header_row(vault_id: Column | str = "vault_id") -> Column:
    """True where vault_id holds its own column name (null-safe)."""
    c = F.col(vault_id) if isinstance(vault_id, str) else vault_id
    return c.eqNullSafe(F.lit(HEADER_MARK))


def typed_values(text: dict[str, Column]) -> dict[str, Column]:
    """Typed reading values parsed from the seven text fields (empty already null)."""
    return {
        "date": parse_event_time(text["date"]),
        "serial_number": text["serial_number"],
        "model": text["model"],
        "failure": parse_failure_flag(text["failure"]),
        "vault_id": parse_int32(text["vault_id"]),
        "s9_power_on_hours": parse_finite_double(text["s9_power_on_hours"]),
        "s194_temperature_celsius": integer_part(
            parse_finite_double(text["s194_temperature_celsius"])
        ),
    }


def rejection_reason(text: dict[str, Column], typed: dict[str, Column]) -> Column:
    """The first failing check as text, or null for a reading that passes."""
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | text[c].isNull()
    return (
        F.when(missing, "missing_field")
        .when(text["vault_id"] == F.lit(HEADER_MARK), "header_row")
        .when(typed["date"].isNull(), "bad_date")
        .when(typed["failure"].isNull(), "bad_failure")
        .when(typed["vault_id"].isNull(), "bad_vault_id")
        .when(typed["s9_power_on_hours"].isNull(), "bad_hours")
    )


def with_checks(df: DataFrame) -> DataFrame:
    """Add the typed values (``_typed_*``) and ``reason`` to text readings.

    ``df`` must hold the seven reading fields as text; other columns are kept.
    Typed values and reason are one projection, so common parse expressions
    are evaluated once per row by subexpression elimination; a filter on the
    reason runs the checks once more ahead of the projection.
    """
    text = {c: blank_to_null(F.col(c)) for c in READING_COLUMNS}
    typed = typed_values(text)
    reason = rejection_reason(text, typed)
    return df.select(
        "*", *[typed[c].alias(f"{_TYPED}_{c}") for c in READING_COLUMNS], reason.alias("reason")
    )


def typed_columns() -> list[Column]:
    """The typed reading columns of a frame built by ``with_checks``."""
    return [F.col(f"{_TYPED}_{c}").alias(c) for c in READING_COLUMNS]


def clean_readings(df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Typed readings from text readings that pass every check.

    ``keep`` names extra input columns carried through (message keys, for
    instance). Repeated rows stay repeated.

    A text that is missing or fails its check has no typed value, so a reading
    passes if its required values are all there. Each text is parsed once; a
    filter on the reason of ``with_checks`` would parse it again.
    """
    typed = typed_values({c: blank_to_null(F.col(c)) for c in READING_COLUMNS})
    return computed_once(df, typed, list(keep)).dropna(subset=REQUIRED_COLUMNS)


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Raw readings that cleaning drops, unchanged, with the first check they fail."""
    checked = with_checks(raw)
    return checked.where(F.col("reason").isNotNull()).select("reason", *RAW_COLUMNS)


def cleaning_step_counts(raw: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, from one pass over the raw readings."""
    checked = with_checks(raw).select("reason")
    aggs = [F.count(F.lit(1)).alias("step_0")]
    removed: list[str] = []
    for step_no, _, reasons in STEPS[1:]:
        removed = removed + reasons
        survives = F.col("reason").isNull() | ~F.col("reason").isin(*removed)
        aggs.append(F.count_if(survives).alias(f"step_{step_no}"))
    counts = checked.agg(*aggs)
    rows = ", ".join(f"{n}, '{name}', step_{n}" for n, name, _ in STEPS)
    return counts.selectExpr(
        f"stack({len(STEPS)}, {rows}) AS (step_no, step, rows_left)"
    ).select(
        F.col("step_no").cast("int"),
        F.col("step"),
        F.col("rows_left").cast("bigint"),
    )


def drop_incomplete(df: DataFrame, subset: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop text readings with a missing (null or empty) required field; a
    missing temperature survives."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & blank_to_null(c).isNotNull()
    return df.where(cond)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop header lines repeated inside the data (vault_id holding its own name)."""
    return df.where(~is_header_row("vault_id"))


def drop_bad_timestamps(df: DataFrame) -> DataFrame:
    """Drop text readings whose event time does not parse."""
    return df.where(parse_event_time(blank_to_null("date")).isNotNull())


def cast_readings(df: DataFrame) -> DataFrame:
    """Cast the seven text fields to typed readings and drop rows whose failure
    flag, vault id or power-on hours does not cast; the temperature is null
    when it is missing or not a number."""
    typed = typed_values({c: blank_to_null(F.col(c)) for c in READING_COLUMNS})
    cast = df.select(*[typed[c].alias(c) for c in READING_COLUMNS])
    return cast.where(
        F.col("failure").isNotNull() & F.col("vault_id").isNotNull() & F.col("s9_power_on_hours").isNotNull()
    )


def clean_readings_stepwise(raw: DataFrame) -> DataFrame:
    """The cleaning steps one after another (narrow, incomplete, header, bad
    time, cast); the same rows as ``clean_readings``."""
    return (
        raw.transform(narrow_readings)
        .transform(drop_incomplete)
        .transform(drop_header_rows)
        .transform(drop_bad_timestamps)
        .transform(cast_readings)
    )


def vault_range(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Readings of vaults ``lo`` to ``hi``, both inclusive (for batch input;
    streams use ``operators.scope``)."""
    return df.where(F.col("vault_id").between(lo, hi))


def failed_readings(df: DataFrame) -> DataFrame:
    """Readings that report a failure (for batch input; streams aggregate all
    rows conditionally so healthy readings still advance event time)."""
    return df.where(F.col("failure") == F.lit(1))
