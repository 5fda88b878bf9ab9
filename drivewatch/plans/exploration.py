"""The exploration and cleaning job over raw reading text, and its reports.

``explore_and_clean`` is the batch job: profile the raw text, drop unusable
rows, cast the rest to typed readings, write them as a Parquet table and
profile the result. The other functions are the job's individual reports,
each a single scan with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from drivewatch.functions.parsing import blank_to_null
from drivewatch.functions.scalars import event_day, event_day_text, has_fraction, has_hyphen
from drivewatch.operators import cleaning, profiling
from drivewatch.schemas import RAW_COLUMNS, READING_COLUMNS
from drivewatch.session import run_folder
from drivewatch.sources.files import read_table


PROFILE_SCHEMA = "metric string, column_name string, value string"


def _raw_metrics(raw: DataFrame) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cleaning.is_header_row("vault_id")).alias("header_rows"),
        F.count_if(has_hyphen("serial_number")).alias("hyphenated_serials"),
    ]
    return aggs + [F.count_if(blank_to_null(c).isNull()).alias(f"null_{c}") for c in RAW_COLUMNS]


def _clean_metrics() -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("s9_power_on_hours") < 1).alias("low_hours"),
        F.count_if(has_fraction("s9_power_on_hours")).alias("fractional_hours"),
    ]
    return aggs + [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in READING_COLUMNS]


def _profile_rows(values: dict, columns: list[str], types: dict[str, str], extra: list[str]) -> list[tuple]:
    rows = [(name, None, str(values[name])) for name in ["rows"] + extra]
    for c in columns:
        rows.append(("null_count", c, str(values[f"null_{c}"])))
        rows.append(("data_type", c, types[c]))
    return rows


def explore_and_clean(raw: DataFrame, output: str) -> DataFrame:
    """Profile, clean, write and re-profile raw readings.

    Writes ``{output}/readings`` (typed readings, Parquet) and the profiles
    ``{output}/profile_before`` and ``{output}/profile_after`` as
    ``(metric, column_name, value)`` rows. Both profiles are observed during
    the one pass that writes the readings (``DataFrame.observe``); only the
    report of non-integer vault ids reads the raw vault ids again. Each
    written file is sorted by vault and time (no shuffle), so Parquet
    row-group statistics let vault-range queries skip most of the table.
    Returns the written typed readings.
    """
    spark = raw.sparkSession
    before, after = Observation("profile_before"), Observation("profile_after")
    observed = raw.observe(before, *_raw_metrics(raw))
    clean = cleaning.clean_readings(observed).observe(after, *_clean_metrics())
    clean.sortWithinPartitions("vault_id", "date").write.mode("overwrite").parquet(f"{output}/readings")
    readings = spark.read.parquet(f"{output}/readings")

    raw_types = {c: profiling.type_name(raw.schema[c].dataType) for c in RAW_COLUMNS}
    rows = _profile_rows(before.get, RAW_COLUMNS, raw_types, ["header_rows", "hyphenated_serials"])
    spark.createDataFrame(rows, PROFILE_SCHEMA).write.mode("overwrite").parquet(f"{output}/profile_before")

    typed_types = {c: profiling.type_name(readings.schema[c].dataType) for c in READING_COLUMNS}
    values = dict(after.get)
    rows = _profile_rows(values, READING_COLUMNS, typed_types, ["low_hours", "fractional_hours"])
    rows.append(("cells", None, str(values["rows"] * len(READING_COLUMNS))))
    bad_vaults = profiling.non_integer_values(raw).select(
        F.lit("non_integer_vault_id").alias("metric"),
        F.col("value").alias("column_name"),
        F.col("n_rows").cast("string").alias("value"),
    )
    profile = spark.createDataFrame(rows, PROFILE_SCHEMA).unionByName(bad_vaults)
    profile.write.mode("overwrite").parquet(f"{output}/profile_after")
    return readings


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "smart_raw")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_readings(_raw(spark, tables_dir))


def clean_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the exploration job on the raw readings table; the typed readings it wrote."""
    return explore_and_clean(_raw(spark, tables_dir), run_folder(spark, "clean_raw_readings"))


def cleaning_step_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings left after each cleaning step."""
    return cleaning.cleaning_step_counts(_raw(spark, tables_dir))


def rejected_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings cleaning drops, with their reason, to a quarantine table."""
    path = f"{run_folder(spark, 'rejected_raw_readings')}/quarantine"
    cleaning.rejected_readings(_raw(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cast_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and badly formed raw values per typed column."""
    return profiling.cast_failure_counts(_raw(spark, tables_dir))


def unparseable_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw date texts that do not parse, with counts."""
    return profiling.unparseable_event_times(_raw(spark, tables_dir))


def raw_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values in each of the 39 raw columns."""
    return profiling.null_counts(_raw(spark, tables_dir), RAW_COLUMNS)


def repeated_header_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines repeated inside the raw data."""
    return profiling.header_row_count(_raw(spark, tables_dir))


def hyphenated_serial_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings whose serial number contains a hyphen."""
    return profiling.hyphenated_serial_count(_raw(spark, tables_dir))


def low_power_on_hours_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with power-on hours below 1."""
    return profiling.low_hours_count(_clean(spark, tables_dir), 1.0)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types and size in rows and cells of the cleaned readings."""
    return profiling.table_profile(_clean(spark, tables_dir))


def cleaning_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the reading columns before and after cleaning."""
    return profiling.cleaning_profile(_raw(spark, tables_dir))


def non_integer_vault_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vault id texts that are not integers, after incomplete and header rows are gone."""
    return profiling.non_integer_values(_raw(spark, tables_dir), "vault_id")


def fractional_power_on_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings whose power-on hours have a fractional part."""
    return profiling.fractional_values(_clean(spark, tables_dir))


def narrow_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven reading fields of every raw row, as text."""
    return cleaning.narrow_readings(_raw(spark, tables_dir), with_temperature=True)


def preview(readings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all columns ascending, nulls first)."""
    order = [F.col(c).asc_nulls_first() for c in READING_COLUMNS]
    top = readings.orderBy(*order).limit(n)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_no", *READING_COLUMNS)


def preview_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five cleaned readings in a repeatable order."""
    return preview(_clean(spark, tables_dir), 5)


def day_truncated(readings: DataFrame) -> DataFrame:
    """Readings with the event time replaced by its UTC day, as a date and as text."""
    rest = [c for c in READING_COLUMNS if c != "date"]
    return readings.select(
        event_day("date").alias("day"), event_day_text("date").alias("event_day_text"), *rest
    )


def day_truncated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings with the event time cut to its UTC day."""
    return day_truncated(_clean(spark, tables_dir))


def typed_readings_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the typed readings table; fails on a wrong schema."""
    return profiling.typed_readings_validation(read_table(spark, tables_dir, "smart_typed"))


# Checks and casts of cleaning, for DuckDB, over any relation ``{source}`` with
# the seven reading fields as text: one row per input row with the first
# failing check (``reason``) and the typed values (``c_*``).
CHECKED_READINGS_SQL_TEMPLATE = r"""
SELECT *,
  CASE
    WHEN t_date IS NULL OR t_serial IS NULL OR t_model IS NULL OR t_failure IS NULL
         OR t_vault IS NULL OR t_hours IS NULL THEN 'missing_field'
    WHEN t_vault = 'vault_id' THEN 'header_row'
    WHEN c_date IS NULL THEN 'bad_date'
    WHEN c_failure IS NULL THEN 'bad_failure'
    WHEN c_vault IS NULL THEN 'bad_vault_id'
    WHEN c_hours IS NULL THEN 'bad_hours'
  END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
         THEN try_strptime(t_date, '%Y-%m-%dT%H:%M:%S.%f') END AS c_date,
    CASE WHEN t_failure IN ('0', '1') THEN CAST(t_failure AS INTEGER) END AS c_failure,
    CASE WHEN regexp_full_match(t_vault, '\s*[+-]?[0-9]+\s*')
         THEN try_cast(regexp_extract(t_vault, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS c_vault,
    CASE WHEN regexp_full_match(t_hours, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              AND isfinite(try_cast(trim(t_hours) AS DOUBLE))
         THEN try_cast(trim(t_hours) AS DOUBLE) END AS c_hours,
    CASE WHEN regexp_full_match(t_temp, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              AND isfinite(try_cast(trim(t_temp) AS DOUBLE))
         THEN try_cast(trunc(try_cast(trim(t_temp) AS DOUBLE)) AS INTEGER) END AS c_temp
  FROM (
    SELECT *, nullif(date, '') AS t_date, nullif(serial_number, '') AS t_serial,
           nullif(model, '') AS t_model, nullif(failure, '') AS t_failure,
           nullif(vault_id, '') AS t_vault, nullif(s9_power_on_hours, '') AS t_hours,
           nullif(s194_temperature_celsius, '') AS t_temp
    FROM {source}
  ) a
) b
"""

# Checks and casts of cleaning over the smart_raw view, for DuckDB.
CHECKED_RAW_SQL = CHECKED_READINGS_SQL_TEMPLATE.replace("{source}", "smart_raw")

# Typed readings that pass cleaning, for DuckDB over the smart_raw view.
CLEAN_RAW_READINGS_SQL = f"""
SELECT c_date AS date, t_serial AS serial_number, t_model AS model, c_failure AS failure,
       c_vault AS vault_id, c_hours AS s9_power_on_hours, c_temp AS s194_temperature_celsius
FROM ({CHECKED_RAW_SQL}) k WHERE reason IS NULL
"""

# Rows left after each cleaning step, for DuckDB over the smart_raw view.
CLEANING_STEP_COUNTS_SQL = f"""
WITH k AS ({CHECKED_RAW_SQL})
SELECT * FROM (VALUES
  (0, 'input', (SELECT count(*) FROM k)),
  (1, 'drop_incomplete', (SELECT count(*) FROM k WHERE reason IS NULL OR reason <> 'missing_field')),
  (2, 'drop_header_rows', (SELECT count(*) FROM k WHERE reason IS NULL OR reason NOT IN ('missing_field', 'header_row'))),
  (3, 'drop_bad_timestamps', (SELECT count(*) FROM k WHERE reason IS NULL OR reason NOT IN ('missing_field', 'header_row', 'bad_date'))),
  (4, 'cast', (SELECT count(*) FROM k WHERE reason IS NULL))
) AS s(step_no, step, rows_left)
"""

# Quarantined raw rows with the first failing check, for DuckDB over smart_raw.
REJECTED_RAW_READINGS_SQL = f"""
SELECT reason, {", ".join(RAW_COLUMNS)}
FROM ({CHECKED_RAW_SQL}) k WHERE reason IS NOT NULL
"""

# Unparseable present date texts with counts, for DuckDB over smart_raw.
UNPARSEABLE_EVENT_TIMES_SQL = f"""
SELECT t_date AS value, count(*) AS n_rows
FROM ({CHECKED_RAW_SQL}) k WHERE t_date IS NOT NULL AND c_date IS NULL GROUP BY t_date
"""

# Vault id texts that are not integers after checks 1 and 2, for DuckDB over smart_raw.
NON_INTEGER_VAULT_IDS_SQL = f"""
SELECT t_vault AS value, count(*) AS n_rows
FROM ({CHECKED_RAW_SQL}) k
WHERE (reason IS NULL OR reason NOT IN ('missing_field', 'header_row')) AND c_vault IS NULL
GROUP BY t_vault
"""

# Present and bad values per typed column, for DuckDB over smart_raw.
CAST_FAILURE_COUNTS_SQL = f"""
WITH k AS (SELECT * FROM ({CHECKED_RAW_SQL}) x WHERE vault_id IS DISTINCT FROM 'vault_id')
SELECT * FROM (VALUES
  ('date', (SELECT count(t_date) FROM k), (SELECT count(*) FROM k WHERE t_date IS NOT NULL AND c_date IS NULL)),
  ('serial_number', (SELECT count(t_serial) FROM k), 0),
  ('model', (SELECT count(t_model) FROM k), 0),
  ('failure', (SELECT count(t_failure) FROM k), (SELECT count(*) FROM k WHERE t_failure IS NOT NULL AND c_failure IS NULL)),
  ('vault_id', (SELECT count(t_vault) FROM k), (SELECT count(*) FROM k WHERE t_vault IS NOT NULL AND c_vault IS NULL)),
  ('s9_power_on_hours', (SELECT count(t_hours) FROM k), (SELECT count(*) FROM k WHERE t_hours IS NOT NULL AND c_hours IS NULL)),
  ('s194_temperature_celsius', (SELECT count(t_temp) FROM k), (SELECT count(*) FROM k WHERE t_temp IS NOT NULL AND c_temp IS NULL))
) AS s(column_name, present, bad)
"""

# Header lines repeated in the data, for DuckDB over smart_raw.
REPEATED_HEADER_COUNT_SQL = "SELECT count(*) FILTER (WHERE vault_id = 'vault_id') AS header_rows FROM smart_raw"

# Raw readings with a hyphen in the serial, for DuckDB over smart_raw.
HYPHENATED_SERIAL_COUNT_SQL = (
    "SELECT count(*) FILTER (WHERE contains(serial_number, '-')) AS hyphenated_serials FROM smart_raw"
)

# Clean readings with power-on hours below 1, for DuckDB over smart_raw.
LOW_POWER_ON_HOURS_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE s9_power_on_hours < 1) AS low_hours FROM ({CLEAN_RAW_READINGS_SQL}) c
"""

# Clean readings with fractional power-on hours, for DuckDB over smart_raw.
FRACTIONAL_POWER_ON_HOURS_SQL = f"""
SELECT * FROM ({CLEAN_RAW_READINGS_SQL}) c WHERE s9_power_on_hours <> trunc(s9_power_on_hours)
"""

# The seven reading fields as text, empty as null, for DuckDB over smart_raw.
NARROW_RAW_READINGS_SQL = """
SELECT nullif(date, '') AS date, nullif(serial_number, '') AS serial_number,
       nullif(model, '') AS model, nullif(failure, '') AS failure,
       nullif(vault_id, '') AS vault_id, nullif(s9_power_on_hours, '') AS s9_power_on_hours,
       nullif(s194_temperature_celsius, '') AS s194_temperature_celsius
FROM smart_raw
"""

# Clean readings with the UTC day instead of the time, for DuckDB over smart_raw.
DAY_TRUNCATED_READINGS_SQL = f"""
SELECT CAST(date AS DATE) AS day, strftime(date, '%Y-%m-%d') AS event_day_text,
       serial_number, model, failure, vault_id, s9_power_on_hours, s194_temperature_celsius
FROM ({CLEAN_RAW_READINGS_SQL}) c
"""

# Type and size of the clean readings, for DuckDB over smart_raw.
TABLE_PROFILE_SQL = f"""
SELECT column_name, position, data_type, n AS n_rows, n * 7 AS n_cells
FROM (VALUES ('date', 1, 'TIMESTAMP'), ('serial_number', 2, 'STRING'), ('model', 3, 'STRING'),
             ('failure', 4, 'INT'), ('vault_id', 5, 'INT'), ('s9_power_on_hours', 6, 'DOUBLE'),
             ('s194_temperature_celsius', 7, 'INT')) AS t(column_name, position, data_type),
     (SELECT count(*) AS n FROM ({CLEAN_RAW_READINGS_SQL}) c) s
"""

# Rule violations of the typed table, for DuckDB over smart_typed.
TYPED_READINGS_VALIDATION_SQL = """
SELECT * FROM (VALUES
  ('date_null', (SELECT count(*) FROM smart_typed WHERE date IS NULL)),
  ('serial_number_null', (SELECT count(*) FROM smart_typed WHERE serial_number IS NULL)),
  ('model_null', (SELECT count(*) FROM smart_typed WHERE model IS NULL)),
  ('failure_null', (SELECT count(*) FROM smart_typed WHERE failure IS NULL)),
  ('vault_id_null', (SELECT count(*) FROM smart_typed WHERE vault_id IS NULL)),
  ('hours_null', (SELECT count(*) FROM smart_typed WHERE s9_power_on_hours IS NULL)),
  ('failure_not_0_1', (SELECT count(*) FROM smart_typed WHERE failure NOT IN (0, 1))),
  ('hours_not_finite', (SELECT count(*) FROM smart_typed WHERE NOT isfinite(s9_power_on_hours)))
) AS s(rule, violations)
"""

# Gaps between consecutive clean readings in the global order, for DuckDB over smart_raw.
EVENT_GAPS_SQL = f"""
SELECT *, gap_seconds / 86400.0 AS gap_days FROM (
  SELECT *, (epoch_us(date) - epoch_us(lag(date) OVER (
           ORDER BY date, serial_number, model, failure, vault_id, s9_power_on_hours,
                    s194_temperature_celsius NULLS FIRST))) / 1e6 AS gap_seconds
  FROM ({CLEAN_RAW_READINGS_SQL}) c
) g
"""

# Missing values (null or empty) per raw column, for DuckDB over smart_raw.
RAW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS null_count FROM smart_raw"
    for i, c in enumerate(RAW_COLUMNS)
)

# Null counts of the reading columns before and after cleaning, for DuckDB over smart_raw.
CLEANING_PROFILE_SQL = f"""
WITH k AS ({CHECKED_RAW_SQL})
""" + "\nUNION ALL\n".join(
    [
        f"SELECT 'raw' AS stage, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS null_count, "
        f"count(*) FILTER (WHERE vault_id = 'vault_id') AS header_rows FROM k"
        for c in READING_COLUMNS
    ]
    + [
        f"SELECT 'clean' AS stage, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {typed} IS NULL) AS null_count, 0 AS header_rows "
        f"FROM k WHERE reason IS NULL"
        for c, typed in zip(
            READING_COLUMNS, ["c_date", "t_serial", "t_model", "c_failure", "c_vault", "c_hours", "c_temp"]
        )
    ]
)

# The first five clean readings in the order of all columns, nulls first, for DuckDB over smart_raw.
PREVIEW_CLEAN_READINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in READING_COLUMNS)}) AS INTEGER) AS row_no, *
FROM (SELECT * FROM ({CLEAN_RAW_READINGS_SQL}) c
      ORDER BY {", ".join(c + " NULLS FIRST" for c in READING_COLUMNS)} LIMIT 5) p
"""
