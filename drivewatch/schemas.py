"""Column lists and schemas of the reading tables.

Three shapes of a reading exist: the raw record of 39 text fields as the
drives' CSV export writes it, the narrow record of the fields the queries use
(still text), and the typed reading the queries run on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Identity and status fields of a raw reading, in file order.
IDENTITY_COLUMNS = ["date", "serial_number", "model", "failure", "vault_id"]

# S.M.A.R.T. attribute fields of a raw reading, in file order.
ATTRIBUTE_COLUMNS = [
    "s1_read_error_rate",
    "s2_throughput_performance",
    "s3_spin_up_time",
    "s4_start_stop_count",
    "s5_reallocated_sector_count",
    "s7_seek_error_rate",
    "s8_seek_time_performance",
    "s9_power_on_hours",
    "s10_spin_retry_count",
    "s12_power_cycle_count",
    "s173_wear_leveling_count",
    "s174_unexpected_power_loss_count",
    "s183_sata_downshift_count",
    "s187_reported_uncorrectable_errors",
    "s188_command_timeout",
    "s189_high_fly_write_",
    "s190_airflow_temperature_cel",
    "s191_g_sense_error_rate",
    "s192_power_off_retract_count",
    "s193_load_unload_cycle_count",
    "s194_temperature_celsius",
    "s195_hardware_ecc_recovered",
    "s196_reallocated_event_count",
    "s197_current_pending_sector",
    "s198_offline_uncorrectable",
    "s199_udma_crc_error_count",
    "s200_multi_zone_error_rate",
    "s220_disk_shift",
    "s222_loaded_hours",
    "s223_load_retry_count",
    "s226_load_in_time",
    "s240_head_flying_hours",
    "s241_total_lbas_written",
    "s242_total_lbas_read",
]

RAW_COLUMNS = IDENTITY_COLUMNS + ATTRIBUTE_COLUMNS

# Fields a reading must carry to be usable (temperature may be missing).
REQUIRED_COLUMNS = IDENTITY_COLUMNS + ["s9_power_on_hours"]

# The reading fields the queries use, in typed-record order.
READING_COLUMNS = REQUIRED_COLUMNS + ["s194_temperature_celsius"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

TEXT_READING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in READING_COLUMNS]
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType(), True),
        T.StructField("serial_number", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("failure", T.IntegerType(), True),
        T.StructField("vault_id", T.IntegerType(), True),
        T.StructField("s9_power_on_hours", T.DoubleType(), True),
        T.StructField("s194_temperature_celsius", T.IntegerType(), True),
    ]
)

# Shape of a message as a topic source delivers it.
TOPIC_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Shape of a reading line posted to the ingestion endpoint.
LISTENER_POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

FAILED_DISK_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("model", T.StringType(), True),
            T.StructField("serial_number", T.StringType(), True),
        ]
    )
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, as ``from_csv`` and friends take it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
