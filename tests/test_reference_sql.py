"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from drivewatch.plans import (
    attributes,
    corrections,
    exploration,
    failures,
    fleet,
    messages,
    power_on_hours,
    replay,
    results,
    summary,
    survival,
    temperature,
    warnings,
)
from drivewatch.streaming import distinct, drives, histories, periods
from drivewatch.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "vault_temperature_1d": (temperature.vault_temperature_1d, temperature.VAULT_TEMPERATURE_1D_SQL),
    "vault_temperature_3d": (temperature.vault_temperature_3d, temperature.VAULT_TEMPERATURE_3D_SQL),
    "vault_temperature_global": (
        temperature.vault_temperature_global,
        temperature.VAULT_TEMPERATURE_GLOBAL_SQL,
    ),
    "failing_vaults_1d": (failures.failing_vaults_1d, failures.FAILING_VAULTS_1D_SQL),
    "failing_vaults_3d": (failures.failing_vaults_3d, failures.FAILING_VAULTS_3D_SQL),
    "failing_vaults_global": (failures.failing_vaults_global, failures.FAILING_VAULTS_GLOBAL_SQL),
    "failing_vaults_csv_rows": (failures.failing_vaults_csv_rows, failures.FAILING_VAULTS_CSV_ROWS_SQL),
    "vault_failure_ranks_1d": (failures.vault_failure_ranks_1d, failures.VAULT_FAILURE_RANKS_1D_SQL),
    "power_on_hours_quartiles_30m": (
        power_on_hours.power_on_hours_quartiles_30m,
        power_on_hours.POWER_ON_HOURS_QUARTILES_30M_SQL,
    ),
    "power_on_hours_quartiles_1h": (
        power_on_hours.power_on_hours_quartiles_1h,
        power_on_hours.POWER_ON_HOURS_QUARTILES_1H_SQL,
    ),
    "power_on_hours_quartiles_1d": (
        power_on_hours.power_on_hours_quartiles_1d,
        power_on_hours.POWER_ON_HOURS_QUARTILES_1D_SQL,
    ),
    "pooled_power_on_hours_quartiles_30m": (
        power_on_hours.pooled_power_on_hours_quartiles_30m,
        power_on_hours.POOLED_POWER_ON_HOURS_QUARTILES_30M_SQL,
    ),
    "pooled_power_on_hours_quartiles_1h": (
        power_on_hours.pooled_power_on_hours_quartiles_1h,
        power_on_hours.POOLED_POWER_ON_HOURS_QUARTILES_1H_SQL,
    ),
    "pooled_power_on_hours_quartiles_1d": (
        power_on_hours.pooled_power_on_hours_quartiles_1d,
        power_on_hours.POOLED_POWER_ON_HOURS_QUARTILES_1D_SQL,
    ),
    "vault_day_summary": (summary.vault_day_summary_job, summary.VAULT_DAY_SUMMARY_SQL),
    "clean_raw_readings": (exploration.clean_raw_readings, exploration.CLEAN_RAW_READINGS_SQL),
    "cleaning_step_counts": (exploration.cleaning_step_counts, exploration.CLEANING_STEP_COUNTS_SQL),
    "rejected_raw_readings": (exploration.rejected_raw_readings, exploration.REJECTED_RAW_READINGS_SQL),
    "unparseable_event_times": (
        exploration.unparseable_event_times,
        exploration.UNPARSEABLE_EVENT_TIMES_SQL,
    ),
    "non_integer_vault_ids": (exploration.non_integer_vault_ids, exploration.NON_INTEGER_VAULT_IDS_SQL),
    "cast_failure_counts": (exploration.cast_failure_counts, exploration.CAST_FAILURE_COUNTS_SQL),
    "repeated_header_count": (exploration.repeated_header_count, exploration.REPEATED_HEADER_COUNT_SQL),
    "hyphenated_serial_count": (
        exploration.hyphenated_serial_count,
        exploration.HYPHENATED_SERIAL_COUNT_SQL,
    ),
    "low_power_on_hours_count": (
        exploration.low_power_on_hours_count,
        exploration.LOW_POWER_ON_HOURS_COUNT_SQL,
    ),
    "fractional_power_on_hours": (
        exploration.fractional_power_on_hours,
        exploration.FRACTIONAL_POWER_ON_HOURS_SQL,
    ),
    "narrow_raw_readings": (exploration.narrow_raw_readings, exploration.NARROW_RAW_READINGS_SQL),
    "day_truncated_readings": (
        exploration.day_truncated_readings,
        exploration.DAY_TRUNCATED_READINGS_SQL,
    ),
    "table_profile": (exploration.table_profile, exploration.TABLE_PROFILE_SQL),
    "typed_readings_validation": (
        exploration.typed_readings_validation,
        exploration.TYPED_READINGS_VALIDATION_SQL,
    ),
}


MORE_CASES = {
    "event_gaps": (replay.event_gaps_job, exploration.EVENT_GAPS_SQL),
    "replay_raw_readings": (replay.replay_raw_readings, replay.REPLAY_RAW_READINGS_SQL),
    "decode_topic_messages": (messages.decode_topic_messages, messages.DECODE_TOPIC_MESSAGES_SQL),
    "malformed_topic_messages": (
        messages.malformed_topic_messages,
        messages.MALFORMED_TOPIC_MESSAGES_SQL,
    ),
    "topic_partition_offsets": (
        messages.topic_partition_offsets,
        messages.TOPIC_PARTITION_OFFSETS_SQL,
    ),
    "message_lateness_profile": (
        messages.message_lateness_profile,
        messages.MESSAGE_LATENESS_PROFILE_SQL,
    ),
    "decode_listener_posts": (messages.decode_listener_posts, messages.DECODE_LISTENER_POSTS_SQL),
    "listener_posts_to_topic": (
        messages.listener_posts_to_topic,
        messages.LISTENER_POSTS_TO_TOPIC_SQL,
    ),
    "topic_reading_stream": (streams.topic_reading_stream, messages.TOPIC_READINGS_SQL),
    "stream_vault_temperature": (streams.stream_vault_temperature, streams.STREAM_VAULT_TEMPERATURE_SQL),
    "stream_failing_vaults": (streams.stream_failing_vaults, streams.STREAM_FAILING_VAULTS_SQL),
    "stream_power_on_hours_quartiles": (
        streams.stream_power_on_hours_quartiles,
        streams.STREAM_POWER_ON_HOURS_QUARTILES_SQL,
    ),
    "batch_results_from_raw": (results.batch_results_from_raw, results.BATCH_RESULTS_FROM_RAW_SQL),
    "export_results_csv": (results.export_results_csv, results.EXPORT_RESULTS_CSV_SQL),
    "raw_null_counts": (exploration.raw_null_counts, exploration.RAW_NULL_COUNTS_SQL),
    "cleaning_profile": (exploration.cleaning_profile, exploration.CLEANING_PROFILE_SQL),
    "preview_clean_readings": (exploration.preview_clean_readings, exploration.PREVIEW_CLEAN_READINGS_SQL),
    "vault_failure_streaks": (failures.vault_failure_streaks, failures.VAULT_FAILURE_STREAKS_SQL),
    "model_failure_rates": (failures.model_failure_rates_job, failures.MODEL_FAILURE_RATES_SQL),
    "latest_drive_status": (drives.latest_drive_status, drives.LATEST_DRIVE_STATUS_SQL),
    "deduplicated_topic_readings": (distinct.deduplicated_topic_readings, distinct.DEDUPLICATED_TOPIC_READINGS_SQL),
    "late_temperature_corrections": (
        corrections.late_temperature_corrections,
        corrections.LATE_TEMPERATURE_CORRECTIONS_SQL,
    ),
    "attribute_failure_contrast": (
        attributes.attribute_failure_contrast,
        attributes.ATTRIBUTE_FAILURE_CONTRAST_SQL,
    ),
    "drive_survival": (survival.drive_survival, survival.DRIVE_SURVIVAL_SQL),
    "spare_drive_forecast": (survival.spare_drive_forecast, survival.SPARE_DRIVE_FORECAST_SQL),
    "attributes_before_failure": (warnings.attributes_before_failure, warnings.ATTRIBUTES_BEFORE_FAILURE_SQL),
    "fleet_changes": (fleet.fleet_changes, fleet.FLEET_CHANGES_SQL),
    "silent_drives": (periods.silent_drives, periods.SILENT_DRIVES_SQL),
    "drive_reporting_periods": (periods.drive_reporting_periods, periods.DRIVE_REPORTING_PERIODS_SQL),
    "failing_drive_histories": (histories.failing_drive_histories, histories.FAILING_DRIVE_HISTORIES_SQL),
    "rising_error_counters": (warnings.rising_error_counters, warnings.RISING_ERROR_COUNTERS_SQL),
}
CASES.update(MORE_CASES)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, tables):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    run, sql = CASES[name]
    assert_same_rows(run(spark, tables_dir), duck_for(tables_dir), sql)