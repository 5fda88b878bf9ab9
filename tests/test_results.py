"""The twelve results computed together equal the individual queries."""

from __future__ import annotations

import json

import pytest

from drivewatch.plans import failures, power_on_hours, results, temperature
from drivewatch.sources.files import read_table
from tests.compare import spark_rows

SINGLE = {
    "vault_temperature_1d": temperature.vault_temperature_1d,
    "vault_temperature_3d": temperature.vault_temperature_3d,
    "vault_temperature_global": temperature.vault_temperature_global,
    "failing_vaults_1d": failures.failing_vaults_1d,
    "failing_vaults_3d": failures.failing_vaults_3d,
    "failing_vaults_global": failures.failing_vaults_global,
    "power_on_hours_quartiles_30m": power_on_hours.power_on_hours_quartiles_30m,
    "power_on_hours_quartiles_1h": power_on_hours.power_on_hours_quartiles_1h,
    "power_on_hours_quartiles_1d": power_on_hours.power_on_hours_quartiles_1d,
    "pooled_power_on_hours_quartiles_30m": power_on_hours.pooled_power_on_hours_quartiles_30m,
    "pooled_power_on_hours_quartiles_1h": power_on_hours.pooled_power_on_hours_quartiles_1h,
    "pooled_power_on_hours_quartiles_1d": power_on_hours.pooled_power_on_hours_quartiles_1d,
}


@pytest.fixture(scope="module")
def together(spark, sf001, scratch):
    return results.all_results(read_table(spark, sf001, "smart_typed"), scratch)


@pytest.mark.parametrize("query", sorted(SINGLE))
def test_family_result_equals_single_query(spark, sf001, together, query):
    alone = SINGLE[query](spark, sf001)
    assert together[query].columns == alone.columns
    assert spark_rows(together[query]) == spark_rows(alone)


def test_export_counts_match_results(spark, sf001):
    counts = {r["query"]: r["rows_written"] for r in results.export_results_csv(spark, sf001).collect()}
    assert set(counts) == set(SINGLE)
    for query, fn in SINGLE.items():
        assert counts[query] == fn(spark, sf001).count()


def test_published_json_parses_back(spark, sf001):
    messages = results.publish_results_json(spark, sf001)
    topics = {r["topic"] for r in messages.select("topic").distinct().collect()}
    assert topics == set(SINGLE)
    rows = [json.loads(r["value"]) for r in messages.where("topic = 'failing_vaults_global'").collect()]
    alone = failures.failing_vaults_global(spark, sf001).collect()
    assert sorted(r["rank"] for r in rows) == sorted(r["rank"] for r in alone)
    by_rank = {r["rank"]: r for r in rows}
    for r in alone:
        got = by_rank[r["rank"]]
        assert got["vault_id"] == r["vault_id"] and got["failures"] == r["failures"]
        assert [(d["model"], d["serial_number"]) for d in got["failed_disks"]] == [
            (d["model"], d["serial_number"]) for d in r["failed_disks"]
        ]


def test_batch_results_from_raw_counts(spark, sf001):
    from drivewatch.operators.cleaning import clean_readings

    counts = {r["query"]: r["n_rows"] for r in results.batch_results_from_raw(spark, sf001).collect()}
    clean = clean_readings(read_table(spark, sf001, "smart_raw"))
    assert counts["vault_temperature_1d"] == temperature.vault_temperature(clean, "1d").count()
    assert counts["failing_vaults_3d"] == failures.top_failing_vaults(clean, "3d").count()
    assert counts["pooled_power_on_hours_quartiles_30m"] == power_on_hours.power_on_hours_quartiles(
        clean, "30m", by_vault=False
    ).count()
