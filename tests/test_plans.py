"""Physical plans: filters reach the scan, only needed columns are read,
no Python evaluation, and partial aggregation before every shuffle."""

from __future__ import annotations

import pytest

from drivewatch.plans import exploration, failures, messages, power_on_hours, summary, temperature


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_q1_pushes_vault_range_and_prunes(spark, sf001, capsys):
    plan = _plan(temperature.vault_temperature_1d(spark, sf001), capsys)
    assert "GreaterThanOrEqual(vault_id,1000)" in plan and "LessThanOrEqual(vault_id,1020)" in plan
    assert "ReadSchema: struct<date:timestamp,vault_id:int,s194_temperature_celsius:int>" in plan
    assert plan.count("HashAggregate") >= 2


def test_q2_reads_failure_rows_only(spark, sf001, capsys):
    plan = _plan(failures.failing_vaults_3d(spark, sf001), capsys)
    assert "EqualTo(failure,1)" in plan
    assert "s9_power_on_hours" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan


def test_q2_global_is_partial_top_k(spark, sf001, capsys):
    plan = _plan(failures.failing_vaults_global(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan


def test_q3_pushes_range(spark, sf001, capsys):
    plan = _plan(power_on_hours.power_on_hours_quartiles_30m(spark, sf001), capsys)
    assert "GreaterThanOrEqual(vault_id,1090)" in plan and "LessThanOrEqual(vault_id,1120)" in plan
    assert "ObjectHashAggregate" in plan or "SortAggregate" in plan or "HashAggregate" in plan


@pytest.mark.parametrize(
    "job",
    [
        temperature.vault_temperature_3d,
        failures.failing_vaults_1d,
        power_on_hours.pooled_power_on_hours_quartiles_1h,
        summary.vault_day_summary_job,
        exploration.cleaning_step_counts,
        exploration.cast_failure_counts,
        messages.message_lateness_profile,
        messages.decode_listener_posts,
    ],
)
def test_no_python_evaluation(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_topic_parsing_is_not_repeated(spark, sf001, capsys):
    plan = _plan(messages.message_lateness_profile(spark, sf001), capsys)
    filter_section = plan.split("Filter")[-1].split("\n(")[0]
    assert "split(" not in filter_section
