"""Tests for physical plan properties that keep jobs fast and avoid skew."""

import re

import pytest

from rxmirror.files import repartition_if_few_splits
from rxmirror.plans import audits, reports, steps
from tests.helpers import physical_plan


@pytest.fixture
def plan_of(spark, data_root):
    return lambda plan: physical_plan(plan(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "plan",
    [steps.flatten_records, steps.normalize_timestamps_utc, steps.cast_record_types],
)
def test_record_transforms_avoid_shuffles_and_python_udfs(plan_of, plan):
    assert not re.search("Exchange|Python", plan_of(plan))


@pytest.mark.parametrize(
    "plan",
    [
        steps.unwrap_page_items,
        steps.dedup_within_batch,
        audits.reconcile_source_with_registry,
    ],
)
def test_json_is_parsed_in_single_plan_node(plan_of, plan):
    assert sum("from_json" in node for node in plan_of(plan).split("+- ")) == 1


def test_partial_aggregation_runs_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(steps.upsert_by_key)
    )
    assert re.search(r"Exchange.*\n.*partial_max_by", plan_of(steps.latest_per_key))


def test_scan_prunes_unused_columns(plan_of):
    [scan_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(steps.derive_full_address)
    )
    assert re.sub(r"#\w+", "", scan_columns) == "record_id,congtysanxuat"


def test_time_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(ngayhethan",
        plan_of(reports.expiring_registrations),
    )


def test_rule_validation_does_not_rescan_registry(plan_of, at_scale):
    assert "drug_registry" not in plan_of(audits.registry_rule_violations)


def test_skips_repartition_when_input_has_enough_splits(spark, tmp_path):
    df, path = spark.range(1), tmp_path / "input"
    with path.open("wb") as file:
        file.truncate(spark.sparkContext.defaultParallelism * (4 << 20))
    assert repartition_if_few_splits(df, str(path), "id") is df
