"""Ingestion audits: version history, data quality and crawl health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline

from rxmirror.analytics import (
    anomalies,
    crawls,
    drift,
    history,
    operations,
    quality,
    sketches,
)
from rxmirror.analytics.terms import KEY, MANUFACTURER, REGISTRANT, VERSION
from rxmirror.jobs.promote import get_latest_staged
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators.keys import key_report
from rxmirror.operators.merge import build_change_feed
from rxmirror.operators.messages import (
    decode,
    explode_records,
    find_invalid_messages,
    recover_truncated_messages,
)
from rxmirror.plans.reports import REPORT_TIME
from rxmirror.plans.steps import upsert_by_key
from rxmirror.scratch import new_output_path, write_and_read
from rxmirror.sources.dataset import Dataset

AS_OF_TIMES = [datetime(2025, 6, day) for day in (1, 8, 15, 22)]
LOOKBACK_HOURS = [0, 6, 24, 72, 168]
# Runs that started after this may still be in progress, so a missing end time isn't a failure.
ALERT_TIME = datetime(2025, 6, 30)


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return history.union_versions(dataset.registry(), dataset.staging(), DRUG_RECORD)


def check_key_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate registration numbers at each stage, from archive to main."""
    dataset = Dataset(spark, data_dir)
    stages = {
        "archive": dataset.archive(),
        "topic": explode_records(dataset.messages(), DRUG_RECORD.only(KEY)),
        "staging": dataset.staging(),
        "main": dataset.registry(),
    }
    return key_report({name: df.select(KEY) for name, df in stages.items()})


def promote_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the field-level changes a promotion would make, and flag stale overwrites."""
    dataset = Dataset(spark, data_dir)
    return build_change_feed(
        dataset.registry(),
        get_latest_staged(dataset.staging(), DRUG_RECORD),
        [KEY],
        VERSION,
    )


def shadowed_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drugs that a promotion overwrites because they share a registration number."""
    dataset = Dataset(spark, data_dir)
    return history.find_overwritten_drugs(
        dataset.registry(), dataset.staging(), upsert_by_key(spark, data_dir)
    )


def registration_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write every version of every registration with its validity period (SCD Type 2)."""
    history_df = history.build_version_history(_versions(spark, data_dir), DRUG_RECORD)
    return write_and_read(
        history_df, store or new_output_path(spark, "registration_history")
    )


def registry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild point-in-time snapshots of the registry for four dates in June 2025."""
    return history.get_state_as_of(_versions(spark, data_dir), DRUG_RECORD, AS_OF_TIMES)


def registrant_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drugs transferred from one registrant to another."""
    return history.find_registrant_transfers(_versions(spark, data_dir))


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that share a key and a modification time but differ in content."""
    return history.find_version_conflicts(
        Dataset(spark, data_dir).staging(), DRUG_RECORD
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, resent and out-of-order staging rows per day."""
    return history.summarize_arrival_order(
        Dataset(spark, data_dir).staging(), DRUG_RECORD
    )


def crawl_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff successive full crawls to find inserts, deletes and updates, including silent updates."""
    dataset = Dataset(spark, data_dir)
    return crawls.diff_snapshots(dataset.archive(), dataset.runs(), DRUG_RECORD)


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five lookback windows by the changes each would miss and the rows it would resend."""
    dataset = Dataset(spark, data_dir)
    return crawls.evaluate_lookbacks(
        dataset.archive(), dataset.runs(), DRUG_RECORD, LOOKBACK_HOURS
    )


def crawl_yield_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many changes each crawl job finds per day and per request, to tune schedules."""
    dataset = Dataset(spark, data_dir)
    return crawls.compute_crawl_yield(dataset.archive(), dataset.runs(), DRUG_RECORD)


def paging_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items each crawl duplicated or skipped due to the portal's unsorted pagination."""
    dataset = Dataset(spark, data_dir)
    return crawls.detect_pagination_drift(dataset.archive(), dataset.runs())


def reconcile_source_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest crawl with the main table by key."""
    dataset = Dataset(spark, data_dir)
    return crawls.reconcile_with_main(
        dataset.fetches(), dataset.registry(), DRUG_RECORD
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types that the portal sends, and flag the unknown ones."""
    return drift.detect_schema_drift(Dataset(spark, data_dir).fetches(), DRUG_RECORD)


def validate_raw_records(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Quarantine archived items that fail validation, and return one row per item and reason."""
    invalid_df = quality.find_invalid_items(Dataset(spark, data_dir).archive())
    return write_and_read(
        invalid_df, store or new_output_path(spark, "quarantined_items")
    ).select("record_id", "run_id", "skip_count", explode("reasons").alias("reason"))


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Quarantine messages that would lose data when decoded, and list their faults."""
    invalid_df = find_invalid_messages(Dataset(spark, data_dir).messages(), DRUG_RECORD)
    quarantined_df = write_and_read(
        invalid_df, store or new_output_path(spark, "quarantined_messages")
    )
    return quarantined_df.select("message_id", inline("faults"))


def salvage_cut_off_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete records at the start of truncated payloads."""
    return decode(
        recover_truncated_messages(Dataset(spark, data_dir).messages(), DRUG_RECORD),
        DRUG_RECORD,
    )


def registry_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of main and staging, to spot a bad load before it is promoted."""
    dataset = Dataset(spark, data_dir)
    tables = {"drug_registry": dataset.registry(), "drug_staging": dataset.staging()}
    return quality.profile_tables(tables, DRUG_RECORD)


def registry_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check main for invalid dates, unknown former registration numbers and near-duplicate keys."""
    return quality.find_rule_violations(
        Dataset(spark, data_dir).registry(), REPORT_TIME
    )


def fetch_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the portal's failed fetches, retries and response times per hour."""
    return operations.summarize_fetch_health(Dataset(spark, data_dir).fetches())


def crawl_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on crawl jobs that fail repeatedly or whose cursor has stalled."""
    dataset = Dataset(spark, data_dir)
    return operations.build_failure_alerts(
        dataset.runs(), dataset.cursors(), ALERT_TIME
    )


def detect_crawl_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every run against its job's baseline volume, duration and interval, and flag outliers."""
    return anomalies.crawl_anomalies(Dataset(spark, data_dir).runs())


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct registrations staged each day and in the trailing week."""
    return sketches.distinct_keys(Dataset(spark, data_dir).staging(), DRUG_RECORD)


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between an edit and its ingestion."""
    return sketches.compute_ingest_lag(Dataset(spark, data_dir).staging(), DRUG_RECORD)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registration numbers and companies that account for at least 1% of staging rows."""
    return sketches.find_heavy_hitters(
        Dataset(spark, data_dir).staging(), [KEY, REGISTRANT, MANUFACTURER]
    )
