"""Individual pipeline steps from portal response to main table, each run over a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rxmirror.analytics.crawls import replay_cursor_filter
from rxmirror.analytics.terms import KEY, MANUFACTURER_ADDRESS, MANUFACTURER_COUNTRY
from rxmirror.functions.times import hour_start
from rxmirror.jobs.promote import get_latest_staged, build_staged_rank
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators import messages
from rxmirror.operators.merge import upsert
from rxmirror.operators.pages import compute_page_status, planned_pages, explode_items
from rxmirror.operators.ranking import top_row_with_aggregates
from rxmirror.operators.records import (
    DEFAULT_LOOKBACK,
    cast_types_with_failure_count,
    flatten,
)
from rxmirror.scratch import new_output_path
from rxmirror.session import run_concurrently
from rxmirror.sources.dataset import Dataset
from rxmirror.streaming.staging import streamed_record_rank

PORTAL_ZONE = "+07:00"


def paged_source_scan(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Derive each run's expected pages from its item count, with their fetch status and attempts.

    Runs without a count are written to a separate Parquet table.
    """
    crawl = Dataset(spark, data_dir).portal().crawl()
    runs_without_count = crawl.runs.where(planned_pages().isNull())
    status_df, _ = run_concurrently(
        spark,
        lambda: compute_page_status(crawl.runs, crawl.fetches),
        lambda: runs_without_count.write.parquet(
            store or new_output_path(spark, "runs_without_count")
        ),
    )
    return status_df


def unwrap_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every response and explode it into one row per item, with nested string fields."""
    return explode_items(
        Dataset(spark, data_dir).fetches(), DRUG_RECORD, keep=["fetch_id"]
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every archived item into the record's columns, keeping values as raw strings."""
    return flatten(Dataset(spark, data_dir).archive(), DRUG_RECORD, keep=["record_id"])


def derive_full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived manufacturer's address, country and derived full address."""
    return flatten_records(spark, data_dir).select(
        "record_id", MANUFACTURER_ADDRESS, MANUFACTURER_COUNTRY, "fulladdress"
    )


def normalize_timestamps_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived timestamp strings to UTC, assuming the portal's zone if there is no offset."""
    timestamp_layout = DRUG_RECORD.only(
        *(field.column for field in DRUG_RECORD.fields if field.is_time)
    )
    raw_df = flatten(
        Dataset(spark, data_dir).archive(), timestamp_layout, keep=["record_id"]
    )
    return cast_types_with_failure_count(
        raw_df, timestamp_layout, "bad_times", PORTAL_ZONE
    )


def cast_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the archived IDs and drug class to integers. The standard's code remains a string."""
    numeric_columns = [field.column for field in DRUG_RECORD.fields if field.is_number]
    code_layout = DRUG_RECORD.only(*numeric_columns, "tieuchuanid")
    raw_df = flatten(
        Dataset(spark, data_dir).archive(), code_layout, keep=["record_id"]
    )
    return cast_types_with_failure_count(raw_df, code_layout, "bad_numbers")


def filter_modified_since(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Replay the cursor filter over all archived crawls and write out the rejected items."""
    dataset = Dataset(spark, data_dir)
    accepted_df, rejected_df = replay_cursor_filter(
        dataset.archive(), dataset.runs(), DRUG_RECORD, DEFAULT_LOOKBACK
    )
    rejected_df.write.parquet(store or new_output_path(spark, "undated_items"))
    return accepted_df


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the topic's messages into one row per record, keeping the raw field values."""
    return messages.explode_records(Dataset(spark, data_dir).messages(), DRUG_RECORD)


def decode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic as a batch and decode it into typed records without dropping any."""
    return messages.decode(Dataset(spark, data_dir).messages(), DRUG_RECORD)


def dedup_within_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each hourly batch, keeping the top-ranked record and copy count for each key."""
    messages_df = (
        Dataset(spark, data_dir)
        .messages()
        .withColumn("batch_start", hour_start(col("sent_at")))
    )
    records_df = messages.decode_keyed(
        messages_df, DRUG_RECORD, keep=["batch_start", "message_id"]
    )
    deduped_df = top_row_with_aggregates(
        records_df,
        ["batch_start", KEY],
        streamed_record_rank(DRUG_RECORD),
        copies=count("*"),
    )
    return deduped_df.select(
        "batch_start", "message_id", "pos", "copies", *DRUG_RECORD.columns
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged row that would be promoted for each key, with the key's row count."""
    staged_df = Dataset(spark, data_dir).staging().drop("staged_at")
    rank = build_staged_rank(staged_df, DRUG_RECORD)
    latest_df = top_row_with_aggregates(staged_df, [KEY], rank, staged_rows=count("*"))
    return latest_df.select(
        "arrival_id", "batch_id", "staged_rows", *DRUG_RECORD.columns
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry with the latest staged rows upserted, without storing the result."""
    dataset = Dataset(spark, data_dir)
    changes_df = get_latest_staged(dataset.staging(), DRUG_RECORD).select(
        DRUG_RECORD.columns
    )
    return upsert(dataset.registry().select(DRUG_RECORD.columns), changes_df, [KEY])
