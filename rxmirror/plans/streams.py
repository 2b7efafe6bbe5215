"""Plans that run the streaming jobs until all of a dataset's messages are consumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, md5, octet_length

from rxmirror.analytics.terms import EXPIRY
from rxmirror.jobs.promote import get_latest_staged
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators.messages import MESSAGE_LEVEL_POS
from rxmirror.plans.sandbox import Sandbox
from rxmirror.sources.dataset import Dataset
from rxmirror.sources.tables import BatchTable, TableSpec
from rxmirror.streaming.dedup import BoundedRecordDeduplicator, RecordDeduplicator
from rxmirror.streaming.events import VersionTracker, WithdrawalMonitor
from rxmirror.streaming.monitors import (
    DowntimeMonitor,
    RegistrantTrafficMonitor,
    ThroughputMonitor,
)
from rxmirror.streaming.staging import stage_messages
from rxmirror.streaming.subscription import Subscription
from rxmirror.streaming.upsert import upsert_messages


def _create_subscription(
    spark: SparkSession, data_dir: str, purpose: str
) -> tuple[Sandbox, Subscription]:
    sandbox = Sandbox(spark, purpose)
    return sandbox, sandbox.subscribe(Dataset(spark, data_dir).topic())


def _create_ordered_subscription(
    spark: SparkSession, data_dir: str, purpose: str
) -> tuple[Sandbox, Subscription]:
    """Subscribe to a sorted copy of the topic, so any backlog arrives in bounded micro-batches."""
    sandbox = Sandbox(spark, purpose)
    sandbox.topic.restore(Dataset(spark, data_dir).topic().read())
    return sandbox, sandbox.subscribe(sandbox.topic)


def message_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic and record each message's size and checksum without decoding it."""
    sandbox, subscription = _create_subscription(spark, data_dir, "receipts")
    metadata_df = subscription.messages().select(
        "message_id",
        "sent_at",
        octet_length("payload").alias("payload_bytes"),
        md5("payload").alias("payload_md5"),
    )
    table = BatchTable.ensure(spark, sandbox.location, TableSpec(metadata_df.schema))
    query = subscription.start(
        metadata_df, lambda batch: table.append(batch.rows, batch.name)
    )
    query.awaitTermination()
    return table.read()


def stream_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty staging table and return the latest staged row per key."""
    sandbox, subscription = _create_subscription(spark, data_dir, "stream")
    warehouse = sandbox.set_up()
    stage_messages(subscription, warehouse).awaitTermination()
    latest_df = get_latest_staged(
        warehouse.staging.read("message_id", "pos"), DRUG_RECORD
    )
    return latest_df.select("message_id", "pos", *DRUG_RECORD.columns)


def stream_upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic directly into the main table and return it with each row's message ID."""
    sandbox, subscription = _create_subscription(spark, data_dir, "stream_upsert")
    warehouse = sandbox.set_up().load(main=Dataset(spark, data_dir).registry())
    upsert_messages(subscription, warehouse).awaitTermination()
    return warehouse.main.read("message_id").select(*DRUG_RECORD.columns, "message_id")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream's records, regardless of how far apart the duplicates arrive."""
    sandbox, subscription = _create_subscription(spark, data_dir, "distinct_records")
    deduplicator = RecordDeduplicator(spark, sandbox.location)
    deduplicator.start(subscription).awaitTermination()
    return deduplicator.records.read()


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records within the lookback window and quarantine messages that arrive later.

    ``outcome`` is ``emitted`` for a record passed downstream and ``late`` for a quarantined
    message, which has ``pos`` -1 and null record fields.
    """
    sandbox, subscription = _create_ordered_subscription(
        spark, data_dir, "recent_records"
    )
    deduplicator = BoundedRecordDeduplicator(spark, sandbox.location)
    deduplicator.start(subscription).awaitTermination()
    emitted_df = deduplicator.records.read().select(
        lit("emitted").alias("outcome"), "*"
    )
    late_df = deduplicator.late_messages.read().select(
        lit("late").alias("outcome"),
        "message_id",
        lit(MESSAGE_LEVEL_POS).alias("pos"),
        "sent_at",
    )
    return emitted_df.unionByName(late_df, allowMissingColumns=True)


def stream_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a registration is updated to a newer version."""
    sandbox, subscription = _create_ordered_subscription(
        spark, data_dir, "version_changes"
    )
    tracker = VersionTracker(spark, sandbox.location)
    tracker.start(subscription).awaitTermination()
    return tracker.events.read().drop(EXPIRY)


def stream_withdrawal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per withdrawal letter for registrations not yet withdrawn in the main table."""
    sandbox, subscription = _create_ordered_subscription(
        spark, data_dir, "withdrawal_alerts"
    )
    monitor = WithdrawalMonitor(
        spark, sandbox.location, lambda _: Dataset(spark, data_dir).registry()
    )
    monitor.start(subscription).awaitTermination()
    return monitor.alerts.read()


def stream_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages, records, bytes and decoding failures per hour."""
    sandbox, subscription = _create_subscription(spark, data_dir, "throughput")
    monitor = ThroughputMonitor(spark, sandbox.location)
    monitor.start(subscription).awaitTermination()
    return monitor.hours.read()


def stream_downtime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the messages and flag sessions followed by a long inactivity gap."""
    sandbox, subscription = _create_subscription(spark, data_dir, "downtime")
    monitor = DowntimeMonitor(spark, sandbox.location)
    monitor.start(subscription).awaitTermination()
    return monitor.sessions.read()


def stream_top_registrants_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five registrants by record count in each sliding six-hour window."""
    sandbox, subscription = _create_subscription(spark, data_dir, "registrant_traffic")
    monitor = RegistrantTrafficMonitor(spark, sandbox.location)
    monitor.start(subscription).awaitTermination()
    return monitor.leaders.read()
