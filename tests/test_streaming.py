"""Tests for streaming queries with incremental message delivery, crashes and restarts."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rxmirror.jobs.promote import promote
from rxmirror.plans.cross_checks import load_sql
from rxmirror.session import overriding
from rxmirror.sources.dataset import Dataset
from rxmirror.sources.schemas import MESSAGES
from rxmirror.sources.tables import BatchTable, KeyedTable
from rxmirror.sources.topics import MAX_KAFKA_PARTITIONS, ArchivedTopic, FolderTopic
from rxmirror.streaming.dedup import BoundedRecordDeduplicator, RecordDeduplicator
from rxmirror.streaming.events import VersionTracker, WithdrawalMonitor
from rxmirror.streaming.monitors import (
    DowntimeMonitor,
    RegistrantTrafficMonitor,
    ThroughputMonitor,
)
from rxmirror.streaming.staging import (
    StagingWriter,
    stage_messages,
    process_with_quarantine,
)
from rxmirror.streaming.subscription import MicroBatch, Subscription
from tests.helpers import (
    STAGING_SCHEMA,
    SimulatedCrash,
    assert_same_rows,
    with_read_counter,
    crashing,
    deliver_messages,
    make_df,
    june,
    message,
    query,
    make_registration,
    sent,
    collect_tuples,
)
from tests.odd_dataset import EdgeCaseTables, write_dataset


class CrashBeforeCommit(Subscription):
    """Subscription that processes a batch, then crashes before the checkpoint commit."""

    def start(self, df, handler, output_mode="append"):
        def handle_and_crash(batch):
            handler(batch)
            raise SimulatedCrash("before the commit")

        return super().start(df, handle_and_crash, output_mode)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(
        spark,
        write_dataset(tmp_path_factory.mktemp("streams"), EdgeCaseTables(seed=2).all()),
    )


@pytest.fixture
def feed(data, topic, subscription):
    """Run a stream over the messages in three chunks, replaying the second after a crash."""

    def run_stream(start_query):
        messages = collect_tuples(data.messages())
        deliver_messages(topic, *messages[:25])
        start_query(subscription).awaitTermination()
        deliver_messages(topic, *messages[25:60])
        with pytest.raises(StreamingQueryException, match="before the commit"):
            start_query(
                CrashBeforeCommit(topic, subscription.checkpoint)
            ).awaitTermination()
        deliver_messages(topic, *messages[60:])
        start_query(subscription).awaitTermination()

    return run_stream


def assert_matches_sql(df, data, plan, where="true", drop=()):
    expected = query(
        data.folder, f"FROM ({load_sql(plan)}) WHERE {where}"
    ).drop_columns(drop)
    assert expected.num_rows > 0
    assert_same_rows(df.select(expected.column_names).toArrow(), expected)


def test_strict_stream_fails_on_null_key(warehouse, topic, subscription):
    deliver_messages(topic, message(1, [sent("K"), sent(None)]))
    with pytest.raises(StreamingQueryException, match="KeyRuleError"):
        stage_messages(subscription, warehouse, strict=True).awaitTermination()
    assert (warehouse.staging.parts(), warehouse.quarantine.read().count()) == ([], 1)


def test_backlog_is_processed_in_order_in_bounded_batches(spark, data, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic", batch_bytes=1)
    messages = collect_tuples(data.messages())
    two_file_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    with overriding(spark, two_file_conf):
        deliver_messages(topic, *reversed(messages[:40]))
        deliver_messages(topic, *reversed(messages[40:]))
    tracker = VersionTracker(spark, str(tmp_path))
    tracker.start(Subscription(topic, f"{tmp_path}/checkpoint")).awaitTermination()
    assert len(tracker.events.parts()) == 4
    assert_matches_sql(tracker.events.read(), data, "stream_version_changes")


def test_archived_topic_handles_out_of_order_files(spark, warehouse, tmp_path):
    for message_id in (2, 1):
        df = make_df(spark, MESSAGES, [message(message_id, [sent("K", june(1))])])
        df.coalesce(1).write.parquet(f"{tmp_path}/archive", mode="append")
    topic = ArchivedTopic(spark, f"{tmp_path}/archive", batch_bytes=1)
    stage_messages(Subscription(topic, f"{tmp_path}/a"), warehouse).awaitTermination()
    tracker = VersionTracker(spark, str(tmp_path))
    tracker.start(Subscription(topic, f"{tmp_path}/b")).awaitTermination()
    assert (len(promote(warehouse).parts), len(tracker.events.parts())) == (2, 1)
    assert collect_tuples(warehouse.main.read("message_id"), "message_id") == [(2,)]


def test_later_batch_wins_tie_despite_lower_kafka_offset(spark, warehouse):
    writer = StagingWriter(warehouse, arrival_offset=0)
    for batch_id, (offset, partition) in enumerate([(900, 0), (3, 1)]):
        items = [sent("K", june(1), tenThuoc=f"batch {batch_id}")]
        df = make_df(
            spark, MESSAGES, [message(offset * MAX_KAFKA_PARTITIONS + partition, items)]
        )
        writer(MicroBatch(df, batch_id, "stream"))
    promote(warehouse)
    assert collect_tuples(warehouse.main.read(), "tenthuoc") == [("batch 1",)]


def arrivals(spark, *ids):
    return make_df(
        spark,
        STAGING_SCHEMA,
        [make_registration("K", arrival_id=arrival) for arrival in ids],
    )


def test_arrival_offset_is_resolved_without_scanning_backlog(
    spark, warehouse, subscription
):
    staging = warehouse.staging
    staging.append(arrivals(spark, 90), "first")
    staging.retire(staging.parts(), replacement=arrivals(spark, 7, 3))
    staging.append(arrivals(spark, 5), "second")
    for file in Path(staging.folder.path).rglob("*.parquet"):
        file.write_text("made unreadable for the test")
    assert StagingWriter.for_subscription(subscription, warehouse).arrival_offset == 8


@pytest.mark.parametrize(
    ("measured", "unmeasured", "offset"),
    [
        ([], [], 0),
        ([None], [None], 0),
        ([-5, None], [], -4),
        ([4, 4, 0], [2], 5),
        ([2], [None, 6, 6], 7),
    ],
)
def test_arrival_offset_starts_after_backlog(
    spark, warehouse, subscription, measured, unmeasured, offset
):
    staging = warehouse.staging
    staging.append(arrivals(spark, *measured), "measured")
    BatchTable(spark, staging.folder.path, staging.spec).append(
        arrivals(spark, *unmeasured), "old"
    )
    assert (
        StagingWriter.for_subscription(subscription, warehouse).arrival_offset == offset
    )


def test_staging_and_quarantine_read_source_once(warehouse, topic, subscription):
    deliver_messages(topic, message(1, [sent("K")]), message(2, b"unreadable"))
    streaming_query = stage_messages(subscription, warehouse)
    streaming_query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in streaming_query.recentProgress) == 2
    )


def test_parsed_batch_is_materialized_before_handler_runs(spark, warehouse):
    messages, read_counter = with_read_counter(
        make_df(spark, MESSAGES, [message(n, []) for n in range(3)])
    )
    read_counts = []

    def handler(parsed):
        read_counts.append(read_counter.value)
        parsed.rows.collect()
        read_counts.append(read_counter.value)

    process_with_quarantine(MicroBatch(messages, 0, "stream"), warehouse, handler)
    assert read_counts == [3, 3]


@pytest.mark.parametrize("table", ["quarantine", "staging"])
def test_staging_and_quarantine_writes_are_idempotent_on_replay(
    spark, warehouse, table
):
    # The malformed messages are synthetic test data.
    duplicates = [message(1, [sent("K"), sent(None), sent("")])] * 2
    messages = [*duplicates, message(2, None), message(3, b"[{"), message(4, [])]
    batch = MicroBatch(make_df(spark, MESSAGES, messages), 0, "stream")
    writer = StagingWriter(warehouse, arrival_offset=0)
    with crashing(getattr(warehouse, table), "append"):
        writer(batch)
    writer(batch)
    assert collect_tuples(warehouse.staging.read(), "sodangky") == [("",), ("K",)]
    assert collect_tuples(
        warehouse.quarantine.read(), "message_id", "faults.reason"
    ) == [
        *[(1, ["null_key"])] * 2,
        (2, ["empty"]),
        (3, ["unreadable"]),
    ]


def test_local_mode_caps_state_partitions_at_core_count(spark, subscription, tmp_path):
    deliver_messages(subscription.topic, message(1, []))
    with overriding(spark, {"spark.sql.shuffle.partitions": "5000"}):
        streaming_query = ThroughputMonitor(spark, str(tmp_path)).start(subscription)
        streaming_query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    [state_operator] = streaming_query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism


def test_cluster_uses_rocksdb_state_store(spark, subscription, tmp_path, monkeypatch):
    monkeypatch.setattr("rxmirror.streaming.subscription.is_local", lambda _: False)
    deliver_messages(subscription.topic, message(1, [sent("K"), sent("K")]))
    deduplicator = RecordDeduplicator(spark, str(tmp_path))
    streaming_query = deduplicator.start(subscription)
    streaming_query.awaitTermination()
    assert (
        "rocksdbSstFileSize"
        in streaming_query.lastProgress.stateOperators[0].customMetrics
    )
    assert deduplicator.records.read().count() == 1


def test_dedup_state_expires_after_lookback(spark, topic, subscription, tmp_path):
    deduplicator = BoundedRecordDeduplicator(spark, str(tmp_path))
    epsilon = timedelta(microseconds=1)
    for message_id, sent_at in enumerate(
        [june(1), june(2), june(3) + epsilon, june(2)]
    ):
        deliver_messages(topic, message(message_id, [sent("K")], sent_at))
        deduplicator.start(subscription).awaitTermination()
    assert collect_tuples(deduplicator.records.read(), "message_id") == [(0,), (2,)]
    assert collect_tuples(deduplicator.late_messages.read(), "message_id") == [(3,)]
    assert deduplicator.memory.read().count() == 1


def test_dedup_state_is_compacted_across_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BoundedRecordDeduplicator, "PARTS_PER_STRETCH", 1)
    deduplicator = BoundedRecordDeduplicator(spark, str(tmp_path))
    for batch_id, key in enumerate("abca"):
        df = make_df(
            spark, MESSAGES, [message(batch_id, [sent(key)], june(1, 0, batch_id))]
        )
        deduplicator.handle(MicroBatch(df, batch_id, "stream"))
    assert len(deduplicator.memory.parts()) == 2
    assert collect_tuples(deduplicator.records.read(), "sodangky") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_version_changes_match_sql(spark, data, feed, tmp_path, either_scale):
    tracker = VersionTracker(spark, str(tmp_path))
    feed(tracker.start)
    assert_matches_sql(tracker.events.read(), data, "stream_version_changes")


def test_crash_before_state_upsert_does_not_duplicate_events(
    spark, topic, subscription, tmp_path
):
    tracker = VersionTracker(spark, str(tmp_path))
    deliver_messages(topic, message(1, [sent("K", june(2))]))
    with crashing(tracker.last_events, "upsert"):
        tracker.start(subscription).awaitTermination()
    deliver_messages(topic, message(2, [sent("K", june(2)), sent("K", june(3))]))
    tracker.start(subscription).awaitTermination()
    events = collect_tuples(tracker.events.read(), "event_no", "previous_version")
    assert events == [(1, None), (2, june(2))]


def test_withdrawal_alerts_match_sql(
    spark, data, feed, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "BUCKET_ROWS", 4)
    monitor = WithdrawalMonitor(
        spark, str(tmp_path), warehouse.load(data.registry()).main.read_around
    )
    feed(monitor.start)
    assert_matches_sql(monitor.alerts.read(), data, "stream_withdrawal_alerts")


@pytest.mark.parametrize(
    ("monitor_type", "result", "plan"),
    [
        (
            ThroughputMonitor,
            lambda monitor: monitor.hours.read(),
            "stream_throughput_hourly",
        ),
        (
            DowntimeMonitor,
            lambda monitor: monitor.sessions.read(),
            "stream_downtime_sessions",
        ),
        (
            RegistrantTrafficMonitor,
            lambda monitor: monitor.leaders.read(),
            "stream_top_registrants_sliding",
        ),
    ],
    ids=["throughput", "downtime", "registrants"],
)
def test_monitors_match_sql(spark, data, feed, tmp_path, monitor_type, result, plan):
    monitor = monitor_type(spark, str(tmp_path))
    feed(monitor.start)
    assert_matches_sql(result(monitor), data, plan)


def test_late_message_merges_two_sessions(spark, topic, subscription, tmp_path):
    monitor = DowntimeMonitor(spark, str(tmp_path))
    deliver_messages(topic, message(1, [], june(1, 0)), message(2, [], june(1, 1)))
    monitor.start(subscription).awaitTermination()
    assert collect_tuples(monitor.sessions.read(), "messages") == [(1,), (1,)]
    deliver_messages(topic, message(3, [], june(1, 0, 30)))
    monitor.start(subscription).awaitTermination()
    assert collect_tuples(monitor.sessions.read(), "messages") == [(3,)]


@pytest.mark.parametrize(
    ("position", "keys"), [("earliest", "abc"), ("latest", "c"), (2, "bc")]
)
def test_starting_position_applies_only_to_first_run(
    warehouse, topic, subscription, position, keys
):
    subscription = replace(subscription, starting_position=position)
    deliver_messages(topic, message(1, [sent("a")]), message(2, [sent("b")]))
    stage_messages(subscription, warehouse).awaitTermination()
    deliver_messages(topic, message(3, [sent("c")]))
    stage_messages(subscription, warehouse).awaitTermination()
    assert collect_tuples(warehouse.staging.read(), "sodangky") == [
        (key,) for key in keys
    ]


def test_running_stream_processes_new_messages(warehouse, topic, subscription):
    streaming_query = stage_messages(
        replace(subscription, interval="100 milliseconds"), warehouse
    )
    try:
        for message_id in range(2):
            deliver_messages(topic, message(message_id, [sent("K")]))
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_tuples(warehouse.staging.read(), "batch_id", "sodangky") == [
        (0, "K"),
        (1, "K"),
    ]
