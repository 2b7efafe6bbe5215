"""Event streams for version changes and for withdrawals not yet reflected in the main table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from rxmirror.analytics.terms import (
    DRUG_NAME,
    EXPIRY,
    KEY,
    REGISTRANT,
    VERSION,
    WITHDRAWAL_LETTER,
    is_withdrawn,
)
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators.joins import lookup_join, filter_by_keys
from rxmirror.operators.messages import decode_keyed
from rxmirror.operators.ranking import top_row_per_key
from rxmirror.operators.sequences import Sequences, max_before, lag_value, sum_before
from rxmirror.scratch import checkpoint_with_metrics
from rxmirror.sources.tables import BatchTable, KeyedTable, TableSpec
from rxmirror.streaming.subscription import MicroBatch, Subscription

_MIN_MESSAGE_ID = -(1 << 63)
_LAST_EVENT_SCHEMA = (
    f"{KEY} string, event_no bigint, message_id bigint, pos int, "
    f"{VERSION} timestamp_ntz, {EXPIRY} timestamp_ntz"
)
_EVENT_SCHEMA = (
    f"{_LAST_EVENT_SCHEMA}, previous_version timestamp_ntz, expiry_changed boolean"
)
_LETTER_KEYS = [KEY, "letter_url"]
_ALERT_SCHEMA = (
    f"{KEY} string, letter_url string, message_id bigint, sent_at timestamp_ntz, "
    f"{DRUG_NAME} string, {REGISTRANT} bigint"
)


def build_version_events(records_df: DataFrame, last_events: KeyedTable) -> DataFrame:
    """Return a numbered event for each record with a newer version than any before it for its key.

    Versions in ``records_df`` must be non-null. ``last_events`` holds each key's latest event from
    before these records, if any.
    """
    # Each key's stored event sorts first and is weighted by its event number, so the running sum
    # continues the numbering.
    candidates = checkpoint_with_metrics(
        records_df.withColumns({"weight": lit(1), "is_new": lit(True)})
    )
    if last_events.version():
        state_df = last_events.read_around(candidates.rows)
        prior_events_df = filter_by_keys(state_df, candidates.rows, [KEY]).withColumns(
            {"message_id": lit(_MIN_MESSAGE_ID), "is_new": lit(False)}
        )
        candidates = checkpoint_with_metrics(
            candidates.rows.unionByName(
                prior_events_df.withColumnRenamed("event_no", "weight")
            )
        )

    version = col(VERSION)
    previous_version = col("previous_version")
    expiry = col(EXPIRY)
    events = (
        Sequences.of(candidates, [KEY], ["message_id", "pos"])
        .measure(previous_version=max_before(version))
        .where(previous_version.isNull() | (version > previous_version))
        .measure(
            earlier_events=sum_before(col("weight")), previous_expiry=lag_value(expiry)
        )
    )
    return events.rows.where("is_new").select(
        KEY,
        (col("earlier_events") + 1).alias("event_no"),
        "message_id",
        "pos",
        version,
        expiry,
        previous_version,
        (
            previous_version.isNotNull() & ~expiry.eqNullSafe(col("previous_expiry"))
        ).alias("expiry_changed"),
    )


class VersionTracker:
    """Appends to ``events`` whenever a registration moves to a newer version.

    Each key's latest event is stored as state in the ``last_events`` table. Unlike a per-key
    stateful operator, this allows the records of a hot key to be spread across many tasks.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.events = BatchTable.ensure(
            spark, f"{location}/events", TableSpec.of(_EVENT_SCHEMA)
        )
        self.last_events = KeyedTable.ensure(
            spark, f"{location}/last_events", TableSpec.of(_LAST_EVENT_SCHEMA, KEY)
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        layout = DRUG_RECORD.only(KEY, VERSION, EXPIRY)
        messages_df = subscription.messages(in_order=True)
        records_df = decode_keyed(
            messages_df, layout, source_zone=subscription.source_zone
        )
        return subscription.start(records_df.where(isnotnull(VERSION)), self.handle)

    def handle(self, batch: MicroBatch) -> None:
        """Append the batch's version events and update the state.

        State is derived from the committed events, so a replay is unaffected by a partial update.
        """
        if not self.events.has_batch(batch.name):
            self.events.append(
                build_version_events(batch.rows, self.last_events), batch.name
            )
        events_df = self.events.read_batch(batch.name).select(
            self.last_events.spec.schema.names
        )
        self.last_events.upsert(
            top_row_per_key(events_df, [KEY], ["event_no"]), distinct=True
        )


class WithdrawalMonitor:
    """Appends to ``alerts`` once per withdrawal letter for a registration that is still valid.

    ``registry`` takes a batch's keys and returns a superset of the matching main table rows, like
    ``KeyedTable.read_around``. It is called for each batch, so newly promoted rows are visible. The
    ``raised`` table indexes past alerts by key, so a batch reads only the buckets for its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        registry: Callable[[DataFrame], DataFrame],
    ):
        self.registry = registry
        self.alerts = BatchTable.ensure(
            spark, f"{location}/alerts", TableSpec.of(_ALERT_SCHEMA)
        )
        raised_spec = TableSpec.of(f"{KEY} string, letter_url string", *_LETTER_KEYS)
        self.raised = KeyedTable.ensure(spark, f"{location}/raised", raised_spec)

    def start(self, subscription: Subscription) -> StreamingQuery:
        layout = DRUG_RECORD.only(KEY, WITHDRAWAL_LETTER)
        messages_df = subscription.messages(in_order=True)
        records_df = decode_keyed(messages_df, layout, ["message_id", "sent_at"])
        return subscription.start(records_df.where(is_withdrawn()), self.handle)

    def handle(self, batch: MicroBatch) -> None:
        if not self.alerts.has_batch(batch.name):
            self.alerts.append(self._new_alerts(batch.rows), batch.name)
        self.raised.upsert(
            self.alerts.read_batch(batch.name).select(_LETTER_KEYS), distinct=True
        )

    def _new_alerts(self, records_df: DataFrame) -> DataFrame:
        withdrawals = checkpoint_with_metrics(
            records_df.groupBy(KEY, col(WITHDRAWAL_LETTER).alias("letter_url")).agg(
                F.min("message_id").alias("message_id"),
                min_by("sent_at", "message_id").alias("sent_at"),
            )
        )
        valid_df = self.registry(withdrawals.rows).where(~is_withdrawn())
        matched_df = filter_by_keys(
            valid_df.select(KEY, DRUG_NAME, REGISTRANT), withdrawals.rows, [KEY]
        )
        alerts_df = lookup_join(
            withdrawals.rows, matched_df, [KEY], spread_by="letter_url", how="inner"
        )
        raised_df = self.raised.read_around(withdrawals.rows).join(
            withdrawals.join_side, _LETTER_KEYS, "left_semi"
        )
        return alerts_df.join(raised_df, _LETTER_KEYS, "left_anti")
