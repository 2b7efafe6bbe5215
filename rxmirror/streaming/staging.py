"""Streaming job that decodes the topic's messages and appends the records to staging."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from rxmirror.functions.times import timestamp_ntz_literal, utc_now
from rxmirror.jobs.export import staging_table
from rxmirror.jobs.warehouse import Warehouse
from rxmirror.layout import RecordLayout
from rxmirror.operators.messages import (
    decode,
    decode_keyed,
    message_faults,
    with_parsed_records,
)
from rxmirror.operators.ranking import Rank, top_row_per_key, rank_by_version
from rxmirror.scratch import checkpoint_with_metrics
from rxmirror.sources.database import Database
from rxmirror.streaming.subscription import MicroBatch, Subscription


def streamed_record_rank(layout: RecordLayout, nulls_win: bool = True) -> Rank:
    """Return the ranking for deduplicating streamed records: latest version, then last sent."""
    return rank_by_version(layout.version, "message_id", "pos", undated_wins=nulls_win)


def process_with_quarantine(
    batch: MicroBatch, warehouse: Warehouse, handler: Callable[[MicroBatch], Any]
) -> None:
    """Quarantine messages that are malformed or contain records without a key, then pass the batch
    with its parsed ``records`` to ``handler``. The batch is read and parsed only once.
    """
    layout = warehouse.layout
    is_invalid = size("faults") > 0
    parsed_df = (
        with_parsed_records(batch.rows, layout)
        .withColumn("faults", message_faults(layout.only(layout.key)))
        .withColumn("payload", when(is_invalid, col("payload")))
        .persist()
    )
    invalid_df = parsed_df.where(is_invalid).drop("records")
    try:
        # Run sequentially: concurrent jobs would each parse the partitions that aren't cached yet.
        warehouse.quarantine.append(invalid_df, batch.name)
        handler(replace(batch, rows=parsed_df))
    finally:
        parsed_df.unpersist()


@dataclass(frozen=True)
class StagingWriter:
    """Writes one micro-batch of messages to staging.

    Each batch is deduplicated by key, keeping the record that promotion would select, so the main
    table doesn't depend on batch boundaries. With ``dedup_within=["message_id"]``, records are
    deduplicated by key and message, which makes staging independent of batch boundaries too.

    Rows in a batch share an ``arrival_id`` and are identified by ``message_id`` and ``pos``. The
    ``arrival_id`` is ``arrival_offset`` plus the batch number, so a later batch wins ties
    regardless of message ids. If batches may arrive out of order (``in_order`` is false), they all
    use ``arrival_offset`` alone.

    A record without a key is dropped, or fails the whole batch in ``strict`` mode. In both cases
    its message is quarantined.
    """

    warehouse: Warehouse
    arrival_offset: int
    dedup_within: Sequence[str] = ()
    strict: bool = False
    in_order: bool = True
    source_zone: str = "UTC"

    @classmethod
    def for_subscription(
        cls,
        subscription: Subscription,
        warehouse: Warehouse,
        get_last_arrival: Callable[[], int | None] | None = None,
        **options,
    ) -> "StagingWriter":
        """Create a writer whose arrival ids follow ``get_last_arrival()``, evaluated when the
        stream first starts. Defaults to the last arrival id in the warehouse's staging table.
        """

        def get_next_arrival_id() -> int:
            last_id = (get_last_arrival or warehouse.staging.last_arrival)()
            return 0 if last_id is None else last_id + 1

        return cls(
            warehouse,
            subscription.remember("arrival_offset", get_next_arrival_id),
            in_order=subscription.topic.keeps_order,
            source_zone=subscription.source_zone,
            **options,
        )

    def staged_rows(self, batch: MicroBatch) -> DataFrame:
        layout = self.warehouse.layout
        decoder = decode if self.strict else decode_keyed
        records_df = decoder(batch.rows, layout, source_zone=self.source_zone)
        arrival_id = self.arrival_offset + (batch.number if self.in_order else 0)
        metadata_columns = {
            "arrival_id": lit(arrival_id).cast("long"),
            "batch_id": lit(batch.number).cast("long"),
            "staged_at": timestamp_ntz_literal(utc_now()),
        }
        latest_df = top_row_per_key(
            records_df, [*self.dedup_within, layout.key], streamed_record_rank(layout)
        )
        return latest_df.withColumns(metadata_columns)

    def __call__(self, batch: MicroBatch) -> None:
        def stage_batch(parsed_batch: MicroBatch) -> None:
            self.warehouse.staging.append(self.staged_rows(parsed_batch), batch.name)

        process_with_quarantine(batch, self.warehouse, stage_batch)


def stage_messages(
    subscription: Subscription,
    warehouse: Warehouse,
    dedup_within: Sequence[str] = (),
    strict: bool = False,
) -> StreamingQuery:
    """Stream the topic into ``warehouse.staging``; see ``StagingWriter``."""
    writer = StagingWriter.for_subscription(
        subscription, warehouse, dedup_within=dedup_within, strict=strict
    )
    return subscription.start(subscription.messages(), writer)


def stage_messages_in_database(
    subscription: Subscription,
    warehouse: Warehouse,
    database: Database,
    table_name: str,
) -> StreamingQuery:
    """Stream the topic into a database table; the warehouse stores only quarantined messages."""
    table = staging_table(warehouse.spark, database, table_name, warehouse.layout)
    writer = StagingWriter.for_subscription(subscription, warehouse, table.last_arrival)

    def stage_batch(parsed_batch: MicroBatch) -> None:
        table.append(checkpoint_with_metrics(writer.staged_rows(parsed_batch)).rows)

    return subscription.start(
        subscription.messages(),
        lambda batch: process_with_quarantine(batch, warehouse, stage_batch),
    )
