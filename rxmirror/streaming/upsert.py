"""Upsert records from the topic directly into the main table, bypassing staging and promotion."""

from pyspark.sql.streaming import StreamingQuery

from rxmirror.jobs.warehouse import Warehouse
from rxmirror.operators.merge import drop_superseded_changes
from rxmirror.operators.messages import decode_keyed
from rxmirror.operators.ranking import top_row_per_key
from rxmirror.scratch import checkpoint_with_metrics
from rxmirror.streaming.staging import process_with_quarantine
from rxmirror.streaming.subscription import MicroBatch, Subscription


def merge_batch(
    batch: MicroBatch, warehouse: Warehouse, source_zone: str = "UTC"
) -> None:
    """Upsert records newer than the existing row, by version (nulls lowest), then message order.

    The main table tracks each row's source message, so the merge is idempotent and independent of
    batch order. Only the buckets for the batch's keys are read.
    """
    layout = warehouse.layout
    main_table = warehouse.main
    keys = [layout.key]
    rank = [layout.version, "message_id", "pos"]
    records_df = decode_keyed(batch.rows, layout, source_zone=source_zone)
    incoming_df = checkpoint_with_metrics(top_row_per_key(records_df, keys, rank)).rows
    table_version = main_table.version()
    existing_df = main_table.read_around(
        incoming_df, "message_id", "pos", version=table_version
    )
    updates_df = drop_superseded_changes(
        incoming_df, existing_df, keys, rank, keep_ties=False
    )
    main_table.upsert(updates_df, based_on=table_version, distinct=True)


def upsert_messages(subscription: Subscription, warehouse: Warehouse) -> StreamingQuery:
    """Merge every micro-batch into ``warehouse.main`` and quarantine invalid messages."""

    def upsert_batch(parsed_batch: MicroBatch) -> None:
        merge_batch(parsed_batch, warehouse, subscription.source_zone)

    return subscription.start(
        subscription.messages(),
        lambda batch: process_with_quarantine(batch, warehouse, upsert_batch),
    )
