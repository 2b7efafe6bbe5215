"""Sync: run the extract, stream and promote stages in sequence."""

from dataclasses import dataclass
from datetime import timedelta

from rxmirror.jobs.extract import CursorTime, ExtractResult, extract
from rxmirror.jobs.promote import (
    PromotionResult,
    recover_interrupted_promotion,
    promote,
)
from rxmirror.jobs.warehouse import Warehouse
from rxmirror.operators.records import DEFAULT_LOOKBACK
from rxmirror.sources.portal import PageSource
from rxmirror.sources.topics import WritableTopic
from rxmirror.streaming.staging import stage_messages
from rxmirror.streaming.subscription import Subscription


@dataclass(frozen=True)
class SyncResult:
    extraction: ExtractResult
    promotion: PromotionResult


def sync(
    source: PageSource,
    topic: WritableTopic,
    warehouse: Warehouse,
    checkpoint: str,
    lookback: timedelta = DEFAULT_LOOKBACK,
    newer_only: bool = False,
    source_zone: str = "UTC",
    cursor_time: CursorTime = "end",
) -> SyncResult:
    """Bring the main table up to date with the portal, the topic and the staging backlog.

    Every stage is idempotent, so rerunning the sync after an interruption at any point produces
    the same main table. See ``extract`` for ``source_zone`` and ``cursor_time``.
    """
    recover_interrupted_promotion(warehouse)
    extraction = extract(source, topic, warehouse, lookback, source_zone, cursor_time)
    subscription = Subscription(topic, checkpoint, source_zone=source_zone)
    stage_messages(subscription, warehouse).awaitTermination()
    return SyncResult(extraction, promote(warehouse, newer_only))
