"""Streaming deduplication of records resent by the lookback window or by retries.

Records are duplicates only if all their typed fields match, so real updates are always emitted.
The state identifies each record by its 128-bit fingerprint.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxmirror.functions.rows import fingerprint
from rxmirror.functions.times import epoch_microseconds
from rxmirror.layout import DRUG_RECORD, RecordLayout
from rxmirror.operators.joins import filter_by_keys
from rxmirror.operators.messages import decode_keyed
from rxmirror.operators.ranking import top_row_with_aggregates
from rxmirror.operators.records import DEFAULT_LOOKBACK
from rxmirror.operators.sequences import Sequences, max_before
from rxmirror.scratch import Saved, checkpoint_with_metrics
from rxmirror.session import run_concurrently, get_salt_factor
from rxmirror.sources.schemas import MESSAGES, concat_schemas
from rxmirror.sources.tables import BatchTable, TableSpec
from rxmirror.streaming.subscription import MicroBatch, Subscription


class RecordDeduplicator:
    """Writes each distinct record to the ``records`` table exactly once, using unbounded state."""

    def __init__(
        self, spark: SparkSession, location: str, layout: RecordLayout = DRUG_RECORD
    ):
        self.layout = layout
        self.records = BatchTable.ensure(
            spark, f"{location}/records", TableSpec(layout.stored_schema)
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        # Streaming deduplication has no map-side step, so all duplicates of a record would be
        # shuffled to one task. The salted first pass limits that skew to one row per salt, and its
        # state expires after a day of processing time.
        num_salts = subscription.remember(
            "salts", lambda: get_salt_factor(self.records.spark)
        )
        deduplicated_df = (
            decode_keyed(
                subscription.messages(),
                self.layout,
                source_zone=subscription.source_zone,
            )
            .withColumn("digest", fingerprint(self.layout.columns))
            .withColumn("salt", pmod(xxhash64("message_id"), lit(num_salts)))
            .withColumn("seen_at", current_timestamp())
            .withWatermark("seen_at", "12 hours")
            .dropDuplicatesWithinWatermark(["digest", "salt"])
            .drop("seen_at")
            .dropDuplicates(["digest"])
            .select(self.layout.columns)
        )
        return subscription.start(deduplicated_df, self._append)

    def _append(self, batch: MicroBatch) -> None:
        if not self.records.append(batch.rows, batch.name):
            # A replayed batch must still be executed so that Spark commits its state.
            batch.rows.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class _ClockedBatch:
    messages: DataFrame
    clock: int | None


class BoundedRecordDeduplicator:
    """Deduplicates records, retaining state for only one ``lookback`` window.

    ``clock`` is the stream's high-water mark: the running maximum of ``sent_at`` in message order.
    A message more than the lookback behind it is written unchanged to ``late_messages``, because
    the state for its records may have expired. Records from other messages are written to
    ``records`` unless a duplicate was seen within the lookback.

    Spark's built-in watermark silently drops late rows and advances only between batches. The
    high-water mark advances per message, so the output doesn't depend on batch boundaries.
    """

    # A batch reads roughly at most (time buckets * parts per bucket) parts of the state table,
    # no matter how small the batches are.
    MEMORY_STRETCHES, PARTS_PER_STRETCH = 8, 8

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lookback: timedelta = DEFAULT_LOOKBACK,
        layout: RecordLayout = DRUG_RECORD,
    ):
        self.layout = layout
        self._lookback = lookback // timedelta(microseconds=1)
        lineage_schema = StructType.fromDDL(
            "message_id bigint, pos int, sent_at timestamp_ntz"
        )
        specs = {
            "records": TableSpec(concat_schemas(lineage_schema, layout.stored_schema)),
            "late_messages": TableSpec(MESSAGES),
            "memory": TableSpec.of(
                "digest struct<high:bigint,low:bigint>, last_seen bigint"
            ),
        }
        self.records, self.late_messages, self.memory = (
            BatchTable.ensure(spark, f"{location}/{name}", spec)
            for name, spec in specs.items()
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        handler = partial(self.handle, source_zone=subscription.source_zone)
        return subscription.start(subscription.messages(in_order=True), handler)

    def handle(self, batch: MicroBatch, source_zone: str = "UTC") -> None:
        """Deduplicate a micro-batch. State is written last, so a replay gives the same output."""
        if self.memory.has_batch(batch.name):
            return
        part_clocks = {
            part: self.memory.note(part)["clock"] for part in self.memory.parts()
        }
        clocked = self._with_clock(batch.rows, max(part_clocks.values(), default=None))
        is_late = epoch_microseconds(col("sent_at")) < self._horizon()
        late_df = clocked.messages.where(is_late).drop("clock")
        candidates = self._first_sightings(
            clocked.messages.where(~is_late), source_zone
        )
        run_concurrently(
            self.records.spark,
            lambda: self.records.append(
                self._unseen(candidates.rows, list(part_clocks)), batch.name
            ),
            lambda: self.late_messages.append(late_df, batch.name),
        )
        if clocked.clock is not None:
            watermark = clocked.clock - self._lookback
            unexpired_df = candidates.rows.where(col("last_seen") >= watermark)
            self.memory.append(
                unexpired_df["digest", "last_seen"], batch.name, clock=clocked.clock
            )
            self._tidy_memory(part_clocks, watermark)

    def _horizon(self) -> Column:
        return col("clock") - self._lookback

    def _with_clock(
        self, messages_df: DataFrame, previous_clock: int | None
    ) -> _ClockedBatch:
        clamped_time = greatest(
            epoch_microseconds(col("sent_at")), lit(previous_clock).cast("long")
        )
        times = checkpoint_with_metrics(
            messages_df.select("message_id", clamped_time.alias("own")),
            last=F.max("own"),
        )
        ordered_times = Sequences.of(times, keys=[], order=["message_id"])
        clocks_df = ordered_times.measure(earlier=max_before(col("own"))).rows.select(
            "message_id", greatest("own", "earlier").alias("clock")
        )
        clocked_df = messages_df.join(
            checkpoint_with_metrics(clocks_df).join_side, "message_id"
        )
        return _ClockedBatch(clocked_df, times.totals["last"])

    def _first_sightings(self, messages_df: DataFrame, source_zone: str) -> Saved:
        """Return each record's first occurrence and latest ``clock`` per lookback-sized period.

        Later occurrences in a period are always duplicates, so they are dropped before the shuffle.
        """
        passthrough_columns = ["message_id", "sent_at", "clock"]
        records_df = decode_keyed(
            messages_df, self.layout, passthrough_columns, source_zone
        )
        group_keys = {
            "digest": fingerprint(self.layout.columns),
            "period": col("clock") - pmod("clock", lit(self._lookback)),
        }
        earliest_first = [-col("message_id"), -col("pos")]
        return checkpoint_with_metrics(
            top_row_with_aggregates(
                records_df.withColumns(group_keys),
                list(group_keys),
                earliest_first,
                last_seen=F.max("clock"),
            )
        )

    def _unseen(self, candidates_df: DataFrame, state_parts: list[str]) -> DataFrame:
        if state_parts:
            state_df = (
                filter_by_keys(
                    self.memory.read(parts=state_parts), candidates_df, ["digest"]
                )
                .groupBy("digest")
                .agg(F.max("last_seen").alias("last_seen"))
            )
            candidates_df = candidates_df.unionByName(
                state_df, allowMissingColumns=True
            )
        previous_last_seen = lag("last_seen").over(
            Window.partitionBy("digest").orderBy("period")
        )
        return (
            candidates_df.withColumn("seen_before", previous_last_seen)
            .where(isnotnull("period"))
            .where(isnull("seen_before") | (col("seen_before") < self._horizon()))
            .select(self.records.spec.schema.names)
        )

    def _tidy_memory(self, part_clocks: dict[str, int], watermark: int) -> None:
        """Evict expired state parts and compact any time bucket that has too many parts."""
        if expired_parts := [
            part for part, clock in part_clocks.items() if clock < watermark
        ]:
            self.memory.retire(expired_parts)
        bucket_width = max(self._lookback // self.MEMORY_STRETCHES, 1)
        active_parts = sorted(part_clocks.keys() - expired_parts, key=part_clocks.get)
        for _, parts in groupby(
            active_parts, lambda part: part_clocks[part] // bucket_width
        ):
            if len(parts := list(parts)) > self.PARTS_PER_STRETCH:
                self.memory.retire(
                    parts, self.memory.read(parts=parts), clock=part_clocks[parts[-1]]
                )
