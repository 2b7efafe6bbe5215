"""Checkpointed topic subscriptions for streaming consumers."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxmirror.files import Folder, NumberedPaths
from rxmirror.session import (
    SHUFFLE_PARTITIONS_SETTING,
    is_local,
    overriding,
    get_shuffle_partitions,
)
from rxmirror.sources.topics import Position, Topic

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows. A replay has the same ``number`` and ``name`` as the first attempt."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def name(self) -> str:
        """A batch identifier that is unique across streams, unlike ``number`` (0-based in each)."""
        return NumberedPaths.member(self.stream_id, self.number)


@dataclass(frozen=True)
class Subscription:
    """A topic, a checkpoint location, and the starting position to use if no checkpoint exists.

    With a trigger ``interval``, such as ``"10 seconds"``, the stream runs until it is stopped.
    Without one, it processes the available messages and terminates. Consumers interpret record
    timestamps that have no UTC offset in ``source_zone``.
    """

    topic: Topic
    checkpoint: str
    starting_position: Position = "earliest"
    interval: str | None = None
    source_zone: str = "UTC"

    def remember(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return a checkpointed setting, initializing it with ``default_factory`` on first use."""
        settings_dir = Folder(self.topic.spark, f"{self.checkpoint}/settings")
        if not settings_dir.child(name).exists():
            settings_dir.commit_note(name, {name: default_factory()})
        return settings_dir.child(name).note()[name]

    def messages(self, in_order: bool = False) -> DataFrame:
        """Read the topic as a stream. Set ``in_order`` if batches must follow message order."""
        position = self.remember(
            "position", lambda: self.topic.pin(self.starting_position)
        )
        return self.topic.subscribe(position, in_order).select(
            "message_id", "sent_at", "payload"
        )

    def start(
        self,
        df: DataFrame,
        handler: Callable[[MicroBatch], Any],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch of ``df``, a stream derived from ``messages()``."""
        stream_id = self.remember("stream_id", lambda: uuid.uuid4().hex)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(MicroBatch(batch_df, batch_id, stream_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A streaming query copies the session config when it starts.
        with overriding(df.sparkSession, _state_store_settings(df.sparkSession)):
            return (
                df.writeStream.foreachBatch(process_batch)
                .outputMode(output_mode)
                .option("checkpointLocation", f"{self.checkpoint}/progress")
                .trigger(**trigger)
                .start()
            )


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """On a cluster, use RocksDB to keep state off-heap unless a provider is already configured.

    In local mode, cap shuffle partitions at the number of cores: Spark never coalesces state store
    partitions, and each costs a commit per batch.
    """
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        return (
            {SHUFFLE_PARTITIONS_SETTING: str(cores)}
            if get_shuffle_partitions(spark) > cores
            else {}
        )
    return {
        _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    }
