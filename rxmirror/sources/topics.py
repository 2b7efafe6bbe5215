"""Topics of ordered, unkeyed messages, backed by Kafka or a folder.

Messages have the columns ``message_id`` (the position), ``sent_at``, ``payload`` and ``headers``.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    transform,
)

from rxmirror.files import Folder, repartition_if_few_splits
from rxmirror.functions.times import to_utc_ntz, timestamp_ntz_literal, utc_now
from rxmirror.scratch import write_with_metrics
from rxmirror.sources.schemas import MESSAGES_WITH_HEADERS

# A starting position: "earliest", "latest", a message id, or Kafka offsets as JSON.
Position = str | int


class Topic(Protocol):
    """A source for streaming jobs. If ``keeps_order`` is true, all micro-batches arrive in order."""

    spark: SparkSession
    keeps_order: bool

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""

    def pin(self, position: Position) -> Position:
        """Resolve ``position`` to a value that is stable across restarts."""

    def subscribe(self, position: Position, in_order: bool) -> DataFrame:
        """Stream messages starting from a ``position`` resolved by ``pin``.

        With ``in_order``, message order is preserved across micro-batches.
        """


class WritableTopic(Topic, Protocol):
    address: str

    def publish(self, messages: DataFrame) -> None:
        """Publish ``payload`` (string or binary) and, if present, ``headers``, in row order."""


def build_headers(*columns: str) -> Column:
    """Build a message headers map from the given columns, cast to strings."""
    values = (col(column).cast("string") for column in columns)
    return map_from_arrays(lit(list(columns)), array(*values)).alias("headers")


def with_header_columns(messages: DataFrame, **types: str) -> DataFrame:
    """Add the named headers as columns of the given types."""
    return messages.withColumns(
        {n: col("headers")[n].cast(dtype) for n, dtype in types.items()}
    )


def _headers_or_null(messages: DataFrame) -> Column:
    has_headers = "headers" in messages.columns
    return (col("headers") if has_headers else lit(None)).cast("map<string,string>")


class ArchivedTopic:
    """Messages saved as a Parquet file or folder, to be replayed as a batch or a stream.

    A micro-batch reads up to ``batch_bytes`` of files, by default 256 MB per core. Archive files
    are unordered, so a stream that requires ordering reads them all in a single micro-batch.
    Restore a large archive into a ``FolderTopic`` first.
    """

    keeps_order = False

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.batch_bytes = batch_bytes or spark.sparkContext.defaultParallelism * (
            256 << 20
        )

    def _pattern(self) -> str:
        # A file stream accepts a folder or a glob but not a single file; a glob matches either.
        return f"{self.path[:-1]}[{self.path[-1]}]"

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGES_WITH_HEADERS).parquet(self.path)

    def next_id(self) -> int:
        """Return an id greater than every existing message id."""
        max_id = self.read().agg(F.max("message_id")).first()[0]
        return 0 if max_id is None else max_id + 1

    def pin(self, position: Position) -> Position:
        return self.next_id() if position == "latest" else position

    def subscribe(self, position: Position, in_order: bool) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGES_WITH_HEADERS)
        if self.keeps_order or not in_order:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        messages = repartition_if_few_splits(
            reader.parquet(self._pattern()), self.path, "message_id"
        )
        if position == "earliest":
            return messages
        return messages.where(col("message_id") >= int(position))


class FolderTopic(ArchivedTopic):
    """A topic backed by a shared folder. Each publish atomically appends one segment.

    Spark streams files by modification time, so these times are set to increase in message order.
    On file systems that don't support this, the topic behaves like an ``ArchivedTopic``.
    """

    _SEGMENT = "segment-"

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        super().__init__(spark, path, batch_bytes)
        self.folder = Folder(spark, path)
        self.address = self.folder.uri

    @cached_property
    def keeps_order(self) -> bool:
        next_segment_id, metadata = self._end()
        return (
            metadata.get("timed", False)
            if next_segment_id
            else self.folder.keeps_times()
        )

    def _pattern(self) -> str:
        return f"{self.path}/{self._SEGMENT}*"

    def read(self) -> DataFrame:
        segment_paths = (
            f"{self.path}/{name}" for name in self.folder.names(self._SEGMENT)
        )
        return self.spark.read.schema(MESSAGES_WITH_HEADERS).parquet(*segment_paths)

    def next_id(self) -> int:
        return self._end()[1]["next_id"] or 0

    def publish(self, messages: DataFrame) -> None:
        segment_id, metadata = self._end()
        messages_with_ids = messages.select(
            (monotonically_increasing_id() + (metadata["next_id"] or 0)).alias(
                "message_id"
            ),
            timestamp_ntz_literal(utc_now()).alias("sent_at"),
            col("payload").cast("binary"),
            _headers_or_null(messages).alias("headers"),
        )
        self._add_segment(messages_with_ids, segment_id, metadata)

    def restore(self, messages: DataFrame) -> None:
        """Append messages that already have ids and timestamps, such as those from an archive."""
        self._add_segment(messages.orderBy("message_id"), *self._end())

    def _end(self) -> tuple[int, dict]:
        """Return the next segment id, and metadata with its minimum message id and file mtime."""
        segments = self.folder.names(self._SEGMENT)
        if not segments:
            return 0, {"next_id": None}
        last_segment = segments[-1]
        return (
            int(last_segment.removeprefix(self._SEGMENT)) + 1,
            self.folder.child(last_segment).note(),
        )

    def _add_segment(
        self, messages: DataFrame, segment_id: int, metadata: dict
    ) -> None:
        with self.folder.commit(
            f"{self._SEGMENT}{segment_id:010d}", metadata
        ) as temp_path:
            metrics = write_with_metrics(
                messages, temp_path, first=F.min("message_id"), last=F.max("message_id")
            )
            min_id, max_id = metrics["first"], metrics["last"]
            if max_id is not None:
                if metadata["next_id"] is not None and min_id < metadata["next_id"]:
                    raise ValueError(
                        f"message {min_id} lies before the end of {self.path}"
                    )
                metadata["next_id"] = max_id + 1
            temp_folder = Folder(self.spark, temp_path)
            names = sorted(
                temp_folder.names("part-"), key=lambda name: int(name.split("-")[1])
            )
            start_ms = max(metadata.get("next_time", 0), time.time_ns() // 1_000_000)
            mtimes_set = [
                temp_folder.child(name).set_time(mtime)
                for mtime, name in enumerate(names, start_ms)
            ]
            metadata.update(timed=all(mtimes_set), next_time=start_ms + len(names))


# A Kafka message's id is offset * MAX_KAFKA_PARTITIONS + partition.
MAX_KAFKA_PARTITIONS = 1 << 16
_KAFKA_MESSAGES_PER_CORE = 10_000


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids are unique and increase within each partition."""
    header_keys = array_distinct(col("headers.key"))
    header_values = transform(
        header_keys,
        lambda key: F.filter("headers", lambda h: h["key"] == key)[0]["value"].cast(
            "string"
        ),
    )
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("value").alias("payload"),
        map_from_arrays(header_keys, header_values).alias("headers"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    headers = map_entries(_headers_or_null(messages)).cast(
        "array<struct<key:string,value:binary>>"
    )
    return messages.select(
        col("payload").cast("binary").alias("value"), headers.alias("headers")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it.

    A micro-batch reads up to 10,000 messages per core unless ``maxOffsetsPerTrigger`` is set.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    keeps_order = True

    @property
    def address(self) -> str:
        return f"kafka://{self.servers}/{self.name}"

    def _configure(self, reader_or_writer, **overrides):
        num_cores = self.spark.sparkContext.defaultParallelism
        options = {
            "kafka.bootstrap.servers": self.servers,
            # Decoding is the bottleneck, so use all cores even for a single-partition topic.
            "minPartitions": num_cores,
            "maxOffsetsPerTrigger": num_cores * _KAFKA_MESSAGES_PER_CORE,
            **self.options,
            **overrides,
        }
        return reader_or_writer.format("kafka").options(**options)

    def read(self) -> DataFrame:
        reader = self._configure(
            self.spark.read, subscribe=self.name, includeHeaders=True
        )
        return from_kafka_records(reader.load())

    def pin(self, position: Position) -> Position:
        """Return ``position`` unchanged, since the connector checkpoints its starting offsets."""
        return position

    def subscribe(self, position: Position, in_order: bool) -> DataFrame:
        """Stream from ``position``. Kafka guarantees order within partitions, never across them."""
        reader = self._configure(
            self.spark.readStream,
            subscribe=self.name,
            includeHeaders=True,
            startingOffsets=position,
        )
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish messages, ordered only within a partition. Task retries may send duplicates."""
        self._configure(to_kafka_records(messages).write, topic=self.name).save()
