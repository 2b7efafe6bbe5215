"""Streaming aggregations over the topic.

Late messages must always be counted, so these streams have no watermark. Their state is one row
per hour, session, or (hour, registrant) pair, regardless of message volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from rxmirror.analytics.terms import REGISTRANT
from rxmirror.functions.times import floor_time, hour_start
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators.joins import filter_by_keys
from rxmirror.operators.messages import decode, with_parsed_records
from rxmirror.operators.ranking import top_k_with_total
from rxmirror.scratch import Saved, checkpoint_with_metrics
from rxmirror.sources.tables import KeyedTable, TableSpec
from rxmirror.streaming.subscription import MicroBatch, Subscription


def _sent_hour():
    return hour_start(col("sent_at")).alias("hour_start")


class ThroughputMonitor:
    """Maintains ``hours``: message, decode failure, record and byte counts per ``sent_at`` hour."""

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "hour_start timestamp_ntz, messages bigint, unreadable bigint, empty_arrays bigint, "
            "records bigint, payload_bytes bigint"
        )
        self.hours = KeyedTable.ensure(
            spark, f"{location}/hours", TableSpec.of(schema, "hour_start")
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        record_count = array_size("records")
        totals_df = (
            with_parsed_records(
                subscription.messages(), DRUG_RECORD.only(), exact_leaves=False
            )
            .groupBy(_sent_hour())
            .agg(
                count("*").alias("messages"),
                count_if(record_count.isNull()).alias("unreadable"),
                count_if(record_count == 0).alias("empty_arrays"),
                F.sum(zeroifnull(record_count)).alias("records"),
                F.sum(zeroifnull(octet_length("payload"))).alias("payload_bytes"),
            )
        )
        # Update mode emits full totals rather than deltas, so the upsert is idempotent on replay.
        return subscription.start(
            totals_df,
            lambda batch: self.hours.upsert(batch.rows, distinct=True),
            "update",
        )


class DowntimeMonitor:
    """Maintains ``sessions``: the topic's activity sessions, flagged if followed by downtime.

    A session ends when no message arrives for more than ``gap``. Messages in the same ``gap``-sized
    period always share a session, so each batch is pre-aggregated per period, in parallel. The
    small result is then merged with the stored sessions from that time onward, so a late message
    can merge two existing sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap: timedelta = timedelta(minutes=30),
        downtime: timedelta = timedelta(hours=6),
    ):
        self.gap = gap
        self.downtime = downtime
        schema = (
            "session_start timestamp_ntz, session_end timestamp_ntz, messages bigint, "
            "payload_bytes bigint, next_session_start timestamp_ntz, downtime boolean"
        )
        self.sessions = KeyedTable.ensure(
            spark, f"{location}/sessions", TableSpec.of(schema, "session_start")
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        messages_df = subscription.messages()
        sizes_df = messages_df.select(
            "sent_at", octet_length("payload").alias("payload_bytes")
        )
        return subscription.start(sizes_df, self.handle)

    def handle(self, batch: MicroBatch) -> None:
        """Merge a batch into ``sessions``, which tracks the last batch so a replay is a no-op."""
        if self.sessions.note().get("batch") == batch.name:
            return
        periods = checkpoint_with_metrics(
            batch.rows.groupBy(floor_time(col("sent_at"), self.gap).alias("period"))
            .agg(
                F.min("sent_at").alias("session_start"),
                F.max("sent_at").alias("session_end"),
                count("*").alias("messages"),
                F.sum(zeroifnull("payload_bytes")).alias("payload_bytes"),
            )
            .drop("period"),
            earliest=F.min("session_start").cast("string"),
        )
        if periods.count == 0:
            return
        batch_start = lit(periods.totals["earliest"]).cast("timestamp_ntz")
        existing_df = self.sessions.read()
        is_unaffected = coalesce(col("next_session_start") <= batch_start, lit(False))
        intervals_df = (
            existing_df.where(~is_unaffected)
            .select(periods.rows.columns)
            .union(periods.rows)
        )
        sessions_df = existing_df.where(is_unaffected).union(
            self._joined_up(intervals_df)
        )
        self.sessions.replace(sessions_df, batch=batch.name)

    def _joined_up(self, intervals_df: DataFrame) -> DataFrame:
        by_start = Window.orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_downtime = col("next_session_start") > col("session_end") + lit(
            self.downtime
        )
        return (
            intervals_df.withColumn(
                "after_gap", col("session_start") > max_previous_end + lit(self.gap)
            )
            .withColumn("session", count_if("after_gap").over(by_start))
            .groupBy("session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("messages").alias("messages"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
            .withColumn("next_session_start", lead("session_start").over(by_start))
            .withColumn("downtime", coalesce(is_downtime, lit(False)))
            .drop("session")
        )


class RegistrantTrafficMonitor:
    """Maintains ``leaders``: the top registrants by record count in windows that slide hourly.

    Each batch adds its record counts per hour and registrant to ``hours``, then re-ranks only the
    windows that contain those hours.
    """

    def __init__(
        self, spark: SparkSession, location: str, window_hours: int = 6, top_k: int = 5
    ):
        self.window_hours = window_hours
        self.places = top_k
        counts_schema = f"{REGISTRANT} bigint, records bigint"
        hours_spec = TableSpec.of(
            f"hour_start timestamp_ntz, {counts_schema}",
            "hour_start",
            REGISTRANT,
            bucket_by=["hour_start"],
        )
        leaders_spec = TableSpec.of(
            f"window_start timestamp_ntz, place int, {counts_schema}, window_records bigint",
            "window_start",
            "place",
            bucket_by=["window_start"],
        )
        self.hours = KeyedTable.ensure(spark, f"{location}/hours", hours_spec)
        self.leaders = KeyedTable.ensure(spark, f"{location}/leaders", leaders_spec)

    def start(self, subscription: Subscription) -> StreamingQuery:
        records_df = decode(
            subscription.messages(), DRUG_RECORD.only(REGISTRANT), ["sent_at"]
        )
        return subscription.start(records_df.where(isnotnull(REGISTRANT)), self.handle)

    def handle(self, batch: MicroBatch) -> None:
        """Update counts and rankings. ``hours`` tracks the last batch, so replays only re-rank."""
        keys = list(self.hours.spec.keys)
        batch_counts = checkpoint_with_metrics(
            batch.rows.groupBy(_sent_hour(), REGISTRANT).agg(
                count("*").alias("records")
            )
        )
        if self.hours.note().get("batch") != batch.name:
            existing_df = self.hours.read_around(batch_counts.rows).join(
                batch_counts.join_side, keys, "left_semi"
            )
            totals_df = (
                existing_df.union(batch_counts.rows)
                .groupBy(keys)
                .agg(F.sum("records").alias("records"))
            )
            self.hours.upsert(totals_df, distinct=True, batch=batch.name)
        affected_windows_df = batch_counts.rows.select(
            self._hours_from("hour_start", -1).alias("window_start")
        )
        self.leaders.upsert(
            self._rank(checkpoint_with_metrics(affected_windows_df.distinct())),
            distinct=True,
        )

    def _hours_from(self, start_column: str, direction: int) -> Column:
        """Explode into ``window_hours`` hourly rows, forward or backward from ``start_column``."""
        offsets = (
            timedelta(hours=direction * hours) for hours in range(self.window_hours)
        )
        return explode(array(*(col(start_column) + lit(offset) for offset in offsets)))

    def _rank(self, windows: Saved) -> DataFrame:
        required_hours_df = windows.rows.select(
            self._hours_from("window_start", +1).alias("hour_start")
        )
        totals_df = (
            filter_by_keys(
                self.hours.read_around(required_hours_df),
                required_hours_df,
                ["hour_start"],
            )
            .withColumn("window_start", self._hours_from("hour_start", -1))
            .groupBy("window_start", REGISTRANT)
            .agg(F.sum("records").alias("records"))
            .join(windows.join_side, "window_start", "left_semi")
        )
        order = [desc("records"), asc(REGISTRANT)]
        weight = col("records")
        top_df = top_k_with_total(
            totals_df, ["window_start"], order, self.places, weight, REGISTRANT
        )
        return top_df.withColumnRenamed("total", "window_records")
