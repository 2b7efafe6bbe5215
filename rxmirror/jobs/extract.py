"""Extract: publish portal records modified since each job's cursor, then advance the cursor."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_xor,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rxmirror.functions.casts import parse_time
from rxmirror.functions.json_text import to_json_text
from rxmirror.functions.times import timestamp_ntz_literal
from rxmirror.jobs.warehouse import Warehouse
from rxmirror.layout import RecordLayout
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.messages import encode_pages, build_record_struct
from rxmirror.operators.pages import (
    PAGE_KEYS,
    complete_runs,
    select_fetches_in_page_order,
    with_items,
)
from rxmirror.operators.records import (
    DEFAULT_LOOKBACK,
    flatten_fields,
    flatten,
    is_modified_since,
    version_error_reason,
)
from rxmirror.scratch import Saved, checkpoint_with_metrics, written
from rxmirror.session import run_concurrently
from rxmirror.sources.portal import ArchivedCrawl, Crawl, PageSource
from rxmirror.sources.tables import KeyedTable
from rxmirror.sources.topics import WritableTopic, build_headers

log = logging.getLogger(__name__)

# The new cursor value: the start or end time of the job's run, or a fixed UTC timestamp.
CursorTime = Literal["start", "end"] | datetime
_RUN_TIMES = {"start": "started_at", "end": "last_fetch_at"}


@dataclass(frozen=True)
class ExtractResult:
    """Result of an extract. ``repeated`` is True if it was skipped as a rerun of the last one."""

    outcomes: DataFrame
    complete_runs: int
    failed_runs: int
    repeated: bool = False


@dataclass(frozen=True)
class _FilteredCrawl:
    """The per-run outcomes, ordered messages and rejected items of a filtered crawl."""

    outcomes: Saved
    messages: DataFrame
    rejects: DataFrame


def extract(
    source: PageSource,
    topic: WritableTopic,
    warehouse: Warehouse,
    lookback: timedelta = DEFAULT_LOOKBACK,
    source_zone: str = "UTC",
    cursor_time: CursorTime = "end",
) -> ExtractResult:
    """Crawl ``source`` and publish one message per page that has recently modified items.

    Only complete runs are published; the others are logged to ``warehouse.failed_runs``. Items
    without a parseable version go to ``warehouse.rejected_items``. ``warehouse.cursors`` is
    updated last, so after any failure the next extract publishes everything this one should have.

    Timestamps without an offset are parsed in ``source_zone``. Cursors advance to ``cursor_time``;
    use "start" if a crawl may outlast the lookback, or changes made during the crawl are missed.
    """
    crawl = source.crawl()
    filter_crawl = (
        _filter_archive if isinstance(crawl, ArchivedCrawl) else _filter_fetches
    )
    filtered = filter_crawl(
        crawl, warehouse.cursors.read(), warehouse.layout, lookback, source_zone
    )
    outcomes = filtered.outcomes.rows
    metrics = filtered.outcomes.totals
    complete_count = filtered.outcomes.count - metrics["failed"]
    failed_count = metrics["failed"]
    crawl_name = f"crawl-{metrics['digest']}"
    idempotency_key = list(
        map(str, (crawl_name, topic.address, lookback, source_zone, cursor_time))
    )
    if warehouse.cursors.note().get("extracted") == idempotency_key:
        log.warning(
            "the last extract sent these runs to %s; nothing is sent again",
            topic.address,
        )
        return ExtractResult(outcomes, complete_count, failed_count, repeated=True)
    if failed_count:
        log.warning(
            "%d of %d runs are incomplete and publish nothing",
            failed_count,
            complete_count + failed_count,
        )

    writes = [
        lambda: topic.publish(filtered.messages),
        lambda: warehouse.rejected_items.append(filtered.rejects, crawl_name),
    ]
    if failed_count:
        failures = outcomes.where(isnotnull("failure")).drop("started_at")
        writes.append(lambda: warehouse.failed_runs.append(failures, crawl_name))
    run_concurrently(warehouse.spark, *writes)
    is_fixed_time = isinstance(cursor_time, datetime)
    run_time = (
        timestamp_ntz_literal(cursor_time)
        if is_fixed_time
        else col(_RUN_TIMES[cursor_time])
    )
    successful_runs = outcomes.where(isnull("failure"))
    advance_cursors(
        warehouse.cursors, successful_runs, run_time, extracted=idempotency_key
    )
    return ExtractResult(outcomes, complete_count, failed_count)


def _build_outcome_aggregates(*extra_hash_columns: str) -> dict[str, Column]:
    digest = F.hex(
        bit_xor(xxhash64("run_id", "last_fetch_at", "failure", *extra_hash_columns))
    )
    return {"failed": count("failure"), "digest": digest}


def _filter_fetches(
    crawl: Crawl,
    cursors: DataFrame,
    layout: RecordLayout,
    lookback: timedelta,
    source_zone: str,
) -> _FilteredCrawl:
    """Filter fetched pages into run outcomes, messages and rejects.

    Page text is shuffled once for sorting, and once before that if there are very many runs.
    """
    runs = crawl.runs.select("run_id", "job_name", "started_at", "total_count")
    # Drop runs without fetches to keep the lookup side small and avoid shuffling page bodies.
    fetched_runs = runs.join(
        crawl.fetches.select("run_id").distinct(), "run_id", "left_semi"
    )
    runs_with_cursor = fetched_runs.drop("started_at").join(cursors, "job_name", "left")
    fetches = lookup_join(
        crawl.fetches, runs_with_cursor, ["run_id"], spread_by="fetch_id", how="inner"
    )
    pages = written(filter_pages(fetches, layout, lookback, source_zone)).rows
    outcomes, selected_fetches = complete_runs(
        runs, pages, crawl.page_size, **_build_outcome_aggregates("good_pages")
    )
    selected_fetches = checkpoint_with_metrics(selected_fetches)

    payloads = pages.where(isnotnull("payload")).select(
        *PAGE_KEYS, "fetch_id", "job_name", "payload"
    )
    sorted_payloads = select_fetches_in_page_order(payloads, selected_fetches.rows)
    messages = sorted_payloads.select("payload", build_headers("job_name", *PAGE_KEYS))
    rejects = pages.select(*PAGE_KEYS, "fetch_id", inline("rejects"))
    rejects = rejects.join(
        selected_fetches.select("fetch_id").join_side, "fetch_id", "left_semi"
    )
    return _FilteredCrawl(outcomes, messages, rejects.drop("fetch_id"))


def _filter_archive(
    crawl: ArchivedCrawl,
    cursors: DataFrame,
    layout: RecordLayout,
    lookback: timedelta,
    source_zone: str,
) -> _FilteredCrawl:
    """Filter archived items into run outcomes, messages and rejects.

    Items are ordered by record id, and the ``record_ids`` header lists each message's ids. The
    archive is scanned once; the sort and the rejects read only the items to publish or reject.
    """
    runs = crawl.runs.selectExpr(
        "run_id",
        "job_name",
        "started_at",
        "ended_at AS last_fetch_at",
        "string(NULL) AS failure",
    )
    outcomes = checkpoint_with_metrics(
        runs.join(cursors, "job_name", "left"), **_build_outcome_aggregates()
    )
    items = flatten(crawl.items, layout, [*PAGE_KEYS, "record_id"])
    run_cursors = outcomes.select("run_id", "last_crawl_time")
    items = lookup_join(
        items, run_cursors, ["run_id"], spread_by="record_id", how="inner"
    )
    version_text = col(layout.version)
    version = col("_version")
    # All consumers read full rows, which a checkpoint writes and reads faster than Parquet.
    items = checkpoint_with_metrics(
        items.withColumn("_version", parse_time(version_text, source_zone))
        .where(
            version.isNull()
            | is_modified_since(version, col("last_crawl_time"), lookback)
        )
        .drop("last_crawl_time")
    ).rows

    valid_items = (
        items.where(version.isNotNull())
        .withColumn("block", col("record_id") - pmod("record_id", lit(crawl.page_size)))
        .repartitionByRange("block")
    )
    record_ids = array_join(sort_array(collect_list("record_id")), ",")
    blocks = encode_pages(
        valid_items, layout, ["block"], "record_id", record_ids=record_ids
    )
    messages = blocks.sortWithinPartitions("block").select(
        "payload", build_headers("record_ids")
    )
    rejects = items.where(version.isNull()).select(
        *PAGE_KEYS,
        lit(None).cast("int").alias("pos"),
        version_error_reason(version_text, lit(None)).alias("reason"),
        to_json_text(build_record_struct(layout)).alias("record"),
    )
    return _FilteredCrawl(outcomes, messages, rejects)


def advance_cursors(
    cursors: KeyedTable, runs: DataFrame, run_time: Column, **commit_metadata
) -> None:
    """Set the cursor of each job in ``runs`` to its latest ``run_time``, leaving others unchanged."""
    new_cursors = runs.groupBy("job_name").agg(F.max(run_time).alias("last_crawl_time"))
    cursors.upsert(new_cursors, distinct=True, **commit_metadata)


def filter_pages(
    fetches: DataFrame,
    layout: RecordLayout,
    lookback: timedelta,
    source_zone: str = "UTC",
) -> DataFrame:
    """Build a message payload from each fetch's recently modified items, without a shuffle.

    ``fetches`` must include the job's ``last_crawl_time``. The body is replaced by ``item_count``,
    ``payload`` (the modified items as flat records; null if there are none) and ``rejects``.
    """
    pages = with_items(fetches, layout)
    for step in _build_filter_steps(layout, lookback, source_zone):
        pages = pages.withColumns(step)
    return pages.drop("body", "items", "kept", "listed_count")


@cache
def _build_filter_steps(
    layout: RecordLayout, lookback: timedelta, source_zone: str
) -> list[dict[str, Column]]:
    def parse_item(item: Column, pos: Column) -> Column:
        values = flatten_fields(layout, item.getField)
        return struct(
            pos.alias("pos"),
            parse_time(values[layout.version], source_zone).alias("version"),
            build_record_struct(layout, values).alias("record"),
        )

    def is_recently_modified(entry: Column) -> Column:
        return is_modified_since(entry["version"], col("last_crawl_time"), lookback)

    def build_reject(entry: Column) -> Column:
        version_text = entry["record"][layout[layout.version].json_name]
        return struct(
            entry["pos"].alias("pos"),
            version_error_reason(version_text, entry["version"]).alias("reason"),
            to_json_text(entry["record"]).alias("record"),
        )

    null_version_items = F.filter("items", lambda entry: entry["version"].isNull())
    return [
        {"items": transform("items", parse_item)},
        {"kept": F.filter("items", is_recently_modified)["record"]},
        {
            "item_count": array_size("items"),
            "payload": when(array_size("kept") > 0, to_json_text(col("kept"))),
            "rejects": transform(null_version_items, build_reject),
        },
    ]
