"""Republish stored data to a topic, so that a consumer can be rebuilt without a new crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rxmirror.layout import RecordLayout
from rxmirror.operators.messages import encode_pages
from rxmirror.operators.pages import PAGE_KEYS, PAGE_SIZE
from rxmirror.operators.records import flatten
from rxmirror.operators.sequences import Sequences, count_before
from rxmirror.sources.topics import WritableTopic, build_headers


def republish_archive(
    archive: DataFrame, topic: WritableTopic, layout: RecordLayout
) -> None:
    """Publish each archived page as one message, ordered by run and offset.

    The headers contain ``run_id``, ``skip_count`` and ``record_count``.
    """
    # A single range shuffle both co-locates each page's records and orders the pages.
    records = flatten(archive, layout, [*PAGE_KEYS, "record_id"]).repartitionByRange(
        *PAGE_KEYS
    )
    pages = encode_pages(
        records, layout, PAGE_KEYS, order="record_id"
    ).sortWithinPartitions(PAGE_KEYS)
    topic.publish(pages.select("payload", build_headers(*PAGE_KEYS, "record_count")))


def paginate_table(
    df: DataFrame, layout: RecordLayout, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split a main table into full pages in key order, without a single-partition sort."""
    numbered = (
        Sequences.of(df, keys=[], order=[layout.key])
        .measure(row_no=count_before())
        .rows
    )
    return encode_pages(
        numbered.withColumn("page_no", expr(f"row_no DIV {page_size}")),
        layout,
        page=["page_no"],
        order="row_no",
        first_key=F.min(layout.key),
        last_key=F.max(layout.key),
    )


def republish_table(df: DataFrame, topic: WritableTopic, layout: RecordLayout) -> None:
    """Publish a main table. Keys are unique, so message order doesn't matter.

    The headers contain ``page_no``, ``record_count``, ``first_key`` and ``last_key``.
    """
    headers = build_headers("page_no", "record_count", "first_key", "last_key")
    topic.publish(paginate_table(df, layout).select("payload", headers))
