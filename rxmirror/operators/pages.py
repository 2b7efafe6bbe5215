"""Parse the portal's response bodies and track which pages of a run were fetched.

A *run* (``run_id``, ``total_count``) paginates through a source. A *fetch* (``fetch_id``,
``run_id``, ``skip_count``, ``fetched_at``, ``body``) is one request for one page. A fetch is
*valid* if its body is well-formed JSON whose ``result.items`` is an array of objects or nulls.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from rxmirror.functions.json_text import parse_json_once
from rxmirror.functions.rows import first_matching_name
from rxmirror.layout import RecordLayout
from rxmirror.operators.joins import lookup_join
from rxmirror.scratch import Saved, checkpoint_with_metrics

PAGE_SIZE = 100
PAGE_KEYS = ["run_id", "skip_count"]
_PAGES_PER_BLOCK = 1000


def _parse_response(body: Column, item_type: DataType) -> Column:
    result_schema = (
        StructType().add("totalCount", LongType()).add("items", ArrayType(item_type))
    )
    return parse_json_once(body, StructType().add("result", result_schema))


@cache
def _parse_body(layout: RecordLayout | None) -> Column:
    return _parse_response(
        col("body"), layout.item_schema() if layout else StructType()
    )


def _with_response_columns(fetches_df: DataFrame, response: Column) -> DataFrame:
    return (
        fetches_df.withColumn("_response", response)
        .withColumn("items", col("_response.result.items"))
        .withColumn("listed_count", col("_response.result.totalCount"))
        .drop("_response")
    )


def with_parsed_items(
    fetches_df: DataFrame, body: Column, item_type: DataType
) -> DataFrame:
    """Add the body's ``items``, parsed as ``item_type``, and ``listed_count``, its reported total."""
    return _with_response_columns(fetches_df, _parse_response(body, item_type))


def with_items(fetches_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add ``items`` (lowercase field names; null for invalid fetches) and ``listed_count``."""
    parsed_df = _with_response_columns(fetches_df, _parse_body(layout))
    return parsed_df.withColumn(
        "items", col("items").cast(ArrayType(layout.item_schema(str.lower)))
    )


def with_item_count(fetches_df: DataFrame) -> DataFrame:
    """Add ``item_count`` (null for invalid fetches) and ``listed_count``; parses no item fields."""
    parsed_df = _with_response_columns(fetches_df, _parse_body(None))
    return parsed_df.withColumn("item_count", array_size("items")).drop("items")


def explode_items(
    fetches_df: DataFrame, layout: RecordLayout, keep: Sequence[str]
) -> DataFrame:
    """Explode valid fetches into item rows with ``keep``, ``pos``, ``total_count`` and item fields."""
    # Lowercase the field names after the explode, or its inferred filter would repeat the cast.
    return (
        _with_response_columns(fetches_df, _parse_body(layout))
        .select(*keep, "listed_count", posexplode("items").alias("pos", "item"))
        .withColumn("item", col("item").cast(layout.item_schema(str.lower)))
        .select(*keep, "pos", col("listed_count").alias("total_count"), "item.*")
    )


def planned_pages(page_size: int = PAGE_SIZE) -> Column:
    """Return the number of pages a run requests, or null if ``total_count`` is null or negative.

    Includes one extra page to cover items added while the run is in progress.
    """
    full_pages = expr(f"total_count DIV {page_size}")
    partial_page = (col("total_count") % page_size > 0).cast("long")
    return when(col("total_count") >= 0, full_pages + partial_page + 1)


def is_planned_offset(page_size: int = PAGE_SIZE) -> Column:
    """Check whether ``skip_count`` is an offset that a run with ``total_count`` items requests."""
    offset = col("skip_count")
    in_range = (offset >= 0) & (
        expr(f"skip_count DIV {page_size}") < planned_pages(page_size)
    )
    return in_range & (offset % page_size == 0)


def plan_offsets(runs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row (``run_id``, ``skip_count``) per page to request.

    Pages are first repartitioned in blocks, so no single task generates all offsets of a large run.
    """
    page_counts_df = runs.select("run_id", planned_pages(page_size).alias("pages"))
    block_starts = sequence(lit(0), col("pages") - 1, lit(_PAGES_PER_BLOCK))
    block_pages = sequence("start", least(col("start") + _PAGES_PER_BLOCK, "pages") - 1)
    return (
        page_counts_df.withColumn("start", explode(block_starts))
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism, "run_id", "start"
        )
        .select("run_id", explode(block_pages).alias("page"))
        .select("run_id", (col("page") * page_size).alias("skip_count"))
    )


def compute_page_status(
    runs: DataFrame, fetches_df: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the status of each planned page, for runs with at least one fetch.

    ``status`` is ``ok``, ``failed`` (no valid fetch) or ``missing`` (no fetch). ``attempts`` counts
    the fetches up to and including the first valid one, which supplies ``fetch_id`` and
    ``item_count``.
    """
    attempts_df = checkpoint_with_metrics(
        with_item_count(fetches_df).select(*PAGE_KEYS, "fetch_id", "item_count")
    ).rows
    first_valid_df = (
        attempts_df.where(isnotnull("item_count"))
        .groupBy(PAGE_KEYS)
        .agg(F.min("fetch_id").alias("good_id"))
    )
    page_stats_df = (
        lookup_join(attempts_df, first_valid_df, PAGE_KEYS, spread_by="fetch_id")
        .where(isnull("good_id") | (col("fetch_id") <= col("good_id")))
        .groupBy(PAGE_KEYS)
        .agg(
            count("*").alias("attempts"),
            F.max("good_id").alias("fetch_id"),
            F.max("item_count").alias("item_count"),
        )
    )
    started_runs_df = runs.join(
        attempts_df.select("run_id").distinct(), "run_id", "left_semi"
    )
    status = first_matching_name(
        {"ok": isnotnull("fetch_id"), "failed": isnotnull("attempts")},
        otherwise="missing",
    )
    return (
        plan_offsets(started_runs_df, page_size)
        .join(page_stats_df, PAGE_KEYS, "left")
        .select(
            *PAGE_KEYS,
            status.alias("status"),
            zeroifnull("attempts").alias("attempts"),
            "fetch_id",
            "item_count",
        )
    )


def _summarize_page_fetches(fetches_df: DataFrame, page_size: int) -> DataFrame:
    """Return each page's ``first_usable`` fetch ID and latest fetch time."""
    usable_id = when(
        isnotnull("item_count") & is_planned_offset(page_size), col("fetch_id")
    )
    return fetches_df.groupBy(PAGE_KEYS).agg(
        F.min(usable_id).alias("first_usable"), F.max("fetched_at").alias("fetched_at")
    )


def _compute_run_outcomes(
    runs: DataFrame, pages_df: DataFrame, page_size: int
) -> DataFrame:
    run_stats_df = pages_df.groupBy("run_id").agg(
        count("first_usable").alias("good_pages"),
        F.max("fetched_at").alias("last_fetch_at"),
    )
    failure_reason = first_matching_name(
        {
            "no_total_count": isnull("planned_pages"),
            "not_fetched": isnull("good_pages"),
            "missing_pages": col("good_pages") < col("planned_pages"),
        }
    )
    return (
        runs.withColumn("planned_pages", planned_pages(page_size))
        .join(run_stats_df, "run_id", "left")
        .withColumns(
            {"failure": failure_reason, "good_pages": zeroifnull("good_pages")}
        )
    )


def complete_runs(
    runs: DataFrame,
    fetches_df: DataFrame,
    page_size: int = PAGE_SIZE,
    **metrics: Column,
) -> tuple[Saved, DataFrame]:
    """Return each run's outcome, and the first valid ``fetch_id`` per page of the complete runs.

    An outcome adds ``planned_pages``, ``good_pages``, ``last_fetch_at`` and ``failure`` to its
    run, and ``metrics`` are aggregated over the outcomes. ``failure`` is null for a *complete* run:
    one with a total count and a valid fetch for every planned page.

    ``fetches_df`` must include ``item_count`` and the run's ``total_count``. Bodies aren't read.
    """
    pages_df = checkpoint_with_metrics(
        _summarize_page_fetches(fetches_df, page_size)
    ).rows
    outcomes = checkpoint_with_metrics(
        _compute_run_outcomes(runs, pages_df, page_size), **metrics
    )
    complete_runs_df = outcomes.where(isnull("failure")).select("run_id").join_side
    selected_df = pages_df.where(isnotnull("first_usable")).join(
        complete_runs_df, "run_id", "left_semi"
    )
    return outcomes, selected_df.select(
        *PAGE_KEYS, col("first_usable").alias("fetch_id")
    )


def select_fetches_in_page_order(
    fetches_df: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Return the fetches listed in ``selected_df``, sorted by run and offset.

    The selected keys are unioned in as marker rows, so one shuffle serves both filter and sort.
    """
    fetch_keys = [*PAGE_KEYS, "fetch_id"]
    markers_df = selected_df.select(*fetch_keys, lit(True).alias("_mark"))
    return (
        fetches_df.unionByName(markers_df, allowMissingColumns=True)
        .repartitionByRange(*fetch_keys)
        .withColumn("_chosen", F.max("_mark").over(Window.partitionBy(*fetch_keys)))
        .where("_chosen AND _mark IS NULL")
        .sortWithinPartitions(fetch_keys)
        .drop("_mark", "_chosen")
    )
