"""Crawl audits. An *archive* holds snapshots of earlier full crawls, one raw item per row."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rxmirror.functions.casts import parse_time
from rxmirror.functions.rows import fingerprint, first_matching_name
from rxmirror.functions.times import seconds_between
from rxmirror.layout import RecordLayout
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.pages import planned_pages, explode_items
from rxmirror.operators.ranking import top_row_per_key
from rxmirror.operators.records import (
    cast_types,
    flatten,
    is_modified_since,
    version_error_reason,
)
from rxmirror.operators.sequences import Sequences, lead_value, max_before, lag_value
from rxmirror.scratch import checkpoint_with_metrics


def replay_cursor_filter(
    archive: DataFrame, runs: DataFrame, layout: RecordLayout, lookback: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the archived items their run would have sent, and those it would have rejected.

    A run's cursor is the latest end time among the earlier runs of the same job.
    """
    end_times = runs.select("job_name", "run_id", "ended_at")
    cursors = (
        Sequences.of(end_times, ["job_name"], ["run_id"])
        .measure(cursor_time=max_before(col("ended_at")))
        .rows.select("run_id", "cursor_time")
    )
    raw_version = col(layout.version)
    modified_at = col("modified_at")
    items = flatten(
        archive, layout.only(layout.key, layout.version), ["record_id", "run_id"]
    )
    parsed = items.withColumn("modified_at", parse_time(raw_version))
    accepted = (
        lookup_join(parsed, cursors, ["run_id"], spread_by="record_id")
        .where(is_modified_since(modified_at, col("cursor_time"), lookback))
        .select("record_id", "run_id", layout.key, "modified_at", "cursor_time")
    )
    rejected = parsed.where(modified_at.isNull()).select(
        *items.columns, version_error_reason(raw_version, lit(None)).alias("reason")
    )
    return accepted, rejected


def join_consecutive_runs(
    archive: DataFrame, runs: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Pair each archived run with its job's previous one and match their items by key.

    Returns one row per run pair and key, with ``job_name``, ``run_id``, ``previous_run_id``,
    ``previous_end``, and the structs ``earlier`` and ``later``. Each struct holds the raw
    ``version`` string and ``content`` fingerprint of the key's last item in that run, and is null
    if the key is missing from the run.
    """
    archived_runs = checkpoint_with_metrics(
        runs.join(archive.select("run_id").distinct(), "run_id", "left_semi")
    )
    adjacent_runs = Sequences.of(archived_runs, ["job_name"], ["run_id"]).measure(
        run_before=lag_value(col("run_id")),
        end_before=lag_value(col("ended_at")),
        run_after=lead_value(col("run_id")),
    )

    def build_pair_side(
        is_later: bool, later_run_col: str, earlier_run_col: str, earlier_end_col: str
    ) -> Column:
        return struct(
            lit(is_later).alias("is_later"),
            col(later_run_col).alias("run_id"),
            col(earlier_run_col).alias("previous_run_id"),
            col(earlier_end_col).alias("previous_end"),
        )

    # Every item is the later side of one pair and the earlier side of the next.
    pair_sides = array(
        build_pair_side(True, "run_id", "run_before", "end_before"),
        build_pair_side(False, "run_after", "run_id", "ended_at"),
    )
    raw_layout = layout.only(*(field.column for field in layout.raw_fields))
    item_summary = struct(
        "record_id",
        col(layout.version).alias("version"),
        fingerprint(raw_layout.columns).alias("content"),
    )
    items = (
        flatten(archive, raw_layout, ["record_id", "run_id"])
        .where(isnotnull(layout.key))
        .select("run_id", "record_id", layout.key, item_summary.alias("listing"))
    )
    run_lookup = adjacent_runs.rows.select(
        "run_id", "job_name", "ended_at", "run_before", "end_before", "run_after"
    )
    return (
        lookup_join(items, run_lookup, ["run_id"], spread_by="record_id", how="inner")
        .select("job_name", layout.key, "listing", inline(pair_sides))
        .dropna(subset=["run_id", "previous_run_id"])
        .groupBy("run_id", layout.key, "job_name", "previous_run_id", "previous_end")
        .agg(
            F.max(when(~col("is_later"), col("listing"))).alias("earlier"),
            F.max(when(col("is_later"), col("listing"))).alias("later"),
        )
    )


def diff_snapshots(
    archive: DataFrame, runs: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``modified`` between consecutive crawls.

    A content change with an unchanged modification time is ``silent``: no cursor can detect it.
    """
    change_type = first_matching_name(
        {
            "added": isnull("earlier"),
            "removed": isnull("later"),
            "modified": ~equal_null("earlier.version", "later.version"),
            "silent": col("earlier.content") != col("later.content"),
        }
    )
    return (
        join_consecutive_runs(archive, runs, layout)
        .select(
            "job_name",
            "run_id",
            "previous_run_id",
            layout.key,
            change_type.alias("change"),
        )
        .where(isnotnull("change"))
    )


def evaluate_lookbacks(
    archive: DataFrame, runs: DataFrame, layout: RecordLayout, hours: Sequence[int]
) -> DataFrame:
    """Count the ``missed`` changes and ``needless`` resends that each lookback would cause."""
    items = (
        join_consecutive_runs(archive, runs.where(isnotnull("ended_at")), layout)
        .where(isnotnull("later"))
        .select(
            (~equal_null("earlier.content", "later.content")).alias("changed"),
            parse_time(col("later.version")).alias("modified_at"),
            "previous_end",
        )
    )

    def count_outcomes(lookback_hours: int) -> Column:
        lookback = timedelta(hours=lookback_hours)
        is_sent = is_modified_since(col("modified_at"), col("previous_end"), lookback)
        return struct(
            lit(lookback_hours).alias("lookback_hours"),
            count_if("changed").alias("changed"),
            count_if(is_sent).alias("sent"),
            count_if(col("changed") & ~is_sent).alias("missed"),
            count_if(is_sent & ~col("changed")).alias("needless"),
        )

    return items.agg(array(*map(count_outcomes, hours)).alias("outcomes")).select(
        inline("outcomes")
    )


def compute_crawl_yield(
    archive: DataFrame, runs: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Compute each job's changed keys per day and per request across its finished archived runs.

    Every run re-fetches its job's full scope, so a job with low ``changes_per_request`` can run
    less often, and one with high ``changes_per_day`` should run more often.
    """
    finished_runs = runs.where(isnotnull("ended_at"))
    changes_per_run = (
        join_consecutive_runs(archive, finished_runs, layout)
        .groupBy("run_id", "previous_end")
        .agg(count_if(~equal_null("earlier.content", "later.content")).alias("changes"))
        .join(finished_runs, "run_id")
    )
    elapsed_seconds = seconds_between(col("previous_end"), col("ended_at"))
    return (
        changes_per_run.groupBy("job_name")
        .agg(
            count("*").alias("compared_runs"),
            F.sum("changes").alias("changes"),
            (
                F.sum(elapsed_seconds).cast("double")
                / timedelta(days=1).total_seconds()
            ).alias("days"),
            F.sum(planned_pages()).alias("requests"),
        )
        .withColumn(
            "changes_per_day", when(col("days") > 0, col("changes") / col("days"))
        )
        .withColumn("changes_per_request", col("changes") / col("requests"))
    )


def detect_pagination_drift(archive: DataFrame, runs: DataFrame) -> DataFrame:
    """Count duplicated and skipped items per run. Items with a null ``id`` count as distinct."""
    has_null_id = isnull("id")
    by_id = archive.groupBy("run_id", "id").agg(
        count("*").alias("rows"),
        (F.min("skip_count") != F.max("skip_count")).alias("moved"),
    )
    by_run = by_id.groupBy("run_id").agg(
        F.sum("rows").alias("received"),
        F.sum(when(has_null_id, col("rows")).otherwise(1)).alias("distinct_items"),
        count_if(~has_null_id & col("moved")).alias("items_on_several_pages"),
    )
    return by_run.join(runs, "run_id", "left").select(
        "run_id",
        "total_count",
        "received",
        "distinct_items",
        (col("received") - col("distinct_items")).alias("repeated"),
        "items_on_several_pages",
        (col("total_count") - col("distinct_items")).alias("shortfall"),
    )


def reconcile_with_main(
    fetches: DataFrame, main: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Reconcile the last fetched record for each key against the main table.

    ``state`` is ``missing`` (not in main), ``unlisted`` (not on the portal), ``equal``, ``behind``
    or ``ahead`` (main's version is older or newer), or otherwise ``differs``.
    """

    def select_fingerprints(df: DataFrame, side: str, *extra_columns: str) -> DataFrame:
        version = col(layout.version).alias(f"{side}_version")
        return df.select(
            layout.key, version, fingerprint(layout.columns).alias(side), *extra_columns
        )

    order_by = ["fetch_id", "pos"]
    fetched = cast_types(
        flatten(explode_items(fetches, layout, ["fetch_id"]), layout, order_by), layout
    )
    source = select_fingerprints(
        fetched.where(isnotnull(layout.key)), "source", *order_by
    )
    state = first_matching_name(
        {
            "missing": isnull("stored"),
            "unlisted": isnull("source"),
            "equal": col("source") == col("stored"),
            "behind": col("stored_version") < col("source_version"),
            "ahead": col("stored_version") > col("source_version"),
        },
        otherwise="differs",
    )
    return (
        top_row_per_key(source, [layout.key], order_by)
        .join(select_fingerprints(main, "stored"), layout.key, "full")
        .select(layout.key, "source_version", "stored_version", state.alias("state"))
    )
