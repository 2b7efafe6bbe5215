"""Soft deletes: flag the registrations that are no longer listed on the portal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, inline, isnull, lit

from rxmirror.functions.rows import first_matching_name
from rxmirror.jobs.promote import recover_interrupted_promotion
from rxmirror.jobs.warehouse import Warehouse
from rxmirror.layout import RecordLayout
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.pages import PAGE_KEYS, complete_runs, with_items
from rxmirror.operators.records import flatten
from rxmirror.scratch import written
from rxmirror.sources.portal import Crawl


def add_source_state(
    main_df: DataFrame, crawl: Crawl, archive_df: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Add the ``source_state`` and ``last_listed_run_id`` columns to the rows of a main table.

    A key is ``listed`` if it appears in a complete run of ``crawl``. It is ``deactivated`` if it
    doesn't, but appears in ``archive_df`` (the raw items of earlier runs) under a job that was
    crawled completely. Otherwise it is ``unknown``, so a failed crawl never deactivates a record.
    """
    key_layout = layout.only(layout.key)
    runs_df = crawl.runs.select("run_id", "job_name", "total_count")
    parsed_df = with_items(crawl.fetches, key_layout).select(
        *PAGE_KEYS,
        "fetch_id",
        "fetched_at",
        "items",
        array_size("items").alias("item_count")
    )
    materialized_df = written(parsed_df).rows
    fetches_df = lookup_join(
        materialized_df.drop("items"), runs_df.drop("job_name"), ["run_id"], "fetch_id"
    )
    run_outcomes, selected_fetches_df = complete_runs(
        runs_df, fetches_df, crawl.page_size
    )
    pages_df = materialized_df.join(
        selected_fetches_df.select("fetch_id"), "fetch_id", "left_semi"
    )
    listed_df = flatten(
        pages_df.select("run_id", inline("items")), key_layout, ["run_id"]
    )

    job_status_df = run_outcomes.rows.groupBy("job_name").agg(
        bool_or(isnull("failure")).alias("crawled")
    )
    run_status_df = lookup_join(runs_df, job_status_df, ["job_name"], "run_id").select(
        "run_id", "crawled"
    )
    archived_keys_df = flatten(archive_df, key_layout, ["run_id", "record_id"])
    key_states_df = (
        lookup_join(archived_keys_df, run_status_df, ["run_id"], spread_by="record_id")
        .unionByName(
            listed_df.withColumn("listed", lit(True)), allowMissingColumns=True
        )
        .groupBy(layout.key)
        .agg(
            first_matching_name(
                {"listed": bool_or("listed"), "deactivated": bool_or("crawled")}
            ).alias("source_state"),
            F.max("run_id").alias("last_listed_run_id"),
        )
    )
    base_df = main_df.drop("source_state", "last_listed_run_id")
    return base_df.join(key_states_df, layout.key, "left").fillna(
        {"source_state": "unknown"}
    )


def flag_deactivated(warehouse: Warehouse, crawl: Crawl, archive_df: DataFrame) -> None:
    """Write the result of ``add_source_state`` to the main table. No rows are deleted."""
    recover_interrupted_promotion(warehouse)
    main = warehouse.main
    version = warehouse.main.version()
    flagged_df = add_source_state(
        main.read_all_columns(version), crawl, archive_df, warehouse.layout
    )
    main.replace(flagged_df, based_on=version)
