"""Promote: upsert each key's latest staged row into the main table, then clear staging.

The two steps are separate commits. The first records which staging parts it merged, so the second
can be retried after a crash, even if another writer commits to main in between. Batches that
arrive in the meantime stay in staging.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lag, struct

from rxmirror.jobs.warehouse import Warehouse
from rxmirror.layout import DRUG_RECORD, RecordLayout
from rxmirror.operators.merge import drop_superseded_changes
from rxmirror.operators.ranking import (
    Rank,
    top_row_per_key,
    top_row_with_aggregates,
    rank_by_version,
)
from rxmirror.scratch import written
from rxmirror.sources.database import DatabaseTable, KeyedDatabaseTable
from rxmirror.sources.schemas import arrival_columns


@dataclass(frozen=True)
class PromotionResult:
    """The staging ``parts`` that were merged, and the main table version that contains them.

    ``changes`` holds the upserted rows. It is None if there was nothing to merge, or if
    ``resumed`` is True, meaning the call only completed an interrupted promotion.
    """

    parts: Sequence[str]
    main_version: int
    changes: DataFrame | None = None
    resumed: bool = False


def build_staged_rank(
    staged: DataFrame, layout: RecordLayout, undated_wins: bool = True
) -> Rank:
    """Build the ranking used to deduplicate staged rows: latest version, then latest arrival."""
    return rank_by_version(
        layout.version, *arrival_columns(staged), undated_wins=undated_wins
    )


def get_latest_staged(
    staged: DataFrame, layout: RecordLayout, undated_wins: bool = True
) -> DataFrame:
    return top_row_per_key(
        staged, [layout.key], build_staged_rank(staged, layout, undated_wins)
    )


def promote(
    warehouse: Warehouse, newer_only: bool = False, parts: Sequence[str] | None = None
) -> PromotionResult:
    """Merge staging, or the given ``parts`` of it, into main and remove those parts from staging.

    By default a staged row overwrites the stored row regardless of version, and a null version
    ranks as the latest. With ``newer_only`` it ranks as the oldest, and versions never regress.

    If the previous promotion was interrupted, this call only completes it.
    """
    promotion = find_interrupted_promotion(warehouse) or merge_into_main(
        warehouse, newer_only, parts
    )
    clear_merged_parts(warehouse, promotion)
    return promotion


def find_interrupted_promotion(warehouse: Warehouse) -> PromotionResult | None:
    """Return the last promotion if any of its merged parts are still in staging, else None."""
    version = warehouse.main.version()
    merged_parts = warehouse.main.note(version)["lasting"].get("promoted", [])
    uncleared_parts = merged_parts and sorted(
        set(merged_parts) & set(warehouse.staging.parts())
    )
    return (
        PromotionResult(uncleared_parts, version, resumed=True)
        if uncleared_parts
        else None
    )


def recover_interrupted_promotion(warehouse: Warehouse) -> None:
    """Remove any staging parts that were already merged into main."""
    if promotion := find_interrupted_promotion(warehouse):
        clear_merged_parts(warehouse, promotion)


def merge_into_main(
    warehouse: Warehouse, newer_only: bool = False, parts: Sequence[str] | None = None
) -> PromotionResult:
    """Upsert the latest staged row per key into main (the first step of a promotion)."""
    layout = warehouse.layout
    version = warehouse.main.version()
    parts = warehouse.staging.parts() if parts is None else list(parts)
    changes = get_latest_staged(
        _read_staged_parts(warehouse, parts), layout, undated_wins=not newer_only
    )
    if newer_only:
        changes = written(changes).rows
        existing_rows = warehouse.main.read_around(changes, version=version)
        changes = drop_superseded_changes(
            changes, existing_rows, [layout.key], [layout.version], keep_ties=True
        )
    return _commit(warehouse, version, changes, parts)


def clear_merged_parts(warehouse: Warehouse, promotion: PromotionResult) -> None:
    """Remove the merged parts from staging (the second step of a promotion)."""
    if promotion.parts:
        warehouse.staging.retire(promotion.parts)


def promote_in_database(
    staging: DatabaseTable, main: KeyedDatabaseTable, layout: RecordLayout = DRUG_RECORD
) -> int:
    """Promote between two tables in one database, and return the number of staged rows consumed.

    Spark reads staging once and selects the latest row per key. One transaction upserts those rows
    and deletes only the rows that were read, so a failure loses no data and concurrent appends
    stay in staging.
    """
    staged = written(staging.read())
    if staged.count:
        latest_rows = get_latest_staged(staged.rows, layout).select(layout.columns)
        main.upsert(latest_rows, consumed=(staging, staged.rows))
    return staged.count


def promote_by_date(warehouse: Warehouse) -> DataFrame:
    """Backfill missed daily promotions, and return their log from ``build_daily_promote_log``.

    Promoting each date in sequence would leave every key with the top-ranked row of its last
    date, so main is written only once, regardless of the number of dates.
    """
    recover_interrupted_promotion(warehouse)
    layout = warehouse.layout
    version = warehouse.main.version()
    parts = warehouse.staging.parts()
    staged = _read_staged_parts(warehouse, parts)
    daily_log = build_daily_promote_log(
        warehouse.main.read(version=version), staged, layout
    )
    rank_by_date = [col("staged_at").cast("date"), *build_staged_rank(staged, layout)]
    changes = top_row_per_key(staged, [layout.key], rank_by_date)
    clear_merged_parts(warehouse, _commit(warehouse, version, changes, parts))
    return daily_log


def build_daily_promote_log(
    main: DataFrame, staged: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Compute daily row counts for promoting each ``staged_at`` date into ``main`` in date order.

    ``regressed`` counts the updates that overwrite a newer version with an older one.
    """
    key, version = layout.key, layout.version
    promote_date = col("staged_at").cast("date").alias("promote_date")
    staged_with_date = staged.select(
        key, promote_date, version, *arrival_columns(staged)
    )
    rank = build_staged_rank(staged_with_date, layout)
    daily_latest = top_row_with_aggregates(
        staged_with_date, [key, "promote_date"], rank, staged=count("*")
    )
    # Rows from main have a null date, so they sort first. Each key has at most one row per date.
    history = daily_latest.unionByName(
        main.select(key, version), allowMissingColumns=True
    )
    previous_row = lag(struct(version)).over(
        Window.partitionBy(key).orderBy("promote_date")
    )
    daily_counts = (
        history.withColumn("replaced", previous_row)
        .groupBy("promote_date")
        .agg(
            F.sum("staged").alias("staged_rows"),
            count_if(isnull("replaced")).alias("inserted"),
            count("replaced").alias("updated"),
            count_if(col(version) < col(f"replaced.{version}")).alias("regressed"),
        )
    )
    running_total = F.sum("inserted").over(Window.orderBy("promote_date"))
    return daily_counts.withColumn("main_rows", running_total).where(
        isnotnull("promote_date")
    )


def _read_staged_parts(warehouse: Warehouse, parts: Sequence[str]) -> DataFrame:
    return warehouse.staging.read("message_id", "pos", parts=parts)


def _commit(
    warehouse: Warehouse, base_version: int, changes: DataFrame, parts: list[str]
) -> PromotionResult:
    if not parts:
        return PromotionResult(parts, base_version)
    main = warehouse.main
    changes = changes.drop("batch_id", "staged_at")
    version = main.upsert(
        changes, base_version, distinct=True, lasting={"promoted": parts}
    )
    return PromotionResult(parts, version, main.read_written(version))
