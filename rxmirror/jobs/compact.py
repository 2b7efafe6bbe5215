"""Compaction job: deduplicate the staging backlog without changing the result of a promotion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, struct

from rxmirror.jobs.promote import recover_interrupted_promotion
from rxmirror.jobs.warehouse import Warehouse
from rxmirror.layout import RecordLayout
from rxmirror.sources.schemas import arrival_columns


def deduplicate_staged(staged_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Deduplicate on all record fields, keeping the latest arrival and the count in ``copies``."""
    copy_count = coalesce("copies", lit(1)) if "copies" in staged_df.columns else lit(1)
    metadata_cols = [
        c for c in staged_df.columns if c not in (*layout.columns, "copies")
    ]
    arrival_order = struct(*arrival_columns(staged_df))
    return (
        staged_df.groupBy(layout.columns)
        .agg(
            *(max_by(c, arrival_order).alias(c) for c in metadata_cols),
            F.sum(copy_count).alias("copies"),
        )
        .select(*metadata_cols, *layout.columns, "copies")
    )


def compact(warehouse: Warehouse) -> None:
    """Atomically replace the staged batches with one batch free of resent and replayed duplicates.

    Batches that the stream appends concurrently are left untouched.
    """
    recover_interrupted_promotion(warehouse)
    staging = warehouse.staging
    if parts := staging.parts():
        staged_df = staging.read(*staging.spec.optional.names, parts=parts)
        staging.retire(
            parts, replacement=deduplicate_staged(staged_df, warehouse.layout)
        )
