"""Materialized registration counts per manufacturer and drug class, kept in sync with main."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from rxmirror.analytics.terms import DRUG_CLASS, MANUFACTURER, is_withdrawn
from rxmirror.jobs.promote import PromotionResult
from rxmirror.jobs.warehouse import Warehouse
from rxmirror.operators.joins import filter_by_keys
from rxmirror.sources.tables import KeyedTable, TableSpec

GROUP_COLUMNS = [MANUFACTURER, DRUG_CLASS]
_SUMMARY_SCHEMA = (
    f"{MANUFACTURER} bigint, {DRUG_CLASS} int, registrations bigint, withdrawn bigint"
)


def _to_signed_deltas(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        *GROUP_COLUMNS,
        lit(sign).cast("long").alias("registrations"),
        (is_withdrawn().cast("long") * sign).alias("withdrawn"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(GROUP_COLUMNS)
        .agg(
            F.sum("registrations").alias("registrations"),
            F.sum("withdrawn").alias("withdrawn"),
        )
        .where(col("registrations") > 0)
    )


class ManufacturerSummary:
    """The summary table. Each version records the main table version it was computed from."""

    def __init__(self, warehouse: Warehouse):
        self.main = warehouse.main
        spec = TableSpec(
            StructType.fromDDL(_SUMMARY_SCHEMA), GROUP_COLUMNS, null_is_value=True
        )
        path = f"{warehouse.location}/manufacturer_summary"
        self.table = KeyedTable.ensure(warehouse.spark, path, spec)

    def rebuild(self) -> None:
        """Recompute the summary from the full main table."""
        version = self.main.version()
        counts = _aggregate_deltas(
            _to_signed_deltas(self.main.read(version=version), +1)
        )
        self.table.replace(counts, main_version=version)

    def apply(self, promotion: PromotionResult) -> None:
        """Add a promotion's rows to the counts and subtract the rows they replaced.

        Does nothing if the promotion was already applied. Falls back to a full rebuild if the
        summary missed a version of main or the promotion's changes are unavailable.
        """
        applied_version = self.table.note().get("main_version", 0)
        if applied_version >= promotion.main_version:
            return
        if promotion.changes is None or applied_version != promotion.main_version - 1:
            self.rebuild()
            return
        previous_rows = self.main.read_around(
            promotion.changes, version=applied_version
        )
        replaced_rows = filter_by_keys(
            previous_rows, promotion.changes, self.main.spec.keys
        )
        deltas = _to_signed_deltas(promotion.changes, +1).union(
            _to_signed_deltas(replaced_rows, -1)
        )
        counts = _aggregate_deltas(self.table.read().union(deltas))
        self.table.replace(counts, main_version=promotion.main_version)


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return both summaries' counts side by side, with 0 where a group is missing from one."""
    sides = {"before": before, "after": after}
    labeled_before, labeled_after = (
        df.withColumn("side", lit(side)) for side, df in sides.items()
    )
    aggregates = (
        F.sum(when(col("side") == side, col(metric)).otherwise(0)).alias(
            f"{metric}_{side}"
        )
        for metric in ("registrations", "withdrawn")
        for side in sides
    )
    return labeled_before.union(labeled_after).groupBy(GROUP_COLUMNS).agg(*aggregates)
