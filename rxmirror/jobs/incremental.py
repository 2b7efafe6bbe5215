"""Generic incremental load for versioned records: filter by cursor, deduplicate and upsert."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rxmirror.functions.times import timestamp_ntz_literal
from rxmirror.operators.merge import anti_join
from rxmirror.operators.ranking import top_row_per_key
from rxmirror.operators.records import DEFAULT_LOOKBACK, is_modified_since
from rxmirror.sources.tables import KeyedTable, TableSpec


@dataclass(frozen=True)
class IncrementalLoad:
    """Maintains a current-state table from versioned, keyed records.

    Keeps the row with the highest ``version`` per key, breaking ties by the highest
    ``tie_breaks``. Rows with a null key or version are dropped.
    """

    keys: Sequence[str]
    version: str
    tie_breaks: Sequence[str] = ()
    lookback: timedelta = DEFAULT_LOOKBACK

    def table(self, spark: SparkSession, path: str, schema: StructType) -> KeyedTable:
        return KeyedTable.ensure(spark, path, TableSpec(schema, self.keys))

    def latest(self, records: DataFrame) -> DataFrame:
        valid_records = records.dropna(subset=[*self.keys, self.version])
        return top_row_per_key(
            valid_records, self.keys, [self.version, *self.tie_breaks]
        )

    def run(
        self, records: DataFrame, table: KeyedTable, cursor: datetime | None
    ) -> None:
        """Upsert records newer than ``cursor`` minus the lookback, or all if there is no cursor.

        Only the affected buckets are read or written.
        """
        if cursor is not None:
            is_recent = is_modified_since(
                col(self.version), timestamp_ntz_literal(cursor), self.lookback
            )
            records = records.where(is_recent)
        table.upsert(self.latest(records), distinct=True, cursor=str(cursor))

    def read_with_actions(self, table: KeyedTable) -> DataFrame:
        """Return the table with the last run's ``action`` per row: inserted, updated or untouched."""
        version, keys = table.version(), list(self.keys)
        changed = table.read_written(version)
        untouched = anti_join(table.read(version=version - 1), changed, keys)
        existing_keys = table.read_around(changed, version=version - 1).select(keys)
        labeled_changes = changed.join(
            existing_keys.withColumn("action", lit("updated")), keys, "left"
        )
        return untouched.withColumn("action", lit("untouched")).unionByName(
            labeled_changes.fillna({"action": "inserted"})
        )
