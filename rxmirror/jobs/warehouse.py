"""Warehouse table definitions and setup for a single deployment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from rxmirror.layout import BIGINT, DRUG_RECORD, INT, TEXT, TIME, RecordLayout
from rxmirror.operators.keys import key_report
from rxmirror.session import run_concurrently
from rxmirror.sources.schemas import (
    CURSORS,
    MESSAGES,
    columns,
    concat_schemas,
    main_schema,
    staging_schema,
)
from rxmirror.sources.tables import BatchTable, KeyedTable, StagingTable, TableSpec

_ORIGIN_SCHEMA = columns(message_id=BIGINT, pos=INT)
_SOURCE_STATE_SCHEMA = columns(source_state=TEXT, last_listed_run_id=BIGINT)
_FAILED_RUNS_SCHEMA = columns(
    run_id=BIGINT,
    job_name=TEXT,
    total_count=BIGINT,
    planned_pages=BIGINT,
    good_pages=BIGINT,
    last_fetch_at=TIME,
    failure=TEXT,
)
_REJECTED_ITEMS_SCHEMA = columns(
    run_id=BIGINT, skip_count=BIGINT, pos=INT, reason=TEXT, record=TEXT
)
_QUARANTINE_SCHEMA = concat_schemas(
    MESSAGES, columns(faults=ArrayType(columns(pos=INT, reason=TEXT)))
)


def build_main_spec(layout: RecordLayout) -> TableSpec:
    """Build the main table spec, with optional columns for lineage and portal listing status."""
    optional_schema = concat_schemas(
        columns(arrival_id=BIGINT), _ORIGIN_SCHEMA, _SOURCE_STATE_SCHEMA
    )
    return TableSpec(main_schema(layout), [layout.key], optional_schema)


def build_staging_spec(layout: RecordLayout) -> TableSpec:
    """Build the staging table spec, with optional columns for source message and copy count."""
    return TableSpec(
        staging_schema(layout),
        [layout.key],
        concat_schemas(_ORIGIN_SCHEMA, columns(copies=BIGINT)),
    )


class Warehouse:
    """The main, staging, cursor and error log tables under one location."""

    def __init__(
        self, spark: SparkSession, location: str, layout: RecordLayout = DRUG_RECORD
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.layout = layout
        self.main = KeyedTable(spark, f"{self.location}/main", build_main_spec(layout))
        self.staging = StagingTable(
            spark, f"{self.location}/staging", build_staging_spec(layout)
        )
        self.cursors = KeyedTable(
            spark, f"{self.location}/cursors", TableSpec(CURSORS, ["job_name"])
        )
        self.failed_runs = self._log("failed_runs", _FAILED_RUNS_SCHEMA)
        self.rejected_items = self._log("rejected_items", _REJECTED_ITEMS_SCHEMA)
        self.quarantine = self._log("quarantined_messages", _QUARANTINE_SCHEMA)

    def _log(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, f"{self.location}/{name}", TableSpec(schema))

    @property
    def tables(self) -> list[KeyedTable | BatchTable]:
        log_tables = [self.failed_runs, self.rejected_items, self.quarantine]
        return [self.main, self.staging, self.cursors, *log_tables]

    def load(
        self,
        main: DataFrame | None = None,
        staging: DataFrame | None = None,
        cursors: DataFrame | None = None,
        name: str = "loaded",
    ) -> "Warehouse":
        """Load existing rows into the tables, subject to each table's key constraints.

        Staging rows are appended as the batch ``name``; use a unique name for each load.
        """
        loads = [
            (self.main.insert, main),
            (partial(self.staging.append, name=name), staging),
            (self.cursors.insert, cursors),
        ]
        run_concurrently(
            self.spark, *(partial(write, df) for write, df in loads if df is not None)
        )
        return self

    def key_report(self) -> DataFrame:
        """Compute key statistics from the rows stored in the main, staging and cursor tables."""
        tables = {"main": self.main, "staging": self.staging, "cursor": self.cursors}
        return key_report(
            {name: t.read().select(*t.spec.keys) for name, t in tables.items()}
        )


def set_up(
    spark: SparkSession, location: str, layout: RecordLayout = DRUG_RECORD
) -> Warehouse:
    """Create any missing tables under ``location``, leaving existing ones unchanged."""
    warehouse = Warehouse(spark, location, layout)
    run_concurrently(spark, *(table.create for table in warehouse.tables))
    return warehouse
