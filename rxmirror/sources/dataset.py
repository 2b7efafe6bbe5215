"""Read a dataset: a folder with one Parquet file or folder, ``<table>.parquet``, per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxmirror.files import repartition_if_few_splits
from rxmirror.layout import DRUG_RECORD
from rxmirror.sources import schemas
from rxmirror.sources.portal import RecordedPortal
from rxmirror.sources.topics import ArchivedTopic


@dataclass(frozen=True)
class Dataset:
    """A point-in-time snapshot of the data at each pipeline stage."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def _json_table(self, name: str, schema: StructType) -> DataFrame:
        return repartition_if_few_splits(
            self.table(name, schema), self.path(name), by=schema.names[0]
        )

    def cursors(self) -> DataFrame:
        """Read the saved cursor for each crawl job."""
        return self.table("crawl_cursors", schemas.CURSORS)

    def runs(self) -> DataFrame:
        """Read the run log for all crawl jobs."""
        return self.table("crawl_runs", schemas.RUNS)

    def fetches(self) -> DataFrame:
        """Read the portal responses for the open runs."""
        return self._json_table("portal_pages", schemas.FETCHES)

    def archive(self) -> DataFrame:
        """Read the raw items from previous full crawls."""
        return self.table("portal_records", schemas.archive_schema(DRUG_RECORD))

    def messages(self) -> DataFrame:
        """Read the unconsumed topic messages."""
        return self._json_table("topic_messages", schemas.MESSAGES)

    def staging(self) -> DataFrame:
        """Read the typed records that have not been promoted yet."""
        return self.table("drug_staging", schemas.staging_schema(DRUG_RECORD))

    def registry(self) -> DataFrame:
        """Read the main table."""
        return self.table("drug_registry", schemas.main_schema(DRUG_RECORD))

    def tables_as_stored(self) -> list[DataFrame]:
        """Read the main, staging and cursor tables with their on-disk schemas, for validation."""
        return [
            self.table(name)
            for name in ("drug_registry", "drug_staging", "crawl_cursors")
        ]

    def portal(self) -> RecordedPortal:
        return RecordedPortal(self.runs(), self.fetches())

    def topic(self) -> ArchivedTopic:
        return ArchivedTopic(self.spark, self.path("topic_messages"))
