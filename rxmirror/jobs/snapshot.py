"""Record a deployment's crawls, and export its data as a dataset for the plans to run on."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, struct, when
from pyspark.sql.types import StructType

from rxmirror.functions.times import utc_now
from rxmirror.jobs.warehouse import Warehouse
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.pages import (
    PAGE_KEYS,
    complete_runs,
    select_fetches_in_page_order,
    explode_items,
    with_item_count,
)
from rxmirror.scratch import checkpoint_with_metrics
from rxmirror.session import run_concurrently
from rxmirror.sources import schemas
from rxmirror.sources.dataset import Dataset
from rxmirror.sources.portal import Crawl, PageSource
from rxmirror.sources.tables import BatchTable, TableSpec
from rxmirror.sources.topics import Topic


class CrawlLog:
    """Stores each recorded crawl's ``runs`` and ``fetches``, and its complete runs' ``items``."""

    def __init__(self, warehouse: Warehouse):
        def ensure_table(name: str, schema: StructType) -> BatchTable:
            path = f"{warehouse.location}/{name}"
            return BatchTable.ensure(warehouse.spark, path, TableSpec(schema))

        self.layout = warehouse.layout
        self.runs = ensure_table("crawl_runs", schemas.RUNS)
        self.fetches = ensure_table("crawl_fetches", schemas.FETCHES)
        self.items = ensure_table("crawl_items", schemas.archive_schema(self.layout))

    def record(self, crawl: Crawl) -> None:
        """Append a crawl. ``ended_at`` is the last fetch time for complete runs, otherwise null."""
        batch_name = f"{utc_now():%Y%m%dT%H%M%S%f}"
        runs = crawl.runs.select("run_id", "job_name", "started_at", "total_count")
        fetch_stats = checkpoint_with_metrics(
            with_item_count(crawl.fetches).drop("body")
        ).rows
        fetches_with_total = lookup_join(
            fetch_stats, runs.select("run_id", "total_count"), ["run_id"], "fetch_id"
        )
        outcomes, selected_fetches = complete_runs(
            runs, fetches_with_total, crawl.page_size
        )

        sorted_fetches = select_fetches_in_page_order(crawl.fetches, selected_fetches)
        items = explode_items(sorted_fetches, self.layout, keep=PAGE_KEYS).drop(
            "pos", "total_count"
        )
        record_id = monotonically_increasing_id() + self._next_record_id()
        self.items.append(items.withColumn("record_id", record_id), batch_name)
        self.fetches.append(crawl.fetches, batch_name)
        ended_at = when(isnull("failure"), col("last_fetch_at")).alias("ended_at")
        self.runs.append(outcomes.rows.select(*runs.columns, ended_at), batch_name)

    def latest(self) -> tuple[Crawl, DataFrame]:
        """Return all runs with the latest crawl's fetches, and the archive of earlier items."""
        # Runs are written last, so their parts identify the fully recorded crawls.
        crawl_parts = self.runs.parts()
        crawl = Crawl(
            self.runs.read(parts=crawl_parts), self.fetches.read(parts=crawl_parts[-1:])
        )
        return crawl, self.items.read(parts=crawl_parts[:-1])

    def _next_record_id(self) -> int:
        return self.items.read().agg(F.max("record_id") + 1).first()[0] or 0


@dataclass(frozen=True)
class RecordingPageSource:
    """A page source that appends each crawl of ``source`` to ``log``."""

    source: PageSource
    log: CrawlLog

    def crawl(self) -> Crawl:
        crawl = self.source.crawl()
        self.log.record(crawl)
        return crawl


def _renumber_arrivals(staged: DataFrame) -> DataFrame:
    """Reassign ``arrival_id`` in arrival order; in a dataset, a batch's records don't share an id."""
    staged = staged.withColumn("arrival", struct(*schemas.ARRIVAL_COLUMNS))
    sorted_arrivals = staged.select("arrival").distinct().orderBy("arrival")
    arrival_ids = checkpoint_with_metrics(
        sorted_arrivals.withColumn("number", monotonically_increasing_id())
    )
    renumbered = staged.join(arrival_ids.join_side, "arrival").withColumn(
        "arrival_id", col("number")
    )
    return renumbered.drop("arrival", "message_id", "pos", "number")


def snapshot(warehouse: Warehouse, topic: Topic, output_dir: str) -> Dataset:
    """Write a new dataset, with pages from the latest crawl and an archive of the earlier ones."""
    crawl, archive = CrawlLog(warehouse).latest()
    tables = {
        "crawl_cursors": warehouse.cursors.read(),
        "crawl_runs": crawl.runs,
        "portal_pages": crawl.fetches,
        "portal_records": archive,
        "topic_messages": topic.read().select(schemas.MESSAGES.names),
        "drug_staging": _renumber_arrivals(warehouse.staging.read("message_id", "pos")),
        "drug_registry": warehouse.main.read(),
    }
    dataset = Dataset(warehouse.spark, output_dir)
    writes = (
        partial(df.write.parquet, dataset.path(name)) for name, df in tables.items()
    )
    run_concurrently(warehouse.spark, *writes)
    return dataset
