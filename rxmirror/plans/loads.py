"""Plans that run the table-modifying jobs on sandboxed copies of a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    md5,
    octet_length,
    posexplode,
    row_number,
    split,
)
from pyspark.sql.types import StructType

from rxmirror.analytics.terms import KEY, VERSION
from rxmirror.functions.rows import count_true, first_matching_name
from rxmirror.functions.times import timestamp_ntz_literal
from rxmirror.jobs.compact import compact
from rxmirror.jobs.deactivate import flag_deactivated
from rxmirror.jobs.extract import advance_cursors, extract
from rxmirror.jobs.incremental import IncrementalLoad
from rxmirror.jobs.promote import get_latest_staged, promote, promote_by_date
from rxmirror.jobs.republish import republish_archive, republish_table
from rxmirror.jobs.summary import ManufacturerSummary, compare_summaries
from rxmirror.jobs.sync import sync
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators.merge import upsert_with_actions
from rxmirror.operators.messages import explode_records
from rxmirror.plans.sandbox import Sandbox
from rxmirror.plans.steps import PORTAL_ZONE
from rxmirror.scratch import checkpoint_with_metrics
from rxmirror.session import run_concurrently
from rxmirror.sources.dataset import Dataset
from rxmirror.sources.portal import ArchivedCrawl
from rxmirror.sources.tables import KeyedTable, TableSpec
from rxmirror.sources.topics import Topic, build_headers, with_header_columns

EVENTS_LOAD = IncrementalLoad(
    ["user_id"], "ts", ["event_id", "event_type", "value", "props"]
)
EVENTS_CURSOR = datetime(2024, 1, 29)


def init_registry_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the main, staging and cursor tables, rerun setup, and count stored keys."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark, "setup")
    sandbox.set_up().load(*dataset.tables_as_stored())
    return sandbox.set_up().key_report()


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the open runs and read the published records back from the topic."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark, "extract")
    extract(
        dataset.portal(),
        sandbox.topic,
        sandbox.set_up().load(cursors=dataset.cursors()),
    )
    header_types = {"job_name": "string", "run_id": "bigint", "skip_count": "bigint"}
    return explode_records(
        with_header_columns(sandbox.topic.read(), **header_types),
        DRUG_RECORD,
        keep=list(header_types),
    )


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the cursor table from the run log, using the end of each job's last successful run."""
    dataset = Dataset(spark, data_dir)
    cursors = Sandbox(spark, "cursors").set_up().load(cursors=dataset.cursors()).cursors
    advance_cursors(
        cursors, dataset.runs().where(isnotnull("ended_at")), col("ended_at")
    )
    return cursors.read()


def message_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward every message, including malformed ones, to a new topic and read that topic back."""
    topic = Sandbox(spark, "forward").topic
    sorted_messages = Dataset(spark, data_dir).messages().orderBy("message_id")
    topic.publish(sorted_messages.select("payload", build_headers("message_id")))
    return with_header_columns(topic.read(), message_id="bigint").select(
        "message_id",
        octet_length("payload").alias("payload_bytes"),
        md5("payload").alias("payload_md5"),
    )


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backlog to staging as one batch, redeliver that batch, and return staging."""
    backlog_df = Dataset(spark, data_dir).staging()
    staging = Sandbox(spark, "append").set_up().staging
    for _ in range(2):
        staging.append(backlog_df, "backlog")
    return staging.read()


def promote_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote staging into the registry and return the stored main table."""
    dataset = Dataset(spark, data_dir)
    warehouse = (
        Sandbox(spark, "promote").set_up().load(dataset.registry(), dataset.staging())
    )
    promote(warehouse)
    return warehouse.main.read().select(DRUG_RECORD.columns)


def upsert_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging without overwriting newer versions, and store each key's merge action."""
    dataset = Dataset(spark, data_dir)
    changes_df = get_latest_staged(dataset.staging(), DRUG_RECORD, undated_wins=False)
    spec = TableSpec(
        DRUG_RECORD.stored_schema, [KEY], StructType().add("action", "string")
    )
    main_table = KeyedTable.ensure(spark, Sandbox(spark, "newer_only").location, spec)
    main_table.replace(
        upsert_with_actions(
            dataset.registry(), changes_df, [KEY], newer_only_by=VERSION
        )
    )
    return main_table.read("action")


def promote_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missed daily promotions and return each date's changes to the main table."""
    dataset = Dataset(spark, data_dir)
    return promote_by_date(
        Sandbox(spark, "backfill").set_up().load(dataset.registry(), dataset.staging())
    )


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact staging and return it with the number of copies collapsed into each row."""
    warehouse = (
        Sandbox(spark, "compact")
        .set_up()
        .load(staging=Dataset(spark, data_dir).staging())
    )
    compact(warehouse)
    return warehouse.staging.read("copies")


def sync_registry_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extract, stream and promote, and return the main table with each row's source stage."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark, "sync")
    warehouse = sandbox.set_up()
    run_concurrently(
        spark,
        lambda: warehouse.load(
            dataset.registry(), dataset.staging(), dataset.cursors()
        ),
        lambda: sandbox.topic.restore(dataset.topic().read()),
    )
    first_extracted_id = sandbox.topic.next_id()
    sync(dataset.portal(), sandbox.topic, warehouse, sandbox.checkpoint)
    origin = first_matching_name(
        {
            "portal": col("message_id") >= first_extracted_id,
            "topic": isnotnull("message_id"),
            "staging": isnotnull("arrival_id"),
        },
        otherwise="registry",
    )
    main_df = warehouse.main.read("arrival_id", "message_id")
    return main_df.select(*DRUG_RECORD.columns, origin.alias("origin"))


def initial_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an empty warehouse. It has no cursor, so every crawled item is loaded."""
    sandbox = Sandbox(spark, "first_load")
    warehouse = sandbox.set_up()
    sync(
        Dataset(spark, data_dir).portal(), sandbox.topic, warehouse, sandbox.checkpoint
    )
    return warehouse.main.read().select(DRUG_RECORD.columns)


def sync_successive_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a new warehouse with each job's first archived crawl, then its second, and so on.

    Timestamps without an offset are read in the portal's time zone, and each crawl's start time
    becomes its job's cursor.
    Returns the main table with the ``record_id`` and ``sync_no`` that last wrote each row.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark, "successive_syncs")
    warehouse = sandbox.set_up()
    items_df = dataset.archive()
    archived_runs = dataset.runs().join(
        items_df.select("run_id").distinct(), "run_id", "left_semi"
    )
    run_number = row_number().over(Window.partitionBy("job_name").orderBy("run_id"))
    crawls = checkpoint_with_metrics(
        archived_runs.withColumn("sync_no", run_number), syncs=F.max("sync_no")
    )
    sync_options = {"source_zone": PORTAL_ZONE, "cursor_time": "start"}
    first_message_ids = [sandbox.topic.next_id()]
    for sync_index in range(crawls.totals["syncs"] or 0):
        source = ArchivedCrawl(
            crawls.rows.where(col("sync_no") == sync_index + 1), items_df
        )
        sync(source, sandbox.topic, warehouse, sandbox.checkpoint, **sync_options)
        first_message_ids.append(sandbox.topic.next_id())

    record_ids = posexplode(
        split(col("headers")["record_ids"], ",").cast("array<bigint>")
    )
    record_ids_df = sandbox.topic.read().select(
        "message_id", record_ids.alias("pos", "record_id")
    )
    sync_no = count_true(
        col("message_id") >= first_id for first_id in first_message_ids
    ).alias("sync_no")
    join_keys = ["message_id", "pos"]
    main_df = warehouse.main.read(*join_keys).join(
        record_ids_df.hint("merge"), join_keys
    )
    return main_df.select(*DRUG_RECORD.columns, "record_id", sync_no)


def incremental_load_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each user's latest event by loading up to the cursor, then merging the increment."""
    events_df = Dataset(spark, data_dir).table("events")
    table = EVENTS_LOAD.table(
        spark, Sandbox(spark, "events").location, events_df.schema
    )
    EVENTS_LOAD.run(
        events_df.where(col("ts") <= timestamp_ntz_literal(EVENTS_CURSOR)),
        table,
        cursor=None,
    )
    EVENTS_LOAD.run(events_df, table, EVENTS_CURSOR)
    non_key_columns = [
        column for column in events_df.columns if column not in EVENTS_LOAD.keys
    ]
    return EVENTS_LOAD.read_with_actions(table).select(
        *EVENTS_LOAD.keys, *non_key_columns, "action"
    )


def flag_deactivated_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each registration in the main table by whether the portal still lists it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Sandbox(spark, "deactivate").set_up().load(main=dataset.registry())
    flag_deactivated(warehouse, dataset.portal().crawl(), dataset.archive())
    state_columns = ["source_state", "last_listed_run_id"]
    return warehouse.main.read(*state_columns).select(KEY, *state_columns)


def refresh_summary_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply promoted changes to the stored manufacturer summary and compare before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = (
        Sandbox(spark, "summary").set_up().load(dataset.registry(), dataset.staging())
    )
    summary = ManufacturerSummary(warehouse)
    summary.rebuild()
    before_df = summary.table.read()
    summary.apply(promote(warehouse))
    return compare_summaries(before_df, summary.table.read())


def _read_published_messages(topic: Topic, **headers: str) -> DataFrame:
    return with_header_columns(topic.read(), **headers).select(
        *headers, col("payload").cast("string")
    )


def encode_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each archived page as one JSON array and read the messages back."""
    topic = Sandbox(spark, "archive_pages").topic
    republish_archive(Dataset(spark, data_dir).archive(), topic, DRUG_RECORD)
    return _read_published_messages(
        topic, run_id="bigint", skip_count="bigint", record_count="bigint"
    )


def republish_registry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main table in pages of 100 records and read the messages back."""
    topic = Sandbox(spark, "registry_pages").topic
    republish_table(Dataset(spark, data_dir).registry(), topic, DRUG_RECORD)
    return _read_published_messages(
        topic,
        page_no="bigint",
        record_count="bigint",
        first_key="string",
        last_key="string",
    )
