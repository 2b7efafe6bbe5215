"""Command-line interface with one subcommand per job, for schedulers and ``spark-submit``."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from rxmirror.files import ConcurrentWriteError
from rxmirror.jobs.compact import compact
from rxmirror.jobs.deactivate import flag_deactivated
from rxmirror.jobs.export import export_main, export_staging, main_table, staging_table
from rxmirror.jobs.extract import CursorTime, ExtractResult, extract
from rxmirror.jobs.promote import (
    PromotionResult,
    promote,
    promote_by_date,
    promote_in_database,
)
from rxmirror.jobs.republish import republish_table
from rxmirror.jobs.snapshot import CrawlLog, RecordingPageSource, snapshot
from rxmirror.jobs.summary import ManufacturerSummary
from rxmirror.jobs.sync import sync
from rxmirror.jobs.warehouse import Warehouse, set_up
from rxmirror.operators.records import DEFAULT_LOOKBACK
from rxmirror.plans.catalog import all_plans, summary
from rxmirror.session import get_session
from rxmirror.sources.database import Database
from rxmirror.sources.dataset import Dataset
from rxmirror.sources.portal import FetchPolicy, HttpTransport, LivePortal, PageSource
from rxmirror.sources.tables import KeyRuleError, SchemaError, list_obsolete_paths
from rxmirror.sources.topics import FolderTopic, KafkaTopic, WritableTopic
from rxmirror.streaming.dedup import BoundedRecordDeduplicator, RecordDeduplicator
from rxmirror.streaming.events import VersionTracker, WithdrawalMonitor
from rxmirror.streaming.monitors import (
    DowntimeMonitor,
    RegistrantTrafficMonitor,
    ThroughputMonitor,
)
from rxmirror.streaming.staging import stage_messages, stage_messages_in_database
from rxmirror.streaming.subscription import Subscription
from rxmirror.streaming.upsert import upsert_messages

EXIT_PARTIAL_FAILURE = 3

_STREAM_PROCESSORS = {
    "distinct-records": RecordDeduplicator,
    "recent-records": BoundedRecordDeduplicator,
    "version-changes": VersionTracker,
    "throughput": ThroughputMonitor,
    "downtime": DowntimeMonitor,
    "registrant-traffic": RegistrantTrafficMonitor,
}


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> WritableTopic:
    """Open a Kafka topic for ``kafka://servers/name``, or a folder topic for any other address.

    All ``options`` are passed to the Kafka connector. Folder topics only support
    ``maxBytesPerTrigger``.
    """
    options = dict(options or {})
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name, options)
    batch_bytes = int(options.pop("maxBytesPerTrigger", 0))
    if options:
        raise SystemExit(f"a topic in a folder has no option {', '.join(options)}")
    return FolderTopic(spark, address, batch_bytes)


def _open_topic_from_args(spark: SparkSession, args: Namespace) -> WritableTopic:
    return open_topic(spark, args.topic, dict(args.topic_option))


def _build_live_portal(spark: SparkSession, config_path: str) -> LivePortal:
    config = json.loads(Path(config_path).read_text(encoding="utf-8"))
    transport = HttpTransport(config["url"], config.get("headers", {}), config["jobs"])
    policy = FetchPolicy(**config.get("policy", {}))
    return LivePortal(spark, transport, list(config["jobs"]), policy)


def _build_page_source(warehouse: Warehouse, args: Namespace) -> PageSource:
    if args.replay:
        source = Dataset(warehouse.spark, args.replay).portal()
    else:
        source = _build_live_portal(warehouse.spark, args.portal)
    return RecordingPageSource(source, CrawlLog(warehouse)) if args.record else source


def _build_subscription(spark: SparkSession, args: Namespace) -> Subscription:
    stream_args = args.starting_position, args.interval
    return Subscription(
        _open_topic_from_args(spark, args),
        args.checkpoint,
        *stream_args,
        args.source_zone,
    )


def _get_timing_options(args: Namespace) -> dict:
    return {
        name: getattr(args, name) for name in ("lookback", "source_zone", "cursor_time")
    }


def _open_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit("name the database in the setting spark.rxmirror.database.url")
    return database


def _report_extraction(extraction: ExtractResult) -> int:
    print(f"{extraction.complete_runs} runs complete, {extraction.failed_runs} failed")
    if extraction.repeated:
        print(
            "nothing was published: the last extract sent the same runs to this topic"
        )
    return EXIT_PARTIAL_FAILURE if extraction.failed_runs else 0


def _report_promotion(promotion: PromotionResult) -> None:
    print(
        f"{len(promotion.parts)} batches promoted; main is at version {promotion.main_version}"
    )


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create any missing tables, and optionally load a dataset into them."""
    warehouse = set_up(spark, args.tables)
    if args.load:
        warehouse.load(*Dataset(spark, args.load).tables_as_stored())
    warehouse.key_report().show()


def _extract(spark: SparkSession, args: Namespace) -> int:
    """Publish the records modified on the portal since each job's cursor."""
    topic = _open_topic_from_args(spark, args)
    warehouse = Warehouse(spark, args.tables)
    return _report_extraction(
        extract(
            _build_page_source(warehouse, args),
            topic,
            warehouse,
            **_get_timing_options(args),
        )
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into staging, directly into main, or into a database table."""
    subscription = _build_subscription(spark, args)
    warehouse = Warehouse(spark, args.tables)
    if args.into_main:
        query = upsert_messages(subscription, warehouse)
    elif args.into_database:
        database = _open_database(spark)
        query = stage_messages_in_database(
            subscription, warehouse, database, args.into_database
        )
    else:
        query = stage_messages(subscription, warehouse, strict=args.strict)
    query.awaitTermination()


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Upsert each key's latest staged row into main, and clear staging."""
    warehouse = Warehouse(spark, args.tables)
    promotion = promote(warehouse, args.newer_only)
    if args.refresh_summary:
        ManufacturerSummary(warehouse).apply(promotion)
    _report_promotion(promotion)


def _promote_database(spark: SparkSession, args: Namespace) -> None:
    """Promote from a database's staging table into its main table, in one transaction."""
    database = _open_database(spark)
    staging = staging_table(spark, database, args.staging)
    promoted_count = promote_in_database(
        staging, main_table(spark, database, args.main)
    )
    print(f"{promoted_count} staged rows promoted")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missed daily promotions, and show the results for each date."""
    promote_by_date(Warehouse(spark, args.tables)).show(366)


def _sync(spark: SparkSession, args: Namespace) -> int:
    """Run extract, stream and promote in sequence."""
    topic = _open_topic_from_args(spark, args)
    warehouse = set_up(spark, args.tables)
    source = _build_page_source(warehouse, args)
    options = _get_timing_options(args)
    result = sync(
        source, topic, warehouse, args.checkpoint, newer_only=args.newer_only, **options
    )
    _report_promotion(result.promotion)
    return _report_extraction(result.extraction)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Remove resent and replayed duplicates from staging."""
    compact(Warehouse(spark, args.tables))


def _deactivate(spark: SparkSession, args: Namespace) -> None:
    """Flag the registrations in main that the latest recorded crawl no longer lists."""
    warehouse = Warehouse(spark, args.tables)
    flag_deactivated(warehouse, *CrawlLog(warehouse).latest())


def _export(spark: SparkSession, args: Namespace) -> None:
    """Sync staging or main to a database table."""
    export_fn = export_main if args.what == "main" else export_staging
    export_fn(Warehouse(spark, args.tables), _open_database(spark), args.name)


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Publish the whole main table, so that a new consumer can rebuild it."""
    warehouse = Warehouse(spark, args.tables)
    republish_table(
        warehouse.main.read(), _open_topic_from_args(spark, args), warehouse.layout
    )


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save the tables, the topic and the recorded crawls as a dataset for the plans."""
    snapshot(
        Warehouse(spark, args.tables), _open_topic_from_args(spark, args), args.dataset
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run a stream processor that maintains its own output table."""
    _STREAM_PROCESSORS[args.what](spark, args.output).start(
        _build_subscription(spark, args)
    ).awaitTermination()


def _alert(spark: SparkSession, args: Namespace) -> None:
    """Stream alerts for withdrawals that are not yet reflected in main."""
    monitor = WithdrawalMonitor(
        spark, args.output, Warehouse(spark, args.tables).main.read_around
    )
    monitor.start(_build_subscription(spark, args)).awaitTermination()


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the tables no longer need, for a retention job to remove."""
    for path in list_obsolete_paths(spark, args.tables):
        print(path)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a plan over a dataset; write its result as Parquet, or show the first rows."""
    plan = all_plans()[args.plan]
    options = {"store": args.store} if args.store else {}
    if options.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(
            f"{args.plan} stores no table of its own; --output takes its result"
        )
    result_df = plan(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_cursor_time(text: str) -> CursorTime:
    if text in ("start", "end"):
        return text
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> ArgumentParser:
    def make_parent() -> ArgumentParser:
        return ArgumentParser(add_help=False)

    tables, topic, source, checkpoint, streaming, merge, output, timezone = (
        make_parent() for _ in range(8)
    )
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    tables.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    topic.add_argument(
        "--topic", required=True, help="kafka://servers/name, or a folder"
    )
    topic.add_argument(
        "--topic-option", **key_value_kwargs, help="such as maxOffsetsPerTrigger=50000"
    )
    timezone.add_argument(
        "--source-zone", default="UTC", help="of times without an offset, as +07:00"
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--portal", metavar="FILE", help="JSON with url, jobs, headers and policy"
    )
    source_group.add_argument(
        "--replay", metavar="DATASET", help="replay a dataset's recorded answers"
    )
    source.add_argument(
        "--record", action="store_true", help="keep the crawl, for audits"
    )
    source.add_argument(
        "--lookback", metavar="HOURS", type=_parse_hours, default=DEFAULT_LOOKBACK
    )
    source.add_argument(
        "--cursor-time",
        type=_parse_cursor_time,
        default="end",
        help="where cursors go: each run's start, its end (the default), or an ISO 8601 time",
    )
    checkpoint.add_argument(
        "--checkpoint", required=True, help="where the stream saves progress"
    )
    streaming.add_argument(
        "--starting-position", default="earliest", help="or latest, or a position"
    )
    streaming.add_argument(
        "--interval", help="such as '10 seconds'; without it, stop when drained"
    )
    merge.add_argument(
        "--newer-only", action="store_true", help="never let a version go back"
    )
    output.add_argument(
        "--output", required=True, help="the folder for the stream's tables"
    )

    parser = ArgumentParser(
        prog="rxmirror", description="Keep a drug register in step with a portal."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", **key_value_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _setup, tables).add_argument("--load", metavar="DATASET")
    add_command("extract", _extract, source, timezone, topic, tables)
    stream_parser = add_command(
        "stream", _stream, topic, tables, checkpoint, streaming, timezone
    )
    sink_group = stream_parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--strict", action="store_true", help="stop at a record without a key"
    )
    sink_group.add_argument("--into-main", action="store_true")
    sink_group.add_argument("--into-database", metavar="TABLE")
    add_command("promote", _promote, tables, merge).add_argument(
        "--refresh-summary", action="store_true"
    )
    promote_db_parser = add_command("promote-database", _promote_database)
    promote_db_parser.add_argument(
        "staging", help="the database table that the stream fills"
    )
    promote_db_parser.add_argument(
        "main", help="the database table that holds the register"
    )
    add_command("backfill", _backfill, tables)
    add_command("sync", _sync, source, timezone, topic, tables, checkpoint, merge)
    add_command("compact", _compact, tables)
    add_command("deactivate", _deactivate, tables)
    export_parser = add_command("export", _export, tables)
    export_parser.add_argument("what", choices=["staging", "main"])
    export_parser.add_argument("name", help="the database table")
    add_command("republish", _republish, tables, topic)
    add_command("snapshot", _snapshot, tables, topic).add_argument(
        "dataset", help="a new folder"
    )
    watch_parser = add_command(
        "watch", _watch, topic, checkpoint, streaming, timezone, output
    )
    watch_parser.add_argument("what", choices=_STREAM_PROCESSORS)
    add_command("alert", _alert, topic, tables, checkpoint, streaming, timezone, output)
    add_command("obsolete", _obsolete, tables)
    run_parser = add_command("run", _run)
    run_parser.add_argument("plan", choices=all_plans(), metavar="PLAN")
    run_parser.add_argument("--data", required=True, metavar="DATASET")
    run_parser.add_argument("--output", help="a new folder for the result")
    run_parser.add_argument(
        "--store", help="a new folder for the table that the plan itself stores"
    )
    subparsers.add_parser("plans", help="List the plans.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:36} {summary(plan)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rxmirror").setLevel(logging.INFO)
    spark = get_session(args.master, dict(args.conf))
    try:
        return args.run(spark, args) or 0
    except (FileNotFoundError, SchemaError, KeyRuleError, ConcurrentWriteError) as exc:
        raise SystemExit(f"rxmirror {args.command}: {exc}") from exc
