from rxmirror.cli import main
from rxmirror.jobs.snapshot import CrawlLog, RecordingPageSource, snapshot
from rxmirror.jobs.sync import sync
from rxmirror.plans import audits
from rxmirror.streaming.staging import stage_messages
from tests.helpers import (
    body,
    deliver_messages,
    june,
    message,
    portal,
    sent,
    collect_tuples,
)


def test_audits_run_on_snapshot_of_recorded_syncs(spark, warehouse, topic, tmp_path):
    items_by_run = [
        [sent("gone", june(1)), sent("kept", june(1), tenThuoc="old")],
        [sent("kept", june(1), tenThuoc="old"), sent("kept", june(1), tenThuoc="new")],
        [sent("kept", june(1), tenThuoc="new")],
    ]
    for run_id, items in enumerate(items_by_run):
        runs = [(run_id, "job", 0), (100 + run_id, "failing", None)]
        source = RecordingPageSource(
            portal(spark, runs, [(run_id, 0, body(*items))]), CrawlLog(warehouse)
        )
        sync(source, topic, warehouse, f"{tmp_path}/checkpoint")
    dataset = snapshot(warehouse, topic, f"{tmp_path}/dataset")

    assert collect_tuples(dataset.runs().where("ended_at IS NOT NULL"), "run_id") == [
        (0,),
        (1,),
        (2,),
    ]
    diff_df = audits.crawl_snapshot_diff(spark, dataset.folder)
    assert collect_tuples(diff_df, "sodangky", "change") == [
        ("gone", "removed"),
        ("kept", "silent"),
    ]
    reconciliation_df = audits.reconcile_source_with_registry(spark, dataset.folder)
    assert collect_tuples(reconciliation_df, "sodangky", "state") == [
        ("gone", "unlisted"),
        ("kept", "differs"),
    ]

    main(["deactivate", f"--tables={warehouse.location}"])
    state_columns = ["source_state", "last_listed_run_id"]
    states = collect_tuples(
        warehouse.main.read(*state_columns), "sodangky", *state_columns
    )
    assert states == [("gone", "deactivated", 0), ("kept", "listed", 2)]


def test_snapshot_assigns_unique_arrival_ids_to_streamed_rows(
    warehouse, topic, subscription, tmp_path
):
    deliver_messages(topic, message(7, [sent("b"), sent("a")]), message(9, [sent("c")]))
    stage_messages(subscription, warehouse).awaitTermination()
    staged_rows = collect_tuples(
        snapshot(warehouse, topic, f"{tmp_path}/dataset").staging(),
        "arrival_id",
        "sodangky",
    )
    assert list(dict(staged_rows).values()) == ["b", "a", "c"]
