from datetime import datetime

import pytest

from rxmirror.jobs.sync import sync
from rxmirror.jobs.warehouse import set_up
from rxmirror.layout import INT, TIME, Field, RecordLayout
from rxmirror.plans.loads import sync_successive_crawls
from tests.helpers import (
    STAGING_SCHEMA,
    body,
    crashing,
    deliver_messages,
    make_df,
    june,
    message,
    portal,
    sent,
    staged,
    collect_tuples,
)
from tests.odd_dataset import write_dataset

CRASH_POINTS = [
    ("topic", "publish"),
    ("cursors", "upsert"),
    ("staging", "append"),
    ("main", "upsert"),
    ("staging", "retire"),
]


@pytest.mark.parametrize(("owner", "step"), CRASH_POINTS)
def test_sync_recovers_from_crash_at_any_step(
    spark, warehouse, topic, tmp_path, owner, step
):
    now = june(30)
    backlog = [
        staged(900 + n, key, now, tenthuoc="staging") for n, key in enumerate("abc")
    ]
    warehouse.load(
        staging=make_df(
            spark, STAGING_SCHEMA, [*backlog, staged(999, "d", tenthuoc="undated")]
        )
    )
    deliver_messages(
        topic,
        message(1, [sent(key, now, tenThuoc="topic") for key in ("a", "b", None)]),
    )
    items = [sent(key, now, tenThuoc="portal") for key in "ad"]
    source = portal(spark, [(1, "job", 0)], [(1, 0, body(*items))])

    with crashing(
        topic if owner == "topic" else getattr(warehouse, owner), step, after=True
    ):
        sync(source, topic, warehouse, f"{tmp_path}/checkpoint")
    sync(source, topic, warehouse, f"{tmp_path}/checkpoint")

    names_by_key = dict(collect_tuples(warehouse.main.read(), "sodangky", "tenthuoc"))
    assert names_by_key == {"a": "portal", "b": "topic", "c": "staging", "d": "undated"}
    assert warehouse.staging.parts() == []
    assert collect_tuples(warehouse.cursors.read()) == [("job", now)]
    assert collect_tuples(warehouse.quarantine.read(), "faults") == [
        ([{"pos": 2, "reason": "null_key"}],)
    ]


def test_topic_overrides_backlog_regardless_of_message_id(
    spark, warehouse, topic, tmp_path
):
    warehouse.load(
        staging=make_df(
            spark, STAGING_SCHEMA, [staged(5, "K", june(1), tenthuoc="staging")]
        )
    )
    deliver_messages(topic, message(-(1 << 62), [sent("K", june(1), tenThuoc="topic")]))
    sync(portal(spark, [], []), topic, warehouse, f"{tmp_path}/checkpoint")
    assert collect_tuples(warehouse.main.read(), "tenthuoc") == [("topic",)]


def test_successive_crawls_use_previous_start_as_cursor_in_portal_timezone(
    spark, tmp_path
):
    def make_item(record_id, run_id, key, version):
        metadata = {"record_id": record_id, "run_id": run_id, "skip_count": 0}
        return metadata | {"sodangky": key, "lastmodificationtime": version}

    runs = [(1, "a", june(10), june(20), 9), (2, "b", june(1), None, 9)]
    runs.append((3, "a", june(21), None, 9))
    items = [
        make_item(-1, 2, "tie", "2025-06-01"),
        make_item(1, 1, "tie", "2025-05-31T17:00:00Z"),
        make_item(2, 1, "replaced", "2026-01-01"),
        make_item(3, 1, "undated", None),
        make_item(4, 3, "replaced", "2025-06-09T07:00:01"),
        make_item(5, 3, "on the threshold", "2025-06-09T07:00:00"),
        make_item(6, 99, "of no run", "2025-06-30"),
    ]
    data_dir = write_dataset(tmp_path, {"crawl_runs": runs, "portal_records": items})
    main_df = sync_successive_crawls(spark, str(data_dir))
    assert collect_tuples(
        main_df, "sodangky", "lastmodificationtime", "record_id", "sync_no"
    ) == [
        ("replaced", june(9).replace(second=1), 4, 2),
        ("tie", datetime(2025, 5, 31, 17), 1, 1),
    ]


def test_sync_supports_custom_record_layout(spark, topic, tmp_path):
    permit_layout = RecordLayout(
        (Field("permitNo"), Field("beds", INT, parent="site"), Field("editedAt", TIME)),
        key="permitno",
        version="editedat",
    )
    items = [
        {"permitNo": "P", "site": {"beds": n}, "editedAt": f"2025-06-0{n}"}
        for n in (2, 1)
    ]
    warehouse = set_up(spark, f"{tmp_path}/permits", permit_layout)
    sync(
        portal(spark, [(1, "job", 0)], [(1, 0, body(*items))]),
        topic,
        warehouse,
        f"{tmp_path}/c",
    )
    assert collect_tuples(warehouse.main.read()) == [("P", 2, june(2))]
