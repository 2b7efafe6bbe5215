"""Tests that run plans on small synthetic datasets and compare with hand-computed results."""

from datetime import date, datetime

import pytest

from rxmirror.plans import audits, loads, reports, steps
from tests.helpers import june, message, make_registration, sent, staged, collect_tuples
from tests.odd_dataset import write_dataset

NEXT_YEAR = datetime(2026, 1, 1)
LAST_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, *args, **tables: plan(
        spark, str(write_dataset(tmp_path, tables)), *args
    )


@pytest.fixture
def stored_by(spark, run, tmp_path):
    def run_and_read_output(plan, **tables):
        run(plan, f"{tmp_path}/stored", **tables)
        return spark.read.parquet(f"{tmp_path}/stored")

    return run_and_read_output


def item(record_id, run_id, key, version=None, **fields):
    metadata = {"record_id": record_id, "run_id": run_id, "skip_count": 0}
    return {**metadata, "sodangky": key, "lastmodificationtime": version, **fields}


def test_drug_counts_as_overwritten_only_by_different_non_null_id(run):
    result_df = run(
        audits.shadowed_drugs,
        drug_registry=[
            make_registration(key, june(1), idthuoc=n) for n, key in enumerate("abc")
        ],
        drug_staging=[
            staged(1, "a", june(2), idthuoc=7),
            staged(2, "b", june(2), idthuoc=None),
            staged(3, "c", june(2), idthuoc=8),
            staged(4, "moved", june(2), idthuoc=2),
        ],
    )
    assert collect_tuples(result_df, "idthuoc", "sodangky", "kept_instead") == [
        (0, "a", 7)
    ]


def test_change_feed(run):
    result_df = run(
        audits.promote_change_feed,
        drug_registry=[
            make_registration(key, june(5), tenthuoc="old") for key in "abc"
        ],
        drug_staging=[
            staged(1, "a", june(5), tenthuoc="loses the tie"),
            staged(2, "a", june(5), tenthuoc="old"),
            staged(3, "b", june(4), dotcap="1"),
            staged(4, "d", june(9)),
            staged(5, "d", None),
        ],
    )
    changed_columns = ["dotcap", "lastmodificationtime", "tenthuoc"]
    assert collect_tuples(result_df) == [
        ("a", "same", [], [], june(5), june(5), False),
        ("b", "update", changed_columns, ["tenthuoc"], june(5), june(4), True),
        ("d", "insert", [], [], None, None, False),
    ]


VERSION_TABLES = {
    "drug_registry": [make_registration("K", june(8), tenthuoc="loses to staging")],
    "drug_staging": [
        staged(1, "K", june(16), tenthuoc="x"),
        staged(2, "K", june(8), tenthuoc="x"),
        staged(3, "K", june(9), tenthuoc="x"),
        staged(4, "K", june(12), tenthuoc="loses the tie"),
        staged(5, "K", june(12), tenthuoc="y"),
        staged(6, "K", None, tenthuoc="undated"),
    ],
}


def test_registration_history(stored_by):
    result_df = stored_by(audits.registration_history, **VERSION_TABLES)
    columns = [
        "version_no",
        "tenthuoc",
        "lastmodificationtime",
        "valid_to",
        "is_current",
    ]
    assert collect_tuples(result_df, *columns) == [
        (1, "x", june(8), june(12), False),
        (2, "y", june(12), june(16), False),
        (3, "x", june(16), None, True),
    ]


def test_point_in_time_snapshots(run):
    actual = collect_tuples(
        run(audits.registry_as_of, **VERSION_TABLES), "as_of", "tenthuoc"
    )
    assert actual == [(june(8), "x"), (june(15), "y"), (june(22), "x")]


def test_registrant_transfers(run):
    drug_registrants = [
        (1, 10),
        (1, 10),
        (1, 20),
        (1, None),
        (1, 10),
        (1, 20),
        (2, 10),
        (2, 20),
        (3, 30),
    ]
    rows = [
        staged(n, "K", june(n), idthuoc=drug_id, congtydangkyid=registrant_id)
        for n, (drug_id, registrant_id) in enumerate(drug_registrants, 1)
    ]
    assert collect_tuples(run(audits.registrant_transfers, drug_staging=rows)) == [
        (10, 20, 3, 2, june(3), june(8)),
        (20, 10, 1, 1, june(5), june(5)),
    ]


def test_version_conflicts(run):
    rows = [
        *[staged(1, "K", june(1), tenthuoc="")] * 2,
        staged(2, "K", june(1), tenthuoc=""),
        staged(3, "K", june(1), dotcap="1"),
        staged(4, "K", june(2)),
        staged(5, "K", None, dotcap="1"),
        staged(6, "K", None, dotcap="2"),
    ]
    actual = collect_tuples(run(audits.version_conflicts, drug_staging=rows))
    assert actual == [("K", june(1), 2, 3, 3, ["dotcap", "tenthuoc"])]


def test_out_of_order_arrivals(run):
    versions = [None, june(5), june(5), june(3), june(4), june(6)]
    rows = [
        staged(n, "K", version, june(10 + n // 3)) for n, version in enumerate(versions)
    ]
    assert collect_tuples(
        run(audits.out_of_order_arrivals, drug_staging=rows + rows[:2])
    ) == [
        (date(2025, 6, 10), 3, 1, 1, 0, 1, 0),
        (date(2025, 6, 11), 3, 0, 0, 1, 0, 2),
    ]


CRAWL_TABLES = {
    "crawl_runs": [
        (1, "job", june(9), june(10), 3),
        (2, "job", june(11), june(12), 150),
    ],
    "portal_records": [
        item(1, 1, "unchanged", "2025-06-09T20:00:00"),
        item(2, 1, "silent edit", "2025-06-08", tenthuoc="before"),
        item(3, 1, "removed", "2025-06-01"),
        item(4, 2, "unchanged", "2025-06-09T20:00:00"),
        item(5, 2, "silent edit", "2025-06-08", tenthuoc="after"),
        item(6, 2, "added", "2025-06-11"),
    ],
}


def test_lookback_sizing(run):
    assert collect_tuples(run(audits.lookback_sizing, **CRAWL_TABLES)) == [
        (0, 2, 1, 1, 0),
        (6, 2, 2, 1, 1),
        (24, 2, 2, 1, 1),
        (72, 2, 3, 0, 1),
        (168, 2, 3, 0, 1),
    ]


def test_crawl_yield(run):
    assert collect_tuples(run(audits.crawl_yield_by_job, **CRAWL_TABLES)) == [
        ("job", 1, 3, 2.0, 3, 1.5, 1.0)
    ]


def test_crawl_failure_alerts(run):
    outcomes = {"recovered": "xxx.x", "down": ".xx"}
    runs = [
        (n, job, june(1), june(2) if outcome == "." else None, 0)
        for n, (job, outcome) in enumerate(
            (job, o) for job in outcomes for o in outcomes[job]
        )
    ]
    runs += [(98, "recovered", june(30), None, 0), (99, "new", june(30), None, 0)]
    cursors = [("recovered", june(23)), ("idle", june(22, 23))]
    assert collect_tuples(
        run(audits.crawl_failure_alerts, crawl_runs=runs, crawl_cursors=cursors)
    ) == [
        ("down", 3, 2, 2, 2, None, "failing"),
        ("idle", 0, 0, 0, 0, june(22, 23), "stale"),
        ("new", 0, 0, 0, 0, None, "no_cursor"),
        ("recovered", 5, 4, 3, 1, june(23), "ok"),
    ]


def test_rule_violations(run, either_scale):
    issue_date = {"ngaycapsodangky": june(2)}
    rows = [
        make_registration("sound", june(30), idthuoc=1, sodangkycu="K 1", **issue_date),
        make_registration(
            "K 1", idthuoc=2, sodangkycu="", ngayhethansodangky=june(1), **issue_date
        ),
        make_registration(
            "k1", idthuoc=2, sodangkycu="K1", ngaygiahansodangky=june(1), **issue_date
        ),
        make_registration(" ", NEXT_YEAR),
        make_registration("2", june(1), creationtime=june(2)),
    ]
    assert collect_tuples(run(audits.registry_rule_violations, drug_registry=rows)) == [
        (" ", "blank_key"),
        (" ", "modified_in_future"),
        ("2", "modified_before_created"),
        ("K 1", "expiry_before_issue"),
        ("K 1", "key_variant"),
        ("K 1", "repeated_drug_id"),
        ("k1", "key_variant"),
        ("k1", "renewal_before_issue"),
        ("k1", "repeated_drug_id"),
        ("k1", "unknown_former_number"),
    ]


def test_substitutes_for_withdrawn_drugs(run):
    def make_product(key, manufacturer_id, expiry=NEXT_YEAR, **overrides):
        defaults = {
            "dangbaoche": "Siro",
            "hoatchatchinh": "A; B",
            "ngayhethansodangky": expiry,
        }
        return make_registration(
            key, congtysanxuatid=manufacturer_id, **defaults | overrides
        )

    rows = [
        make_product("withdrawn", 1, thongtinrutsodangky="letter.pdf"),
        make_product("formless", 1, thongtinrutsodangky="letter.pdf", dangbaoche=" "),
        make_product("same maker", 1),
        make_product("no maker", None),
        make_product("expired", 2, LAST_YEAR),
        make_product("other", 2, hoatchatchinh="A"),
        make_product("b", 2, hoatchatchinh="b;a;;A", dangbaoche=" siro"),
        make_product("a", 3, thongtinrutsodangky=""),
    ]
    actual = collect_tuples(
        run(reports.substitutes_for_withdrawn_drugs, drug_registry=rows)
    )
    assert actual == [("formless", 0, None), ("withdrawn", 2, "a")]


def test_company_dimension(stored_by):
    both_roles = {"congtydangkyid": 1, "congtysanxuatid": 1}
    rows = [
        make_registration(
            "a", june(2), tencongtydangky="New", tencongtysanxuat="NEW", **both_roles
        ),
        make_registration(
            "b", None, congtydangkyid=1, tencongtydangky="Old", nuocdangky="Lào"
        ),
        make_registration(
            "c", june(1), congtysanxuatid=2, nuocsanxuat="Lào", tencongtydangky="No id"
        ),
    ]
    assert collect_tuples(stored_by(reports.company_dimension, drug_registry=rows)) == [
        (1, "New", None, None, 2, 1, 3),
        (2, None, None, "Lào", 0, 1, 0),
    ]


def test_incremental_load(run):
    user_days = [
        (1, 28),
        (2, 29),
        (3, 1),
        (3, 30),
        (3, 30),
        (4, 30),
        (None, 30),
        (5, None),
    ]
    events = [
        (n, day and datetime(2024, 1, day), user_id, None, None, None)
        for n, (user_id, day) in enumerate(user_days)
    ]
    result_df = run(loads.incremental_load_other_table, events=events)
    assert collect_tuples(result_df, "user_id", "event_id", "action") == [
        (1, 0, "untouched"),
        (2, 1, "updated"),
        (3, 4, "updated"),
        (4, 5, "inserted"),
    ]


def test_writes_runs_with_null_or_negative_count(stored_by):
    runs = [(n, "job", june(1), None, count) for n, count in enumerate([0, None, -1])]
    assert collect_tuples(
        stored_by(steps.paged_source_scan, crawl_runs=runs), "run_id"
    ) == [(1,), (2,)]


UNDATED_ITEMS = [
    item(1, 1, "a", "2025-06-01"),
    item(2, 1, "b"),
    item(3, 1, "c", "01/06/2025"),
]


def test_writes_records_with_null_or_invalid_version(stored_by):
    result_df = stored_by(steps.filter_modified_since, portal_records=UNDATED_ITEMS)
    assert collect_tuples(result_df, "record_id", "reason") == [
        (2, "null_version"),
        (3, "bad_version"),
    ]


def test_writes_invalid_records_with_source_columns(stored_by):
    result_df = stored_by(audits.validate_raw_records, portal_records=UNDATED_ITEMS)
    assert collect_tuples(
        result_df.where("array_contains(reasons, 'bad_version')"), "sodangky"
    ) == [("c",)]


def test_quarantines_malformed_messages_with_raw_payload(stored_by):
    messages = [message(1, [sent("K")]), message(2, b"[{\xff")]
    result_df = stored_by(audits.quarantine_bad_messages, topic_messages=messages)
    assert collect_tuples(result_df, "payload", "faults.reason") == [
        (b"[{\xff", ["unreadable"])
    ]


def test_writes_ingredient_strength_index(stored_by):
    rows = [make_registration("K", hoatchatchinh="a; b", hamluong="0,5g; 5%")]
    actual = collect_tuples(
        stored_by(reports.ingredient_strength_index, drug_registry=rows)
    )
    assert [(row[0], row[2], row[-1]) for row in actual] == [
        ("K", "a", 500.0),
        ("K", "b", None),
    ]
