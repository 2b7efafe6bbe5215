import io
import json
import re
import urllib.error
import urllib.request
from collections import Counter
from datetime import timedelta

from rxmirror.jobs.extract import extract
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators.messages import explode_records
from rxmirror.operators.pages import compute_page_status
from rxmirror.sources.portal import (
    ArchivedCrawl,
    FetchPolicy,
    HttpTransport,
    LivePortal,
)
from rxmirror.sources.schemas import CURSORS, RUNS, archive_schema
from rxmirror.sources.topics import FolderTopic
from tests.helpers import (
    body,
    with_read_counter,
    crashing,
    make_df,
    june,
    physical_plan,
    portal,
    sent,
    collect_tuples,
)


def published_keys(topic):
    records_df = explode_records(topic.read(), DRUG_RECORD)
    return [
        key for *_, key in collect_tuples(records_df, "message_id", "pos", "sodangky")
    ]


def test_publishes_only_items_strictly_within_lookback_window(spark, warehouse, topic):
    items = [
        sent("on the threshold", "2025-06-09T00:00:00"),
        sent("just after", "2025-06-09T00:00:00.000001", tenThuoc="Việt"),
        sent("earlier in UTC", "2025-06-09T06:59:59+07:00"),
        sent("undated"),
        sent("day first", "20/06/2025"),
    ]
    warehouse.load(cursors=make_df(spark, CURSORS, [("job", june(10))]))
    extract(
        portal(spark, [(1, "job", 5)], [(1, 0, body(*items)), (1, 100, body())]),
        topic,
        warehouse,
    )

    [(payload,)] = collect_tuples(topic.read(), "payload")
    [record] = json.loads(payload)
    assert (
        record
        == dict.fromkeys(field.json_name for field in DRUG_RECORD.fields) | items[1]
    )
    assert "Việt".encode() in payload
    assert collect_tuples(warehouse.rejected_items.read(), "pos", "reason") == [
        (3, "null_version"),
        (4, "bad_version"),
    ]


def test_incomplete_runs_do_not_publish_or_advance_cursor(
    spark, warehouse, topic, either_scale
):
    def make_page(key):
        return body(sent(key, june(20)))

    runs = [
        (1, "whole", 0),
        (2, "gap", 1),
        (3, "no count", None),
        (4, "quiet", 0),
        (5, "idle", 0),
    ]
    fetches = [
        (1, 0, "<html>"),
        (1, 0, make_page("first")),
        (1, 0, make_page("again")),
        (1, 100, make_page("extra")),
    ]
    fetches += [
        (2, 0, make_page("gap")),
        (2, 100, None),
        (3, 0, make_page("no count")),
        (4, 0, body()),
    ]
    initial_cursors = [("gap", june(1)), ("other", june(2)), ("quiet", june(30, 12))]
    warehouse.load(cursors=make_df(spark, CURSORS, initial_cursors))
    result = extract(portal(spark, runs, fetches), topic, warehouse)

    assert (result.complete_runs, result.failed_runs) == (2, 3)
    assert published_keys(topic) == ["first"]
    assert collect_tuples(warehouse.failed_runs.read(), "run_id", "failure") == [
        (2, "missing_pages"),
        (3, "no_total_count"),
        (5, "not_fetched"),
    ]
    updated_cursors = [("quiet", june(30, 0, 7)), ("whole", june(30, 0, 3))]
    assert collect_tuples(warehouse.cursors.read()) == [
        *initial_cursors[:2],
        *updated_cursors,
    ]


def test_failed_publish_does_not_advance_cursor_and_retry_is_idempotent(
    spark, warehouse, topic
):
    source = portal(spark, [(1, "job", 0)], [(1, 0, body(sent("K", june(30))))])
    with crashing(topic, "publish"):
        extract(source, topic, warehouse)
    assert collect_tuples(warehouse.cursors.read()) == []
    assert not extract(source, topic, warehouse).repeated
    assert extract(source, topic, warehouse).repeated
    assert published_keys(topic) == ["K"]


def test_longer_lookback_reprocesses_same_runs(spark, warehouse, topic):
    source = portal(spark, [(1, "job", 0)], [(1, 0, body(sent("K", june(20))))])
    warehouse.load(cursors=make_df(spark, CURSORS, [("job", june(25))]))
    extract(source, topic, warehouse, cursor_time=june(26))
    assert (published_keys(topic), collect_tuples(warehouse.cursors.read())) == (
        [],
        [("job", june(26))],
    )
    extract(source, topic, warehouse, lookback=timedelta(days=7))
    assert published_keys(topic) == ["K"]


def test_rerun_is_skipped_only_when_topic_and_settings_are_identical(
    spark, warehouse, topic, tmp_path, caplog
):
    source = portal(spark, [(1, "job", 0)], [(1, 0, body(sent("K", june(30))))])
    other_topic = FolderTopic(spark, f"{tmp_path}/other")
    extract(source, topic, warehouse)
    settings = {}
    for override in [{}, {"source_zone": "+07:00"}, {"cursor_time": "start"}]:
        settings |= override
        assert not extract(source, other_topic, warehouse, **settings).repeated
    assert extract(source, other_topic, warehouse, **settings).repeated
    assert (published_keys(other_topic), "nothing is sent again" in caplog.text) == (
        ["K"] * 3,
        True,
    )


def test_payloads_are_shuffled_once_without_broadcast_joins(
    spark, warehouse, topic, at_scale, monkeypatch
):
    published = []
    monkeypatch.setattr(topic, "publish", published.append)
    extract(
        portal(spark, [(1, "job", 0)], [(1, 0, body(sent("K", june(30))))]),
        topic,
        warehouse,
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        published[0]._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*payload", plan)) == 1


def test_messages_and_rejects_do_not_recompute_page_selection(
    spark, warehouse, topic, monkeypatch
):
    outputs = []
    monkeypatch.setattr(topic, "publish", outputs.append)
    monkeypatch.setattr(
        warehouse.rejected_items, "append", lambda df, _: outputs.append(df)
    )
    extract(
        portal(spark, [(1, "job", 0)], [(1, 0, body(sent("K", june(30))))]),
        topic,
        warehouse,
    )
    assert ["Aggregate" in physical_plan(df) for df in outputs] == [False, False]


def test_only_selected_fetches_produce_messages_and_rejects(
    spark, warehouse, topic, either_scale
):
    runs = [(1, "job", 0), *[(2, "twice", 0)] * 2, (3, "gap", 1)]
    fetches = [
        (1, 0, None),
        (1, 0, body(sent(None, june(20)), None)),
        (1, 0, body(sent("again"), sent("again", june(20)))),
        (1, None, body(sent("no offset"))),
        (2, 0, body(sent("undated"), sent("", june(20)))),
        (3, 0, body(sent("incomplete"))),
        (None, 0, body(sent("no run"))),
    ]
    extract(portal(spark, runs, fetches), topic, warehouse)
    assert published_keys(topic) == [None, "", ""]
    assert collect_tuples(warehouse.rejected_items.read(), "run_id", "pos") == [
        (1, 1),
        (2, 0),
        (2, 0),
    ]


def archive(spark, items):
    """Build an archive DataFrame from (record_id, run_id, key, version string) tuples."""
    columns = ["record_id", "run_id", "sodangky", "lastmodificationtime"]
    rows = [dict(zip(columns, item, strict=True), skip_count=0) for item in items]
    return make_df(spark, archive_schema(DRUG_RECORD), rows)


def test_archive_is_scanned_once_for_messages_and_rejects(spark, warehouse, topic):
    items = [
        (1, 1, "K", "2025-06-20"),
        (2, 1, "undated", None),
        (3, 2, "other run", "2025-06-20"),
    ]
    items_df, read_counter = with_read_counter(archive(spark, items))
    runs_df = make_df(spark, RUNS, [(1, "job", june(30), june(30), 2)])
    extract(ArchivedCrawl(runs_df, items_df), topic, warehouse)
    assert (published_keys(topic), warehouse.rejected_items.read().count()) == (
        ["K"],
        1,
    )
    assert read_counter.value == len(items)


def test_archived_edge_cases_are_published_in_order_or_rejected(
    spark, warehouse, topic, either_scale
):
    # The items and their malformed timestamps are synthetic.
    items = [
        (250, 1, "last", "2025-06-20"),
        *[(7, 1, "twice", "2025-06-20")] * 2,
        (5, 1, None, "2025-06-20"),
        (-1, 2, "", "1999-01-01"),
        (8, 1, "on the threshold", "2025-06-09"),
        *[(9, 1, "undated", None)] * 2,
        (10, 2, "day first", "20/06/2025"),
        (11, 3, "other run", None),
        (12, None, "no run", "2025-06-20"),
    ]
    runs_df = make_df(
        spark, RUNS, [(1, "job", june(30), None, 9), (2, "new", june(30), None, None)]
    )
    warehouse.load(cursors=make_df(spark, CURSORS, [("job", june(10))]))
    extract(
        ArchivedCrawl(runs_df, archive(spark, items)),
        topic,
        warehouse,
        cursor_time=june(11),
    )
    extract(
        ArchivedCrawl(runs_df, archive(spark, [])),
        topic,
        warehouse,
        cursor_time="start",
    )

    assert published_keys(topic) == ["", None, "twice", "twice", "last"]
    rejects = collect_tuples(
        warehouse.rejected_items.read(), "run_id", "reason", "record"
    )
    assert [
        (*metadata, json.loads(record)["soDangKy"]) for *metadata, record in rejects
    ] == [
        *[(1, "null_version", "undated")] * 2,
        (2, "bad_version", "day first"),
    ]
    assert collect_tuples(warehouse.cursors.read()) == [
        ("job", june(30)),
        ("new", june(30)),
    ]


class FlakyPortal:
    """Fake portal with 250 items that fails twice at offset 100 and permanently for some jobs."""

    def __init__(self):
        self.calls = Counter()

    def __call__(self, job_name, skip_count, page_size):
        self.calls[job_name, skip_count] += 1
        attempt = self.calls[job_name, skip_count]
        if job_name == "down" or (job_name, skip_count) == ("broken", 200):
            return 500, '{"result": null}'
        if skip_count == 100 and attempt == 1:
            raise TimeoutError
        if skip_count == 100 and attempt == 2:
            return 200, '{"result": {"items": [{'
        indices = range(skip_count, min(skip_count + page_size, 250))
        items = [sent(f"{job_name}-{i:03}", june(1)) for i in indices]
        return 200, json.dumps({"result": {"totalCount": 250, "items": items}})


def test_live_crawl_retries_up_to_max_attempts(spark):
    policy = FetchPolicy(
        requests_per_second=None, max_attempts=4, retry_pause_seconds=0
    )
    crawl = LivePortal(spark, FlakyPortal(), ["broken", "down"], policy).crawl()
    assert collect_tuples(crawl.runs, "job_name", "total_count") == [
        ("broken", 250),
        ("down", None),
    ]
    status_df = compute_page_status(crawl.runs, crawl.fetches)
    assert collect_tuples(
        status_df, "skip_count", "status", "attempts", "item_count"
    ) == [
        (0, "ok", 1, 100),
        (100, "ok", 3, 100),
        (200, "failed", 4, None),
        (300, "ok", 1, 0),
    ]


def test_live_extract_publishes_each_item_once_in_order(spark, warehouse, topic):
    policy = FetchPolicy(requests_per_second=None, retry_pause_seconds=0)
    extract(
        LivePortal(spark, FlakyPortal(), ["good", "broken"], policy), topic, warehouse
    )
    assert published_keys(topic) == [f"good-{i:03}" for i in range(250)]
    assert collect_tuples(warehouse.cursors.read(), "job_name") == [("good",)]


def test_rate_limit_is_shared_across_workers(spark):
    policy = FetchPolicy(requests_per_second=10, workers=2, retry_pause_seconds=0)
    crawl = LivePortal(spark, FlakyPortal(), ["a", "b"], policy).crawl()
    fetch_times = [time for (time,) in collect_tuples(crawl.fetches, "fetched_at")]
    assert fetch_times[-1] - fetch_times[0] >= timedelta(seconds=0.099) * (
        len(fetch_times) - policy.workers
    )


def test_http_transport_posts_listing_request_and_returns_error_responses(monkeypatch):
    requests = []

    def raise_http_error(request, timeout):
        requests.append(request)
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO("chậm".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    # The URL and token are dummy values.
    transport = HttpTransport(
        "https://portal.example/list", {"X-Token": "t"}, {"job": {"a": 1}}
    )
    assert transport("job", 200, 100) == (429, "chậm")
    [request] = requests
    assert (request.get_method(), request.get_header("X-token")) == ("POST", "t")
    request_body = json.loads(request.data)
    assert (request_body["skipCount"], request_body["maxResultCount"]) == (200, 100)
    assert (request_body["SoDangKyThuoc"], request_body["KichHoat"]) == ({"a": 1}, True)
