import re
from pathlib import Path
from unittest import mock

import pytest

from rxmirror.cli import main, open_topic
from rxmirror.jobs.warehouse import Warehouse
from rxmirror.plans.catalog import all_plans
from rxmirror.sources.topics import KafkaTopic
from tests.helpers import body, june, query, sent, collect_tuples
from tests.odd_dataset import write_dataset


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_docs_list_every_plan():
    docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", docs, re.MULTILINE) == list(all_plans())


def test_open_topic_parses_kafka_url(spark):
    assert open_topic(spark, "kafka://a:1,b:2/drugs") == KafkaTopic(
        spark, "a:1,b:2", "drugs"
    )


def test_topic_options_are_passed_to_kafka_connector(spark, tmp_path):
    options = [
        "--topic-option=maxOffsetsPerTrigger=9",
        "--topic-option=kafka.client.id=a=b",
    ]
    path_args = [f"--tables={tmp_path}", f"--checkpoint={tmp_path}/checkpoint"]
    with mock.patch("rxmirror.cli.stage_messages") as mock_stage:
        main(["stream", "--topic=kafka://a:1/drugs", *path_args, *options])
    topic = mock_stage.call_args.args[0].topic
    assert topic.options == {"maxOffsetsPerTrigger": "9", "kafka.client.id": "a=b"}


@pytest.mark.parametrize(
    ("cursor_time", "cursor"),
    [("start", june(28)), ("2025-06-02T07:00+07:00", june(2))],
)
def test_sync_applies_source_zone_and_cursor_time(spark, tmp_path, cursor_time, cursor):
    page = (1, 1, 0, june(30), 200, 5, body(sent("K", june(20, 7))))
    tables = {"crawl_runs": [(1, "job", june(28), None, 0)], "portal_pages": [page]}
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("tables", "topic", "checkpoint")
    ]
    time_args = ["--source-zone=Asia/Ho_Chi_Minh", f"--cursor-time={cursor_time}"]
    main(
        ["sync", f"--replay={write_dataset(tmp_path, tables)}", *path_args, *time_args]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    assert collect_tuples(warehouse.main.read(), "lastmodificationtime") == [
        (june(20),)
    ]
    assert collect_tuples(warehouse.cursors.read()) == [("job", cursor)]


def test_invalid_tables_path_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="promote: no table was created"):
        main(["promote", f"--tables={tmp_path}"])
