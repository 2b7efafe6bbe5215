"""Tests for folder commits, tables, topics and scratch storage."""

import shutil
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import udf

from rxmirror import scratch
from rxmirror.files import ConcurrentWriteError, Folder, NumberedPaths
from rxmirror.jobs.warehouse import Warehouse, set_up
from rxmirror.layout import DRUG_RECORD
from rxmirror.session import overriding
from rxmirror.sources.tables import (
    BatchTable,
    KeyedTable,
    KeyRuleError,
    SchemaError,
    TableSpec,
)
from rxmirror.sources.topics import (
    MAX_KAFKA_PARTITIONS,
    KafkaTopic,
    from_kafka_records,
    build_headers,
    to_kafka_records,
    with_header_columns,
)
from tests.helpers import (
    MAIN_SCHEMA,
    deliver_messages,
    collect_dicts,
    make_df,
    message,
    make_registration,
    collect_tuples,
)

TABLE_SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, TABLE_SCHEMA, pairs)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable.ensure(
        spark, f"{tmp_path}/keyed", TableSpec.of(TABLE_SCHEMA, "key")
    )


@pytest.fixture
def batches(spark, tmp_path):
    return BatchTable.ensure(
        spark, f"{tmp_path}/batches", TableSpec.of(TABLE_SCHEMA, "key")
    )


def test_only_first_concurrent_commit_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), folder.commit("x", {"writer": "slow"}):
        assert folder.names("x") == []
        folder.commit_note("x", {"writer": "quick"})
    assert folder.child("x").note() == {"writer": "quick"}


def test_commit_conflict_after_existence_check_leaves_no_files(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))

    def exists_with_concurrent_commit(_):
        monkeypatch.undo()
        folder.commit_note("x", {"writer": "quick"})
        return False

    monkeypatch.setattr(Folder, "exists", exists_with_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        folder.commit_note("x", {"writer": "slow"})
    assert folder.child("x").names("") == ["_note.json"]
    assert folder.child("x").note() == {"writer": "quick"}


def test_setup_is_idempotent(spark, warehouse, tmp_path):
    warehouse.load(main=make_df(spark, MAIN_SCHEMA, [make_registration("K")]))
    files_before = sorted(tmp_path.rglob("*"))
    assert collect_tuples(
        set_up(spark, warehouse.location).main.read(), "sodangky"
    ) == [("K",)]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_setup_rejects_existing_tables_with_different_schema(spark, warehouse):
    with pytest.raises(SchemaError):
        set_up(spark, warehouse.location, DRUG_RECORD.only("sodangky"))


def test_reading_uninitialized_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).main.read()


@pytest.mark.parametrize(
    "columns", ["key string", "key string, value bigint", f"{TABLE_SCHEMA}, more int"]
)
def test_writes_reject_schema_mismatch(spark, keyed, batches, columns):
    with pytest.raises(SchemaError):
        keyed.insert(make_df(spark, columns, []))
    with pytest.raises(SchemaError):
        batches.append(make_df(spark, columns, []), "x")


def test_keyed_table_rejects_null_and_duplicate_keys_without_committing(keyed, rows):
    keyed.insert(rows(("a", 1), ("A", 1), ("a ", 1), ("", 1)))
    rows_before = collect_tuples(keyed.read())
    invalid_writes = [
        (keyed.insert, rows(("a", 2))),
        (keyed.replace, rows((None, 2))),
        (keyed.upsert, rows((None, 2))),
        (keyed.upsert, rows(("b", 1), ("b", 2))),
    ]
    for write, invalid_df in invalid_writes:
        with pytest.raises(KeyRuleError):
            write(invalid_df)
    assert (keyed.version(), collect_tuples(keyed.read())) == (1, rows_before)


@pytest.fixture
def bucketed(keyed, rows, monkeypatch):
    """Return a keyed table with 400 rows in 16 buckets, and a dict of its contents."""
    monkeypatch.setattr(KeyedTable, "BUCKET_ROWS", 25)
    expected = {f"k{n}": n for n in range(400)}
    keyed.insert(rows(*expected.items()))
    assert len(keyed.buckets()) == 16
    return keyed, expected


def test_single_row_upsert_modifies_only_one_bucket(bucketed, rows):
    keyed, expected = bucketed
    initial_df = keyed.read()
    initial_rows = sorted(expected.items())
    rewrite_count = 0
    for n in range(40):
        buckets_before, update = keyed.buckets(), (
            f"k{n % 7 * 70}",
            None if n % 5 else -n,
        )
        keyed.upsert(rows(update))
        expected.update([update])
        [(old_bucket, new_bucket)] = [
            pair for pair in zip(buckets_before, keyed.buckets()) if pair[0] != pair[1]
        ]
        rewrite_count += old_bucket.base != new_bucket.base
    assert 0 < rewrite_count <= 20
    assert collect_tuples(keyed.read()) == sorted(expected.items())
    assert (
        collect_tuples(initial_df)
        == collect_tuples(keyed.read(version=1))
        == initial_rows
    )

    for path in keyed.obsolete_paths():
        shutil.rmtree(path)
    assert keyed.obsolete_paths() == []
    assert collect_tuples(keyed.read()) == sorted(expected.items())


def test_key_lookup_and_upsert_prune_unrelated_buckets(bucketed, rows):
    keyed, _ = bucketed
    update_df = rows(("k5", -1))
    scanned_buckets = {
        Path(file).parent.name for file in keyed.read_around(update_df).inputFiles()
    }
    assert len(scanned_buckets) == 1
    for bucket_dir in Path(keyed.folder.path).rglob("bucket_no=*"):
        if bucket_dir.name not in scanned_buckets:
            for file in bucket_dir.glob("*.parquet"):
                file.write_text("made unreadable for the test")
    for _ in range(4):
        keyed.upsert(update_df)
    assert ("k5", -1) in collect_tuples(keyed.read_around(update_df))


def test_bucket_count_grows_with_table_size(bucketed, rows, either_scale):
    keyed, expected = bucketed
    for key_range, expected_buckets in [(range(380, 420), 16), (range(390, 900), 38)]:
        updates = {f"k{n}": -n - expected_buckets for n in key_range}
        keyed.upsert(rows(*updates.items()))
        expected |= updates
        assert len(keyed.buckets()) == pytest.approx(expected_buckets, abs=1)
        assert collect_tuples(keyed.read()) == sorted(expected.items())


def test_upsert_evaluates_input_once(spark, keyed, rows):
    keyed.insert(rows(("a", 1)))
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value, "int")
    version = keyed.upsert(
        rows(("a", 2), ("b", 3)).withColumn("value", counting_udf("value"))
    )
    assert (
        collect_tuples(keyed.read_written(version))
        == collect_tuples(keyed.read())
        == [("a", 2), ("b", 3)]
    )
    assert call_count.value == 2


def test_read_skips_listing_retired_stream_batches(batches, rows, monkeypatch):
    for batch_id in range(10_050):
        Path(batches.folder.path, NumberedPaths.member("stream-s", batch_id)).mkdir(
            parents=True
        )
    batches.retire(batches.parts())
    batches.append(rows(("a", 1)), NumberedPaths.member("s", 10_050))
    assert not batches.append(rows(("a", 1)), NumberedPaths.member("s", 7))

    listed_names, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_names.extend(list_names(*args)) or list_names(*args),
    )
    assert collect_tuples(batches.read()) == [("a", 1)]
    assert len(listed_names) < 100
    assert len(batches.note(NumberedPaths.member("retirements", 1))["retired"]) == 1


def test_batch_append_keeps_duplicate_rows_and_is_idempotent_by_name(batches, rows):
    with pytest.raises(KeyRuleError):
        batches.append(rows(("a", 1), (None, 1)), "first")
    with pytest.raises(ValueError, match="can't be named"):
        batches.append(rows(("a", 1)), "2025/06")
    assert batches.append(rows(("a", 1), ("a", 1)), "first")
    assert not batches.append(rows(("a", 1)), "first")
    assert collect_tuples(batches.read()) == [("a", 1), ("a", 1)]
    batches.retire(batches.parts())
    assert not batches.append(rows(("a", 1)), "first")
    assert collect_tuples(batches.read()) == []


def test_retire_keeps_later_batches_and_adds_replacement(batches, rows):
    batches.append(rows(("a", 1)), "first")
    parts = batches.parts()
    batches.append(rows(("b", 2)), "second")
    batches.retire(parts, replacement=rows(("c", 3)))
    batches.retire([])
    assert len(batches.obsolete_paths()) == 1
    for path in batches.obsolete_paths():
        shutil.rmtree(path)
    assert collect_tuples(batches.read()) == [("b", 2), ("c", 3)]


def test_folder_topic_assigns_increasing_message_ids(spark, topic):
    deliver_messages(topic, message(1 << 40, b"restored"))
    payloads_df = (
        spark.range(50).selectExpr("string(id) AS payload", "id").repartition(4)
    )
    topic.publish(payloads_df.where("id < 0"))
    topic.publish(payloads_df.orderBy("id").select("payload", build_headers("id")))
    actual = collect_tuples(
        with_header_columns(topic.read(), id="int"), "message_id", "id", "payload"
    )
    assert [row[1:] for row in actual] == [
        (None, b"restored"),
        *((n, b"%d" % n) for n in range(50)),
    ]
    with pytest.raises(ValueError, match="before the end"):
        deliver_messages(topic, message(5, b"too early"))


def test_messages_map_to_and_from_kafka_records(spark):
    messages_df = make_df(spark, "payload string, run_id bigint", [("ệ", 7)])
    records_df = to_kafka_records(
        messages_df.select("payload", build_headers("run_id"))
    )
    assert collect_dicts(records_df) == [
        {"value": "ệ".encode(), "headers": [{"key": "run_id", "value": b"7"}]}
    ]

    sent_at = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    consumed_df = records_df.selectExpr(
        "*", "3 AS partition", "10L AS offset", f"timestamp'{sent_at}' AS timestamp"
    )
    with overriding(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_tuples(from_kafka_records(consumed_df)) == [
            (
                10 * MAX_KAFKA_PARTITIONS + 3,
                sent_at.replace(tzinfo=None),
                "ệ".encode(),
                [("run_id", "7")],
            )
        ]


def test_kafka_subscribe_sets_servers_topic_and_starting_offsets(spark):
    mock_spark = mock.Mock()
    mock_spark.sparkContext.defaultParallelism = 4
    KafkaTopic(mock_spark, "a:1", "drugs", {"maxOffsetsPerTrigger": "9"}).subscribe(
        "latest", True
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    options = mock_spark.readStream.format().options.call_args.kwargs
    option_names = [
        "kafka.bootstrap.servers",
        "subscribe",
        "startingOffsets",
        "maxOffsetsPerTrigger",
    ]
    assert [options[name] for name in option_names] == ["a:1", "drugs", "latest", "9"]


def test_scratch_output_is_written_to_configured_folder(spark, rows):
    [path, *_] = scratch.written(rows(("a", 1))).rows.inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)
