import random

import pytest

from rxmirror.files import ConcurrentWriteError
from rxmirror.jobs.compact import compact
from rxmirror.jobs.promote import promote, promote_by_date
from rxmirror.jobs.summary import ManufacturerSummary
from rxmirror.jobs.warehouse import set_up
from tests.helpers import (
    MAIN_SCHEMA,
    STAGING_SCHEMA,
    crashing,
    make_df,
    june,
    make_registration,
    staged,
    collect_tuples,
)


def append_to_staging(warehouse, name, *rows):
    warehouse.staging.append(make_df(warehouse.spark, STAGING_SCHEMA, rows), name)


def names(warehouse):
    return dict(collect_tuples(warehouse.main.read(), "sodangky", "tenthuoc"))


@pytest.fixture
def loaded(spark, warehouse):
    existing_rows = [
        make_registration(key, june(10), tenthuoc="stored")
        for key in ("stale", "undated", "idle")
    ]
    warehouse.load(main=make_df(spark, MAIN_SCHEMA, existing_rows))
    append_to_staging(
        warehouse,
        "first",
        staged(1, "stale", june(5)),
        staged(2, "undated", None, tenthuoc="no date"),
        staged(3, "undated", june(10), tenthuoc="same date"),
        staged(4, "new", june(1), tenthuoc="earlier arrival"),
        staged(5, "new", june(1), tenthuoc="later arrival"),
    )
    return warehouse


EXPECTED_PROMOTED = {
    "stale": None,
    "undated": "no date",
    "new": "later arrival",
    "idle": "stored",
}


def test_promote_overwrites_existing_rows_regardless_of_version(loaded):
    promote(loaded)
    assert (names(loaded), loaded.staging.read().count()) == (EXPECTED_PROMOTED, 0)
    version = loaded.main.version()
    assert promote(loaded).main_version == version


def test_newer_only_skips_stale_updates(loaded):
    promote(loaded, newer_only=True)
    assert names(loaded) == EXPECTED_PROMOTED | {
        "stale": "stored",
        "undated": "same date",
    }


def test_failed_upsert_raises_without_data_loss(loaded):
    with crashing(loaded.main, "upsert"):
        promote(loaded)
    assert (loaded.main.read().count(), loaded.staging.read().count()) == (3, 5)


def test_restart_resumes_interrupted_promote_and_keeps_later_batches(loaded):
    with crashing(loaded.staging, "retire"):
        promote(loaded)
    append_to_staging(
        loaded, "second", staged(6, "idle", june(1), tenthuoc="meanwhile")
    )
    assert promote(loaded).resumed
    assert (names(loaded), collect_tuples(loaded.staging.read(), "arrival_id")) == (
        EXPECTED_PROMOTED,
        [(6,)],
    )
    assert not promote(loaded).resumed
    assert names(loaded) == EXPECTED_PROMOTED | {"idle": "meanwhile"}


def test_interrupted_promote_resumes_after_intervening_writes(spark, loaded):
    with crashing(loaded.staging, "retire"):
        promote(loaded)
    loaded.main.upsert(
        make_df(
            spark, MAIN_SCHEMA, [make_registration("new", june(9), tenthuoc="streamed")]
        )
    )
    loaded.main.replace(loaded.main.read())
    assert promote(loaded).resumed
    assert (names(loaded), loaded.staging.parts()) == (
        EXPECTED_PROMOTED | {"new": "streamed"},
        [],
    )


def test_conflicting_promote_fails_without_overwriting_concurrent_commit(
    loaded, monkeypatch
):
    original_upsert = loaded.main.upsert

    def upsert_after_concurrent_promote(*args, **kwargs):
        monkeypatch.undo()
        append_to_staging(
            loaded, "second", staged(6, "new", june(2), tenthuoc="overtaking")
        )
        promote(loaded)
        return original_upsert(*args, **kwargs)

    monkeypatch.setattr(loaded.main, "upsert", upsert_after_concurrent_promote)
    with pytest.raises(ConcurrentWriteError):
        promote(loaded)
    assert names(loaded) == EXPECTED_PROMOTED | {"new": "overtaking"}


def test_stale_compaction_does_not_restage_promoted_rows(loaded):
    parts = loaded.staging.parts()
    staging_df = loaded.staging.read()
    promote(loaded)
    with pytest.raises(ConcurrentWriteError):
        loaded.staging.retire(parts, replacement=staging_df)
    assert loaded.staging.parts() == []


def random_backlog():
    rng = random.Random(0)
    versions = [None, june(1), june(2), june(3)]
    return [
        [
            staged(
                n,
                rng.choice("abcdefgh"),
                rng.choice(versions),
                june(day),
                tenthuoc=rng.choice("xy"),
            )
            for n in range(12 * day, 12 * day + 12)
        ]
        for day in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    ("at_once", "newer_only"),
    [
        (promote_by_date, False),
        (lambda warehouse: promote(warehouse, newer_only=True), True),
    ],
    ids=["backfill", "newer_only"],
)
def test_single_merge_matches_daily_promotes(
    spark, warehouse, tmp_path, at_once, newer_only
):
    daily_warehouse = set_up(spark, f"{tmp_path}/daily")
    for day, rows in enumerate(random_backlog()):
        append_to_staging(warehouse, str(day), *rows)
        append_to_staging(daily_warehouse, str(day), *rows)
        promote(daily_warehouse, newer_only)
    at_once(warehouse)
    assert collect_tuples(warehouse.main.read("arrival_id")) == collect_tuples(
        daily_warehouse.main.read("arrival_id")
    )
    assert warehouse.staging.parts() == []


def test_compaction_preserves_duplicate_counts_and_promote_result(
    spark, warehouse, tmp_path
):
    baseline = set_up(spark, f"{tmp_path}/plain")
    for day, rows in enumerate(random_backlog()):
        append_to_staging(baseline, str(day), *rows)
        append_to_staging(warehouse, str(day), *rows)
        with crashing(warehouse.staging, "_write", after=True):
            compact(warehouse)
        compact(warehouse)
    copy_counts = [
        count for (count,) in collect_tuples(warehouse.staging.read("copies"), "copies")
    ]
    assert len(copy_counts) < sum(copy_counts) == baseline.staging.read().count()
    promote(baseline)
    promote(warehouse)
    assert collect_tuples(warehouse.main.read()) == collect_tuples(baseline.main.read())


def test_summary_update_is_idempotent_and_includes_missed_promotes(spark, warehouse):
    existing_rows = [
        make_registration("a", congtysanxuatid=1),
        make_registration("b", thongtinrutsodangky="x.pdf"),
    ]
    summary = ManufacturerSummary(
        warehouse.load(main=make_df(spark, MAIN_SCHEMA, existing_rows))
    )
    summary.rebuild()
    append_to_staging(
        warehouse, "moves", staged(1, "a", congtysanxuatid=2), staged(2, "c")
    )
    promotion = promote(warehouse)
    for _ in range(2):
        summary.apply(promotion)
        assert collect_tuples(summary.table.read()) == [
            (None, None, 2, 1),
            (2, None, 1, 0),
        ]

    append_to_staging(warehouse, "missed", staged(3, "d"))
    promote(warehouse)
    append_to_staging(warehouse, "seen", staged(4, "b"))
    summary.apply(promote(warehouse))
    assert collect_tuples(summary.table.read()) == [(None, None, 3, 0), (2, None, 1, 0)]
