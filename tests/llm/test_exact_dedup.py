import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import sha2, unhex

from rxmirror.llm import exact_dedup, sieve
from rxmirror.llm.cuckoo import CuckooFilter
from rxmirror.llm.exact_dedup import DedupIndex, drop_exact_duplicates
from tests.helpers import collect_dicts, make_df, query, collect_tuples
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    edge_case_rows,
    generate_text,
    count_shuffles,
    with_conflicting_columns,
)

GROUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def make_digests(values):
    return [hashlib.sha256(str(value).encode()).digest() for value in values]


def expected_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    ranked_ids = (
        sorted(ids, key=lambda n: (n is not None, n))[::-1] for ids in groups.values()
    )
    return Counter(
        (n, ids[0], len(ids), rank == 0)
        for ids in ranked_ids
        for rank, n in enumerate(ids)
    )


def filters(index):
    return [CuckooFilter(tags) for (tags,) in collect_tuples(index.filters, "tags")]


def test_cuckoo_filter_supports_lookup_and_deletion():
    retained = make_digests(range(5000))
    deleted = make_digests(range(-5000, 0))
    absent = range(10**4, 10**5)
    cuckoo_filter = CuckooFilter.of(retained + deleted)
    for digest in deleted:
        cuckoo_filter.remove(digest)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert all(digest in cuckoo_filter for digest in retained)
    assert (
        sum(digest in cuckoo_filter for digest in deleted + make_digests(absent)) < 20
    )
    with pytest.raises(KeyError):
        CuckooFilter.of(()).remove(retained[0])


def test_cuckoo_filter_overflows_only_near_capacity():
    cuckoo_filter = CuckooFilter.of((), room_for=3000)
    num_inserted = next(
        n
        for n, digest in enumerate(make_digests(range(9000)))
        if not cuckoo_filter.add(digest)
    )
    assert 0.9 * cuckoo_filter.capacity < num_inserted <= cuckoo_filter.capacity


def test_deduplicates_edge_case_rows_by_full_text(spark, either_scale):
    long_text = generate_text(4, 100_000)
    rows = edge_case_rows(long_text) + [
        (20, long_text),
        (21, long_text + "."),
        (22, generate_text(1)),
        (23, generate_text(1).upper()),
    ]
    rows += [(None, "twice"), (None, "twice"), *((200 + n, "hot") for n in range(300))]
    docs = with_conflicting_columns(documents(spark, rows))
    assert Counter(
        collect_tuples(DedupIndex.of(docs).groups(), *GROUP_COLUMNS)
    ) == expected_groups(rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = (
        doc_id for doc_id, _, _, is_kept in expected_groups(rows).elements() if is_kept
    )
    assert Counter(
        doc_id for (doc_id,) in collect_tuples(deduped_df, "doc_id")
    ) == Counter(expected_ids)


def test_saturated_prefilter_keeps_distinct_texts_and_shuffles_text_once(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(sieve, "SLOTS", 1)
    deduped_df = drop_exact_duplicates(
        documents(spark, [(1, "a"), (2, "a"), (2, "a"), (None, "b")])
    )
    assert count_shuffles(deduped_df, "text") == 1
    assert collect_tuples(deduped_df, "text", "doc_id") == [("a", 2), ("b", None)]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: unhex(sha2(text[0:1], 256))
    )
    rows = list(enumerate(["ab", "ac", "ab", "ad", "b"]))
    index = DedupIndex.of(documents(spark, rows))
    assert Counter(collect_tuples(index.groups(), *GROUP_COLUMNS)) == expected_groups(
        rows
    )
    assert collect_tuples(index.find(make_numbered_documents(spark, ["ac", "az"]))) == [
        (0, 1)
    ]


def test_only_hits_are_compared_by_content(spark):
    index = DedupIndex.of(
        make_numbered_documents(spark, [*map(str, range(500)), "7", "8"])
    )
    assert collect_tuples(index.verified_hits(), "key.doc_id") == [
        (7,),
        (8,),
        (500,),
        (501,),
    ]


def test_index_supports_save_load_insert_and_delete(spark, tmp_path):
    initial_rows = [(0, "a"), (1, "b"), (2, "b")]
    new_rows = [(3, "a"), *((n, f"t{n}") for n in range(4, 400))]
    initial_index = DedupIndex.of(documents(spark, initial_rows), shards=1)
    initial_index.save(str(tmp_path), "monday")
    after_insert = DedupIndex.load(spark, str(tmp_path), "monday").insert(
        documents(spark, new_rows)
    )
    assert (
        filters(initial_index)[0].capacity < 16
        and filters(after_insert)[0].capacity == 512
    )

    deleted_ids = {1, 2, 3, 399}
    after_delete = after_insert.delete(
        make_df(spark, "doc_id long", [(n,) for n in (*deleted_ids, 999)])
    )
    remaining_rows = [
        row for row in initial_rows + new_rows if row[0] not in deleted_ids
    ]
    assert Counter(
        collect_tuples(after_delete.groups(), *GROUP_COLUMNS)
    ) == expected_groups(remaining_rows)
    assert [digest in filters(after_delete)[0] for digest in make_digests("ab")] == [
        True,
        False,
    ]
    lookup_df = make_numbered_documents(spark, ["a", "b", "t5", "new"])
    assert collect_tuples(after_insert.find(lookup_df)) == [(0, 3), (1, 2), (2, 5)]
    assert collect_tuples(after_delete.find(lookup_df)) == [(0, 0), (2, 5)]


def test_insert_fetches_all_stored_keys_only_for_overflowing_shards(spark, monkeypatch):
    content_df = exact_dedup._build_content_rows(
        make_numbered_documents(spark, map(str, range(1400)))
    )
    sharded_rows = collect_tuples(
        content_df.select(exact_dedup._shard_id(2), "key.doc_id", "text")
    )
    small_shard, large_shard = (
        [row[1:] for row in sharded_rows if row[0] == shard] for shard in range(2)
    )
    initial_rows = small_shard[:140] + large_shard[:140]
    new_rows = (
        small_shard[140:150]
        + large_shard[140:]
        + [(-1, small_shard[0][1]), (-2, large_shard[0][1])]
    )
    index = DedupIndex.of(documents(spark, initial_rows), shards=2)
    original_run_shards = exact_dedup._run_shards
    fetched_counts = []

    def run_shards_spy(step, shards, tables, stored_df, requests_df):
        fetched_counts.append(stored_df.count())
        return original_run_shards(step, shards, tables, stored_df, requests_df)

    monkeypatch.setattr(exact_dedup, "_run_shards", run_shards_spy)
    after_insert = index.insert(documents(spark, new_rows))
    assert fetched_counts == [2, 140]
    assert sorted(
        cuckoo_filter.capacity for cuckoo_filter in filters(after_insert)
    ) == [256, 1024]
    assert Counter(
        collect_tuples(after_insert.groups(), *GROUP_COLUMNS)
    ) == expected_groups(initial_rows + new_rows)


def test_empty_input_returns_no_groups(spark):
    assert collect_dicts(DedupIndex.of(documents(spark, [])).groups()) == []
