import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rxmirror.llm import anchors
from rxmirror.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.helpers import collect_dicts, make_df, query, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[n : n + 4] for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def pairs_within_distance(fingerprints, distance):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "One",
        "a b c",
        "a b c d",
        "A b c d e",
        "x " * 99 + generate_text(1, 50),
    ],
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash((text or "").encode(), 4) == to_signed_int64(reference_simhash(text))


def test_anchor_offsets_give_one_nearest_anchor_and_cover_hamming_radius():
    assert [len(masks) for masks in anchors.compute_anchor_offsets(1)] == [1] * 32
    masks = [mask for masks in anchors.compute_anchor_offsets(3) for mask in masks]
    assert len(set(masks)) == 1 + 31 + 465 + 4495


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_hamming_edges_give_same_components_as_brute_force(
    spark, either_scale, distance
):
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1, 2**63, 2**63 + 2**31}
    for _ in range(500):
        base, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.randint(1, distance + 2)
        )
        fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    # Add enough fingerprints with the same lower 32 bits to span several blocks.
    fingerprints |= {12345 + (rng.getrandbits(25) << 35) for _ in range(700)}
    fingerprints = {to_signed_int64(value): value for value in fingerprints}
    df = make_df(spark, "fingerprint long", [(value,) for value in fingerprints])
    edges = collect_tuples(anchors.find_hamming_edges(df, distance))
    expected = reference_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )
    assert reference_components(fingerprints, edges) == expected


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    df = spark.range(2048).selectExpr("id << 40 AS fingerprint")
    edges = collect_tuples(anchors.find_hamming_edges(df, 4))
    assert set(
        reference_components([n << 40 for n in range(2048)], edges).values()
    ) == {0}
    assert len(edges) < 20 * 2048


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, either_scale):
    long_text = generate_text(4, 70_000)
    rows = edge_case_rows(long_text) + [
        (20, long_text + " end"),
        (21, long_text.upper()),
        (22, generate_text(1)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    fingerprints = {
        row_index: reference_simhash(text) for row_index, (_, text) in enumerate(rows)
    }
    components = reference_components(
        fingerprints, pairs_within_distance(fingerprints, 4)
    )
    group_ids = {
        component: min(
            rows[n][0]
            for n in components
            if components[n] == component and rows[n][0] is not None
        )
        for component in components.values()
    }
    expected = [
        (rows[n][0], to_signed_int64(fingerprints[n]), group_ids[components[n]])
        for n in fingerprints
    ]
    assert (20, -1) in [(doc_id, group_id) for doc_id, _, group_id in expected]
    assert Counter(collect_tuples(find_near_duplicate_groups(docs))) == Counter(
        expected
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_tuples(deduped_df, "doc_id")] == sorted(
        group_ids.values()
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_dicts(find_near_duplicate_groups(documents(spark, []))) == []
