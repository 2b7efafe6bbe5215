"""Check skew-resistant operators against pure-Python results on small- and large-input paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from rxmirror.operators import similarity
from rxmirror.operators.graphs import connected_components, find_roots, page_rank
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.quantiles import cumulative_histogram, median, percentile
from rxmirror.operators.ranking import (
    top_row_per_key,
    rank_by_version,
    top_k_with_total,
)
from rxmirror.operators.sequences import (
    Sequences,
    lead_value,
    max_before,
    lag_value,
    sum_before,
)
from rxmirror.session import overriding
from tests.helpers import make_df, physical_plan, collect_tuples


def make_skewed_rows(count):
    """Return (key, position, value) rows, about half of which share one hot key."""
    rng = random.Random(0)
    keys = ["hot"] * 40 + [f"k{n}" for n in range(40)]
    return [
        (rng.choice(keys), n, rng.choice([None, *range(n + 1)])) for n in range(count)
    ]


SKEWED_SCHEMA = "key string, position bigint, value bigint"


def test_sequence_window_functions_match_python_reference(spark, either_scale):
    rows = make_skewed_rows(600)
    value_col = col("value")
    sequences = (
        Sequences.of(make_df(spark, SKEWED_SCHEMA, rows), ["key"], ["position"])
        .measure(before=lag_value(value_col), highest=max_before(value_col))
        .where(~col("position").between(100, 400))
        .measure(after=lead_value(value_col), total=sum_before(value_col))
    )
    expected = []
    for key, position, value in rows:
        preceding = [(p, v) for k, p, v in rows[:position] if k == key]
        following = [
            v for k, p, v in rows[position + 1 :] if k == key and not 100 <= p <= 400
        ]
        prev_value = preceding[-1][1] if preceding else None
        running_max = max((v for _, v in preceding if v is not None), default=None)
        running_sum = sum(v or 0 for p, v in preceding if not 100 <= p <= 400)
        if not 100 <= position <= 400:
            expected.append(
                (
                    key,
                    position,
                    value,
                    prev_value,
                    running_max,
                    (following or [None])[0],
                    running_sum,
                )
            )
    assert collect_tuples(sequences.rows) == sorted(expected)


def test_hot_key_is_split_into_small_slices(spark, at_scale):
    sequences = Sequences.of(
        make_df(spark, SKEWED_SCHEMA, make_skewed_rows(4000)), ["key"], ["position"]
    )
    slice_sizes = collect_tuples(
        sequences.sliced.groupBy("key", "_slice").count(), "count"
    )
    assert max(slice_sizes)[0] < 4000 / 8


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_builtin_join(spark, either_scale, how):
    df = make_df(spark, SKEWED_SCHEMA, [*make_skewed_rows(300), (None, -1, 0)])
    lookup_df = make_df(
        spark, "key string, label string", [("hot", "a"), ("k1", None), (None, "b")]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "position", how)
    assert collect_tuples(joined_df) == collect_tuples(df.join(lookup_df, "key", how))


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    df = make_df(spark, SKEWED_SCHEMA, make_skewed_rows(2000))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, conf):
        small_join_df, large_join_df = (
            lookup_join(
                df,
                make_df(spark, "key string, label string", [("hot", "x" * n)]),
                ["key"],
                "position",
            )
            for n in (10, 2000)
        )
        assert "BroadcastHashJoin" in physical_plan(small_join_df)
        partition_counts = collect_tuples(
            large_join_df.groupBy(spark_partition_id()).agg(
                F.count("label").alias("n")
            ),
            "n",
        )
        assert max(partition_counts)[0] < 2000 / 6


def test_lookup_join_avoids_shuffle_when_few_keys_of_large_table_match(spark):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS answer")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = lookup_join(df, lookup_df, ["key"], spread_by="id")
        assert "hashpartitioning" not in physical_plan(joined_df)
        assert collect_tuples(joined_df) == sorted(
            (n % 2, n, -(n % 2)) for n in range(1000)
        )


@pytest.mark.parametrize(("undated_wins", "winner"), [(True, 2), (False, 4)])
def test_rank_by_version_respects_null_ordering_and_prefers_later_row_on_ties(
    spark, undated_wins, winner
):
    df = make_df(
        spark,
        SKEWED_SCHEMA,
        [("k", 1, None), ("k", 2, None), ("k", 3, 9), ("k", 4, 9), ("k", 5, 1)],
    )
    top_df = top_row_per_key(
        df, ["key"], rank_by_version("value", "position", undated_wins=undated_wins)
    )
    assert collect_tuples(top_df, "position") == [(winner,)]


def test_top_k_includes_group_total(spark):
    rows = make_skewed_rows(500)
    top_df = top_k_with_total(
        make_df(spark, SKEWED_SCHEMA, rows),
        ["key"],
        [desc("position")],
        3,
        lit(1),
        "position",
    )
    expected = [
        (key, rank, position, count)
        for key, count in Counter(row[0] for row in rows).items()
        for rank, position in enumerate(
            [p for k, p, _ in reversed(rows) if k == key][:3], 1
        )
    ]
    assert collect_tuples(top_df, "key", "place", "position", "total") == sorted(
        expected
    )


def test_quantiles_are_exact(spark):
    groups = {
        "even": [1, 1, 4, 9, None],
        "odd": [5, 2, 2],
        "none": [None],
        "twenty": range(20),
    }
    df = make_df(
        spark,
        SKEWED_SCHEMA,
        [(key, 0, v) for key, values in groups.items() for v in values],
    )
    grouped = cumulative_histogram(df, ["key"], "value").groupBy("key")
    assert collect_tuples(grouped.agg(median("value"), percentile("value", 95))) == [
        ("even", 2.5, 9),
        ("none", None, None),
        ("odd", 2.0, 5),
        ("twenty", 9.5, 18),
    ]


def test_find_roots_handles_chains_branches_and_cycles(spark, either_scale):
    chain = [(n, n - 1) for n in range(1, 34)]
    cycles = [(50, 50), (51, 52), (52, 53), (53, 51), (54, 51)]
    roots_df = find_roots(
        make_df(spark, "node int, parent int", [*chain, (40, 3), *cycles])
    )
    unresolved = [(node, None, None) for node, _ in cycles]
    assert collect_tuples(roots_df) == [
        *((n, 0, n) for n, _ in chain),
        (40, 0, 4),
        *unresolved,
    ]


def test_connected_components_on_path_and_star_graphs(spark, either_scale):
    path = random.Random(0).sample(range(20), 20)
    edges = [*zip(path, path[1:]), *((40, leaf) for leaf in range(30, 40)), (50, 50)]
    nodes_df = make_df(
        spark, "node int", [(n,) for n in [*range(20), *range(30, 41), 50, 51]]
    )
    assert collect_tuples(
        connected_components(nodes_df, make_df(spark, "a int, b int", edges))
    ) == [
        *((n, 0, 20) for n in range(20)),
        *((n, 30, 11) for n in range(30, 41)),
        (50, 50, 1),
        (51, 51, 1),
    ]


def reference_page_rank(edges, iterations):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = defaultdict(float)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            n: 0.15 / len(nodes) + 0.85 * (contributions[n] + dangling_share)
            for n in nodes
        }
    return scores


def test_page_rank_handles_weights_hubs_and_dangling_nodes(spark, either_scale):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 1, 1),
        (4, 3, 5),
        (5, 1, 1),
        (5, 2, 2),
        (5, 3, 1),
    ]
    ranks_df = page_rank(
        make_df(spark, "source int, target int, weight int", edges), 7, 0.85
    )
    assert dict(collect_tuples(ranks_df, "node", "score")) == pytest.approx(
        reference_page_rank(edges, 7), 1e-12
    )
    assert collect_tuples(ranks_df, "node", "sources") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 0),
        (5, 0),
    ]


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_finds_each_one_edit_pair_exactly_once(spark):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(1, 5))) for _ in range(300)}
    )
    pairs_df = similarity.find_one_edit_pairs(
        make_df(spark, "word string", [(w,) for w in words]), "word"
    )
    actual = collect_tuples(pairs_df.selectExpr("a.word AS a", "b.word AS b"))
    assert actual == [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize("tile_rows", [1000, 4])
def test_tiling_skewed_bucket_preserves_all_candidate_pairs(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(similarity, "TILE_ROWS", tile_rows)
    rows = [(n, [0 if n < 25 else n, 100 + n % 13]) for n in range(40)]
    pairs_df = similarity.find_candidate_pairs(
        make_df(spark, "id bigint, buckets array<bigint>", rows), lit(True)
    )
    assert collect_tuples(pairs_df) == [
        (a, b) for (a, x), (b, y) in combinations(rows, 2) if set(x) & set(y)
    ]


def test_bit_signature_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    pairs = []
    for overlap in range(1, 120):
        elements = rng.sample(
            range(10_000), overlap + rng.choice([0, overlap * 2 // 3, overlap * 3])
        )
        split = rng.randint(overlap, len(elements))
        pairs.append((elements[:split], elements[:overlap] + elements[split:]))
    is_candidate = similarity.may_reach_threshold(
        similarity.bit_signature("x"), similarity.bit_signature("y"), 0.6
    )
    result_df = make_df(spark, "x array<int>, y array<int>", pairs).select(
        (similarity.jaccard("x", "y") >= 0.6).alias("alike"), is_candidate.alias("may")
    )
    assert collect_tuples(result_df.where("alike OR NOT may").distinct()) == [
        (False, False),
        (True, True),
    ]
