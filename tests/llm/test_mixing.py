import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col
from rxmirror.llm.mixing import Mix, assign_cyclic_weights
from tests.helpers import collect_dicts, make_df, collect_tuples
from tests.llm.corpus import documents, generate_text

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, **counts):
    rng = random.Random(1)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(n, "w " * rng.randint(1, 9), s) for n, s in enumerate(sources)]
    )


def group_by_source(allocation_df):
    rows_by_source = defaultdict(list)
    for row in collect_dicts(allocation_df):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def reference_allocation(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source
            for source in sizes
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], budget_per_weight * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, either_scale):
    sorted_sources = ["", "B", "a", "a10", "a2", "é", "ｚ", "🙂", None]
    docs = documents(spark, [(0, "x", source) for source in sorted_sources[::-1] * 2])
    assert dict(collect_tuples(assign_cyclic_weights(docs, (1, 2, 3)))) == dict(
        zip(sorted_sources, [1, 2, 3] * 3)
    )


def test_samples_are_ordered_by_virtual_finish_time(spark, either_scale):
    docs = make_corpus(spark, a=300, b=200, c=100, d=50)
    weights = {"a": 1, "b": 3, "c": 2, "d": 0}
    mix = Mix.plan(
        docs, make_df(spark, WEIGHTS_SCHEMA, list(weights.items())), budget_share=1.2
    )
    word_counts, finish_times = Counter(), []
    for row in collect_dicts(mix.documents()):
        word_counts[row["source"]] += len(row["text"].split())
        finish_times.append(
            round(word_counts[row["source"]] / weights[row["source"]], 6)
        )
    assert finish_times == sorted(finish_times)
    budget = 1.2 * sum(len(text.split()) for (text,) in collect_tuples(docs, "text"))
    assert abs(word_counts.total() - budget) <= 4.5


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, a=50, b=50)
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 1), ("b", 2)])

    def get_doc_order(df, seed):
        mix = Mix.plan(df, weights_df, size=col("n_chars"), seed=seed)
        return [row["doc_id"] for row in collect_dicts(mix.documents())]

    assert (
        get_doc_order(docs.repartition(5), 1)
        == get_doc_order(docs, 1)
        != get_doc_order(docs, 2)
    )


def test_oversized_budget_repeats_all_documents_for_max_epochs(spark):
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 1), ("b", 5)])
    mix = Mix.plan(
        make_corpus(spark, a=5, b=5), weights_df, budget_share=9, max_epochs=2
    )
    assert collect_tuples(mix.allocation(), "copies") == [(2,)] * 10
