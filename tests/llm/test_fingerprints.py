import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxmirror.llm.fingerprints import (
    GEAR,
    ChunkingConfig,
    add_fingerprint,
    fingerprint_to_hex,
    containment,
    weight,
)
from tests.helpers import collect_dicts, make_df
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_chunks(data, config):
    chunks = []
    start = 0
    rolling_hash = 0
    base_threshold = 2**32 // config.usual
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**32
        below_target = end - start < config.usual
        threshold = (
            base_threshold // config.normalisation
            if below_target
            else base_threshold * config.normalisation
        )
        is_boundary = end - start >= config.shortest and rolling_hash < threshold
        if is_boundary or end - start == config.longest or end == len(data):
            chunks.append(data[start:end])
            start = end
    return chunks


@settings(deadline=None)
@given(
    st.binary(max_size=600)
    | st.integers().map(lambda seed: generate_text(seed, 200).encode()),
    st.sampled_from(
        [ChunkingConfig(), ChunkingConfig(1, 4, 9, 4), ChunkingConfig(8, 8, 8)]
    ),
)
def test_chunks_match_rolling_hash_reference(data, config):
    assert list(config.chunks(data)) == reference_chunks(data, config)


def test_normalisation_reduces_chunk_size_variance():
    data = generate_text(1, 20_000).encode()
    baseline_stdev, normalised_stdev = (
        statistics.stdev(map(len, ChunkingConfig(normalisation=level).chunks(data)))
        for level in (1, 2)
    )
    assert normalised_stdev < 0.8 * baseline_stdev


def test_rejects_out_of_order_chunk_sizes():
    with pytest.raises(ValueError, match="chunk sizes"):
        ChunkingConfig(shortest=100)


def test_containment_measures_overlap_regardless_of_offset(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    cases = [
        (text, text, 1),
        (text, "shifted " + text, 1),
        (text, other_text[:5001] + text + other_text, 1),
        (text + other_text, text, 0.5),
        (text, text[len(text) // 4 :], 0.75),
        (text, other_text, 0),
        (text, None, 0),
        ("", text, 0),
        ("", None, 1),
        ("x", "x", 1),
    ]
    pairs_df = make_df(spark, "part string, whole string, expected double", cases)
    pairs_df = add_fingerprint(
        add_fingerprint(pairs_df, "part", "part"), "whole", "whole"
    )
    for row in collect_dicts(
        pairs_df.select("expected", containment("part", "whole").alias("found"))
    ):
        assert row["found"] == pytest.approx(row["expected"], abs=0.02)


def test_chunks_edge_case_rows_without_truncation(spark):
    rows = edge_case_rows(generate_text(4, 300_000))
    fingerprinted_df = add_fingerprint(with_conflicting_columns(documents(spark, rows)))
    derived_columns = {
        "weight": weight("fingerprint"),
        "digits": fingerprint_to_hex("fingerprint"),
    }
    actual = collect_dicts(fingerprinted_df.withColumns(derived_columns))
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        chunks = set(ChunkingConfig().chunks((text or "").encode()))
        assert (row["doc_id"], row["weight"]) == (doc_id, sum(map(len, chunks)))
        assert row["digits"] == "".join(f"{entry:016x}" for entry in row["fingerprint"])
    assert (
        actual[1]["fingerprint"] == actual[2]["fingerprint"] != actual[3]["fingerprint"]
    )
    assert collect_dicts(add_fingerprint(documents(spark, []))) == []
