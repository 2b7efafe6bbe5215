"""Long texts are processed in segments to reduce memory use without changing the results."""

import numpy as np
import pytest

from rxmirror.llm import fingerprints, words
from rxmirror.llm.quality import FeatureExtractor
from rxmirror.llm.simhash import simhash
from tests.llm.corpus import EDGE_CASE_TEXTS, measure_peak_memory, generate_text

STEPS = {
    "simhash": lambda data: simhash(data, 4),
    "quality": lambda data: FeatureExtractor().row(data, []),
    "chunks": fingerprints.ChunkingConfig().fingerprint,
}


@pytest.mark.parametrize("stretch_bytes", [1, 7, 100])
@pytest.mark.parametrize("step", STEPS)
def test_results_are_independent_of_segment_size(monkeypatch, step, stretch_bytes):
    texts = [
        (text or "").encode()
        for text in (*EDGE_CASE_TEXTS, "a b c ", "A b c d", generate_text(1, 400))
    ]
    expected = list(map(STEPS[step], texts))
    monkeypatch.setattr(words, "_STRETCH_BYTES", stretch_bytes)
    monkeypatch.setattr(fingerprints, "_BYTES_AT_ONCE", stretch_bytes)
    np.testing.assert_equal(list(map(STEPS[step], texts)), expected)


@pytest.mark.parametrize(
    ("step", "multiple"), [("simhash", 2), ("quality", 6), ("chunks", 4)]
)
def test_peak_memory_is_small_multiple_of_text_size(step, multiple):
    data = f"{generate_text(1, 30_000)}\n".encode() * 12
    assert measure_peak_memory(lambda: STEPS[step](data)) < multiple * len(data)
