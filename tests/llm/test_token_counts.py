import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rxmirror.llm import spelling
from rxmirror.llm.token_counts import UnigramCounter, count_tokens
from rxmirror.llm.vocabulary import PieceVocabulary
from tests.helpers import collect_dicts, query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    measure_peak_memory,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return UnigramCounter(vocabulary)


@pytest.fixture(scope="module")
def viterbi(vocabulary):
    """Return a reference token counter: full-text Viterbi without pre-tokenization or a trie."""
    scores = vocabulary.log_probabilities()
    unknown_score = min(scores.values()) - 10
    max_piece_length = max(map(len, scores))

    def count(text):
        text = f" {text}" if text else ""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            candidates = [
                (best[-1][0] + unknown_score, best[-1][1] + len(text[end - 1].encode()))
            ]
            for start in range(max(end - max_piece_length, 0), end):
                if text[start:end] in scores:
                    candidates.append(
                        (best[start][0] + scores[text[start:end]], best[start][1] + 1)
                    )
            best.append(max(candidates))
        return best[-1][1]

    return count


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("the ainor=.\né漢🙂\0", max_size=90) | st.text(max_size=20), max_size=6
    )
)
def test_trie_counts_match_viterbi_reference(counter, viterbi, texts):
    assert counter.count(texts).tolist() == [viterbi(text) for text in texts]


@pytest.mark.parametrize("at_once", [1, 7, 500])
def test_counts_are_independent_of_segment_size(counter, viterbi, monkeypatch, at_once):
    texts = [generate_text(seed, 40) for seed in range(3)] + EDGE_CASE_TEXTS[1:]
    monkeypatch.setattr(spelling, "_CHARACTERS_AT_ONCE", at_once)
    assert counter.count(texts).tolist() == [viterbi(text) for text in texts]


def test_peak_memory_is_small_multiple_of_text_size(counter, monkeypatch):
    text = generate_text(1, 1000) * 150
    monkeypatch.setattr(spelling, "_CHARACTERS_AT_ONCE", 30_000)
    counter.count(["builds the hash tables"])
    assert measure_peak_memory(lambda: counter.count([text])) < 5 * len(text)


def test_shared_prefix_is_scored_once(counter, monkeypatch):
    scored_counts = []
    original_children = counter._children
    monkeypatch.setattr(
        counter,
        "_children",
        lambda *args: scored_counts.append(len(args[1])) or original_children(*args),
    )
    counter.count(["inter intern internet inter", "intern"])
    assert sum(scored_counts) == len(" internet") + 1


def test_counts_match_sentencepiece_for_unigram_model(processor, vocabulary, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(processor.serialized_model_proto())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in vocabulary.log_probabilities().items():
        model.pieces[vocabulary.ids[piece]].score = score
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = [generate_text(seed) for seed in range(40)] + EDGE_CASE_TEXTS[1:]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    counts = UnigramCounter(PieceVocabulary.read(str(path))).count(texts)
    assert counts.tolist() == [len(ids) for ids in expected]


def test_counts_tokens_in_edge_case_rows_without_truncation(spark, viterbi):
    rows = edge_case_rows(generate_text(4, 20_000) + "a" * 20_000)
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)))
    actual = [
        (row["doc_id"], row["n_tokens"], row["key"]) for row in collect_dicts(counts_df)
    ]
    assert actual == [(doc_id, viterbi(text), "mine") for doc_id, text in rows]


def test_empty_input_returns_no_counts(spark):
    assert collect_dicts(count_tokens(documents(spark, []))) == []
