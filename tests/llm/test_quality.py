import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from rxmirror.llm.factorization import FactorizationMachine, TrainingConfig
from rxmirror.llm.quality import FeatureExtractor, QualityModel
from tests.helpers import collect_dicts, make_df, query, collect_tuples
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
FAST_TRAINING = TrainingConfig(steps=80)


def junk(seed):
    """Generate synthetic, deliberately low-quality text."""
    return " ".join(
        f"{word.upper()}!!" for word in generate_text(seed, 12).split() * 10
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs = make_numbered_documents(
        spark, [generate_text(n) if n % 2 else junk(n) for n in range(120)]
    )
    return docs, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(120)])


@pytest.fixture(scope="module")
def model(examples):
    return QualityModel.fit(
        *examples, FeatureExtractor(("n_chars", "lang")), FAST_TRAINING
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(0.3, rng.normal(0, 0.4, (5, 30)))
    rows = [
        (rng.choice(30, size, replace=False), rng.random(size)) for size in (1, 2, 9)
    ]
    for (features, values), actual in zip(rows, fm.probabilities(rows), strict=True):
        terms = (fm.parameters[:, features] * values).T
        logit = (
            0.3
            + terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
        assert actual == pytest.approx(1 / (1 + math.exp(-logit)))


def test_feature_interactions_learn_xor():
    rows = [
        (np.array([a, 2 + b]), np.ones(2, np.float32)) for a in (0, 1) for b in (0, 1)
    ] * 25
    labels = np.array([0, 1, 1, 0] * 25)
    fm = FactorizationMachine.fit(rows, labels, np.full(4, 0.1))
    assert fm.probabilities(rows[:4]) == pytest.approx([0, 1, 1, 0], abs=0.05)


def test_metadata_features_separate_identical_texts(spark):
    docs = documents(
        spark, [(n, generate_text(n // 2), ("spam", "news")[n % 2]) for n in range(400)]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(400)])
    model = QualityModel.fit(docs, labels_df, FeatureExtractor(("source",)))
    unseen_docs = documents(
        spark, [(0, generate_text(999), "spam"), (1, generate_text(999), "news")]
    )
    (_, spam_score), (_, news_score) = collect_tuples(
        model.score(unseen_docs), "doc_id", "score"
    )
    assert spam_score < 0.35 and news_score > 0.65


def test_scores_edge_case_rows_without_truncation(spark, model):
    rows = edge_case_rows(generate_text(4, 500) + " " + junk(5) * 2000)
    scored_rows = collect_dicts(
        model.score(with_conflicting_columns(documents(spark, rows)))
    )
    scores = [row["score"] for row in scored_rows]
    assert [row["doc_id"] for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2] > 0.7 and scores[4] < 0.3
    assert scores[5] == scores[6]
    assert collect_dicts(model.score(documents(spark, []))) == []


def test_quality_filter_preserves_input_columns(spark, model):
    docs = with_conflicting_columns(
        make_numbered_documents(spark, [generate_text(500), junk(501)])
    )
    assert collect_dicts(model.keep_good(docs, 0.5)) == collect_dicts(docs)[:1]


def test_save_and_load_preserves_scores(spark, model, examples, tmp_path):
    model.save(spark, str(tmp_path), "model")
    loaded_model = QualityModel.load(spark, str(tmp_path), "model")
    assert collect_dicts(loaded_model.score(examples[0])) == collect_dicts(
        model.score(examples[0])
    )


def test_training_sample_is_capped_and_skips_invalid_labels(
    spark, examples, monkeypatch
):
    docs, labels_df = examples
    sample_sizes = []
    monkeypatch.setattr(
        FactorizationMachine, "fit", lambda rows, *_: sample_sizes.append(len(rows))
    )
    QualityModel.fit(docs.union(docs), labels_df.union(labels_df), max_examples=25)
    dirty_labels = [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (999, 1), (4, 0)]
    QualityModel.fit(
        with_conflicting_columns(docs), make_df(spark, LABELS_SCHEMA, dirty_labels)
    )
    assert sample_sizes == [25, 1]


def test_empty_training_set_scores_all_documents_one_half(spark, examples):
    model = QualityModel.fit(examples[0], make_df(spark, LABELS_SCHEMA, []))
    assert set(collect_tuples(model.score(examples[0]), "score")) == {(0.5,)}
