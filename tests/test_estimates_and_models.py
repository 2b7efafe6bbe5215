"""Test approximate and ML plans against brute-force results, error bounds and simple baselines."""

import math
import random
import re
from collections import Counter
from datetime import timedelta
from itertools import combinations
from unittest import mock

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rxmirror.analytics import models
from rxmirror.analytics.anomalies import crawl_anomalies
from rxmirror.analytics.duplicates import (
    LshConfig,
    find_duplicate_groups,
    find_near_duplicate_pairs,
)
from rxmirror.analytics.sketches import distinct_keys, find_heavy_hitters
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators import similarity
from rxmirror.plans import audits, reports
from rxmirror.sources.dataset import Dataset
from rxmirror.sources.schemas import RUNS
from tests.helpers import (
    MAIN_SCHEMA,
    STAGING_SCHEMA,
    make_df,
    june,
    make_registration,
    staged,
    collect_tuples,
)
from tests.test_operators import reference_page_rank


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def staging(data):
    pdf = pd.read_parquet(data.path("drug_staging"), dtype_backend="numpy_nullable")
    return pdf.assign(day=pdf.staged_at.dt.date)


@pytest.fixture(scope="module")
def registry(data):
    pdf = pd.read_parquet(data.path("drug_registry")).set_index("sodangky")
    return pdf.assign(
        training=pdf.idthuoc.notna() & (pdf.idthuoc % 5 != 0),
        labelled=pdf.phanloaithuocenum.isin([1, 2, 3, 4]),
        withdrawn=pdf.thongtinrutsodangky.fillna("") != "",
    )


def test_distinct_key_estimates_are_within_five_percent(spark, data, staging):
    actual = collect_tuples(audits.approx_distinct_keys(spark, data.folder))
    assert [row[:2] for row in actual] == sorted(staging.day.value_counts().items())
    for day, _, daily_estimate, weekly_estimate in actual:
        week = staging[staging.day.between(day - timedelta(days=6), day)]
        assert daily_estimate == pytest.approx(
            week[week.day == day].sodangky.nunique(), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(
            week.sodangky.nunique(), rel=0.05, abs=2
        )


def test_distinct_keys_counts_empty_key_and_uses_seven_calendar_day_window(spark):
    arrivals = [("", 1), ("a", 7), ("a", 8), ("A", 8)]
    df = make_df(
        spark,
        STAGING_SCHEMA,
        [staged(0, key, staged_at=june(day)) for key, day in arrivals],
    )
    assert [row[1:] for row in collect_tuples(distinct_keys(df, DRUG_RECORD))] == [
        (1, 1, 1),
        (1, 1, 2),
        (2, 2, 2),
    ]


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data, staging):
    timestamped = staging.dropna(subset="lastmodificationtime")
    lag_seconds = (
        timestamped.staged_at - timestamped.lastmodificationtime
    ) // timedelta(seconds=1)
    lags_by_day = lag_seconds.groupby(timestamped.day)
    actual = collect_tuples(audits.approx_ingest_lag_quantiles(spark, data.folder))
    assert [row[:2] for row in actual] == sorted(lags_by_day.size().items())
    for day, count, *estimates in actual:
        sorted_lags = sorted(lags_by_day.get_group(day))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_lags[max(low - 1, 0) : high]


def test_all_heavy_hitters_are_found_with_counts_within_error_bound(
    spark, data, staging
):
    total = len(staging)
    columns = ["sodangky", "congtydangkyid", "congtysanxuatid"]
    exact = {
        (c, str(value)): n
        for c in columns
        for value, n in staging[c].value_counts().items()
    }
    actual = collect_tuples(audits.approx_hot_keys(spark, data.folder))
    assert {row[:2] for row in actual} >= {
        value for value, n in exact.items() if n >= 0.01 * total
    }
    for column, value, estimate, row_count in actual:
        assert exact[column, value] >= 0.005 * total
        assert (estimate, row_count) == (
            pytest.approx(exact[column, value], abs=0.0025 * total),
            total,
        )


def test_heavy_hitters_ignore_nulls_and_long_tail(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 2 = 0 THEN string(id) END AS value"
    )
    df = spark.range(0, 200_000, 1, 20).selectExpr(
        value_expr, "string(NULL) AS nothing"
    )
    [(column, hot_value, estimate, _)] = collect_tuples(
        find_heavy_hitters(df, ["value", "nothing"])
    )
    assert (column, hot_value, estimate) == ("value", "", pytest.approx(2000, abs=500))


def test_injected_anomalies_are_flagged_and_steady_growth_is_not(spark, either_scale):
    rng, start, runs = random.Random(0), june(1), []
    for run_id in range(30):
        start += timedelta(hours={12: 1, 20: 96}.get(run_id, rng.uniform(22, 26)))
        count = {5: 500, 6: None}.get(run_id, int(1000 * 1.02**run_id))
        seconds = {8: 900}.get(run_id, rng.uniform(50, 70))
        runs.append(
            (
                run_id,
                "daily",
                start,
                count and start + timedelta(seconds=seconds),
                count,
            )
        )
    runs += [(100 + n, "young", june(1 + n * n), june(20), 10**n) for n in range(4)]
    runs += [(200 + n, "retired", june(1 + n), june(1 + n, 1), 50) for n in range(8)]
    scored_df = crawl_anomalies(make_df(spark, RUNS, runs))
    assert scored_df.count() == len(runs)
    assert collect_tuples(scored_df.where("is_anomaly"), "run_id", "anomalies") == [
        (5, ["volume_drop"]),
        (8, ["too_slow"]),
        (12, ["started_early"]),
        (20, ["started_late"]),
        (207, ["then_stopped"]),
    ]


def test_dependence_rank_matches_reference_page_rank(spark, data, registry):
    pair_counts = (
        registry[["congtydangkyid", "congtysanxuatid"]].dropna().value_counts()
    )
    edges = [
        (source, target, n)
        for (source, target), n in pair_counts.items()
        if source != target
    ]
    ranks_df = reports.manufacturer_dependence_rank(spark, data.folder)
    scores = dict(collect_tuples(ranks_df, "company_id", "score"))
    assert scores == pytest.approx(reference_page_rank(edges, 20), rel=1e-9)
    registrants = dict(
        collect_tuples(ranks_df.where("registrants > 0"), "company_id", "registrants")
    )
    assert registrants == Counter(target for _, target, _ in edges)


def all_similar_pairs(df):
    def trigrams(text):
        text = re.sub("[ \t\r\n;]", "", (text or "").lower())
        return {text[start : start + 3] for start in range(len(text) - 2)}

    drugs = collect_tuples(df, "sodangky", "tenthuoc", "hoatchatchinh")
    trigram_sets = [
        (key, [trigrams(name), trigrams(ingredients)])
        for key, name, ingredients in drugs
    ]
    for (a, left), (b, right) in combinations(
        [row for row in trigram_sets if all(row[1])], 2
    ):
        jaccard_scores = [
            len(x & y) / len(x | y) for x, y in zip(left, right, strict=True)
        ]
        if min(jaccard_scores) >= 0.6:
            yield (a, b, *jaccard_scores)


@pytest.mark.parametrize(
    "banding", [LshConfig(), LshConfig(2, 1), LshConfig(4, 3)], ids=str
)
def test_near_duplicates_have_no_false_positives_and_high_recall(
    spark, data_root, banding
):
    data = Dataset(spark, str(data_root / "sf0.01"))
    expected = set(all_similar_pairs(data.registry()))
    actual = collect_tuples(find_near_duplicate_pairs(data.registry(), banding=banding))
    assert len(actual) == len(set(actual) & expected) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[2:] == (1, 1)} <= set(actual)


def test_duplicate_pairs_and_groups_handle_exact_matches_typos_and_short_strings(
    spark, monkeypatch, either_scale
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 3)
    # The drug names are synthetic.
    drugs = [("Velotrin Forte", "Alfa; Beta")] * 8 + [("VELOTRIN\tforte", "alfa beta")]
    drugs += [("Velotrin Fort", "Alfa; Beta")] * 4 + [("Velotrin Forte", "Gamma")]
    drugs += [
        ("aaaa", "😀😀😀"),
        ("aaaaa", "😀😀😀"),
        *[("ab", "Alfa"), ("Velotrin", None)] * 2,
    ]
    df = make_df(
        spark,
        MAIN_SCHEMA,
        [
            make_registration(f"{n:02}", tenthuoc=name, hoatchatchinh=ingredients)
            for n, (name, ingredients) in enumerate(drugs)
        ],
    )
    assert collect_tuples(find_near_duplicate_pairs(df)) == sorted(
        all_similar_pairs(df)
    )
    expected_groups = [(f"{n:02}", "00", 13) for n in range(13)] + [
        ("14", "14", 2),
        ("15", "14", 2),
    ]
    assert collect_tuples(find_duplicate_groups(df)) == expected_groups


def test_classifier_beats_majority_class_per_dosage_form_baseline(
    spark, data, registry
):
    predictions = (
        reports.predict_drug_class(spark, data.folder).toPandas().set_index("sodangky")
    )
    train_mask = registry.training & registry.labelled
    assert sorted(predictions.index) == sorted(registry.index[~train_mask])
    assert predictions.predicted_class.isin([1, 2, 3, 4]).all()

    holdout = registry[registry.labelled & ~registry.training]
    classes_by_form = registry[train_mask].groupby("dangbaoche").phanloaithuocenum
    majority_class = registry[train_mask].phanloaithuocenum.mode().min()
    baseline = holdout.dangbaoche.map(
        classes_by_form.agg(lambda c: c.mode().min())
    ).fillna(majority_class)
    accuracy = (
        predictions.predicted_class[holdout.index] == holdout.phanloaithuocenum
    ).mean()
    assert accuracy > max((baseline == holdout.phanloaithuocenum).mean(), 0.9)


def area_under_curve(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_withdrawal_risk_beats_dosage_form_baseline_and_is_calibrated(
    spark, data, registry
):
    predictions = (
        reports.predict_withdrawal_risk(spark, data.folder)
        .toPandas()
        .set_index("sodangky")
    )
    train = registry[registry.training]
    holdout = registry[~registry.training]
    assert predictions.withdrawn.sort_index().equals(holdout.withdrawn.sort_index())
    assert predictions.risk.between(0, 1).all()

    base_rate = train.withdrawn.mean()
    baseline = holdout.dangbaoche.map(
        train.groupby("dangbaoche").withdrawn.mean()
    ).fillna(base_rate)
    baseline_auc = area_under_curve(holdout.withdrawn, baseline)
    assert area_under_curve(predictions.withdrawn, predictions.risk) > baseline_auc
    assert predictions.risk.mean() == pytest.approx(base_rate, abs=0.01)


@pytest.mark.parametrize(
    ("predict", "label", "other_value", "result"),
    [
        (models.predict_classes, "phanloaithuocenum", 4, "predicted_class"),
        (models.predict_withdrawals, "thongtinrutsodangky", "letter.pdf", "risk"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, data_root, predict, label, other_value, result
):
    registry_df = Dataset(spark, str(data_root / "sf0.01")).registry()
    altered_label = when(models.in_training_set(), col(label)).otherwise(other_value)
    before, after = (
        dict(collect_tuples(predict(df), "sodangky", result))
        for df in (registry_df, registry_df.withColumn(label, altered_label))
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(
    "predict", [models.predict_classes, models.predict_withdrawals]
)
def test_models_respect_num_features_on_small_input(spark, predict):
    df = make_df(
        spark, MAIN_SCHEMA, [make_registration("K", idthuoc=1, phanloaithuocenum=1)]
    )
    with mock.patch.object(
        models, "HashingTF", wraps=models.HashingTF
    ) as mock_hashing_tf:
        predict(df)
        predict(df, num_features=64)
    feature_counts = [
        call.kwargs["numFeatures"] for call in mock_hashing_tf.call_args_list
    ]
    assert feature_counts == [models.DEFAULT_NUM_FEATURES, 64]


@pytest.mark.parametrize(("classes", "expected"), [([], 1), ([3], 3), ([2, 4], 4)])
def test_models_handle_few_labels(spark, classes, expected):
    train_rows = [
        make_registration(f"L{c}", idthuoc=1, phanloaithuocenum=c, dangbaoche=f"f{c}")
        for c in classes
    ]
    df = make_df(
        spark,
        MAIN_SCHEMA,
        [
            *train_rows,
            make_registration("blank"),
            make_registration("new", dangbaoche="f4"),
        ],
    )
    predicted = dict(
        collect_tuples(models.predict_classes(df), "sodangky", "predicted_class")
    )
    assert predicted["new"] == expected and predicted["blank"] in (classes or [1])
    assert collect_tuples(models.predict_withdrawals(df), "risk") == [(0.0,), (0.0,)]


def test_segments_have_lower_inertia_than_grouping_by_largest_share(
    spark, data, registry
):
    segments = reports.segment_manufacturers(spark, data.folder).toPandas()
    segments = segments.set_index("congtysanxuatid").sort_index()
    labelled = registry[registry.labelled]
    counts = pd.crosstab(labelled.congtysanxuatid, labelled.phanloaithuocenum)
    shares = segments.filter(like="share_")
    assert segments.registrations.to_dict() == counts.sum(axis=1).to_dict()
    assert shares.to_numpy() == pytest.approx(
        counts.div(counts.sum(axis=1), axis=0).to_numpy()
    )

    def compute_inertia(groups):
        return (
            ((shares - shares.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    assert set(segments.segment) == set(range(6))
    assert (segments.groupby(list(shares)).segment.nunique() == 1).all()
    assert compute_inertia(segments.segment) < compute_inertia(shares.idxmax(axis=1))
