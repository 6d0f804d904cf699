"""Tests that CRF inference is exact and the toxicity model generalizes to held-out documents."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from ferrywatch.llm import crf
from ferrywatch.llm.crf import ChainCrf
from ferrywatch.llm.queries import toxicity_scores
from ferrywatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir, collect_sorted_values

# Insults made up for the test.
INSULTS = ["grubwix", "zorpface", "quaffhog", "jïvvel"]


def make_labels_df(spark, rows, schema="doc_id long, toxic int"):
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(1))


def enumerate_path_probabilities(
    model: ChainCrf, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all label paths for one sequence and their probabilities."""
    paths = np.array(list(product([0, 1], repeat=feature_indices.shape[1])))
    scores = paths @ (model.weights[feature_indices].sum(axis=0) + model.bias)
    scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
    return paths, np.exp(scores) / np.exp(scores).sum()


@pytest.fixture
def random_chain() -> tuple[ChainCrf, np.ndarray]:
    rng = np.random.default_rng(0)
    return ChainCrf(
        rng.normal(size=9), rng.normal(size=1), rng.normal(size=(2, 2))
    ), rng.integers(0, 9, (3, 19))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [rng.choice(INSULTS) if doc_id % 5 == 0 else "" for doc_id in range(400)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {insult} {generate_text(rng, 20)}"
        for insult in insults
    ]
    labels = [
        *((doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, [*enumerate(texts), (2, None), (None, "")]),
        make_labels_df(spark, labels),
    )


def test_marginals_match_sum_over_all_label_paths(random_chain, monkeypatch):
    crf_model, feature_indices = random_chain
    monkeypatch.setattr(crf, "_STRETCH_WORDS", 7)
    path_distributions = [
        enumerate_path_probabilities(crf_model, sequence)
        for sequence in np.split(feature_indices, [1, 12], axis=1)
    ]

    marginals = crf_model.marginals(feature_indices, np.isin(np.arange(19), [0, 1, 12]))

    assert marginals == pytest.approx(
        np.concatenate(
            [probabilities @ paths for paths, probabilities in path_distributions]
        )
    )


def test_gradients_match_finite_differences(random_chain):
    crf_model = random_chain[0]
    feature_indices = random_chain[1][:, :6]
    paths, baseline_probs = enumerate_path_probabilities(crf_model, feature_indices)

    gradients = crf_model.gradients(feature_indices, np.arange(6) == 0, paths[27])

    for params, gradient in zip(
        [crf_model.weights, crf_model.bias, crf_model.transitions], gradients
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            _, perturbed_probs = enumerate_path_probabilities(
                crf_model, feature_indices
            )
            assert np.log(
                perturbed_probs[27] / baseline_probs[27]
            ) / 1e-6 == pytest.approx(gradient[index], abs=1e-4)
            params[index] -= 1e-6


def test_held_out_precision_and_recall_exceed_thresholds(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table("labels", "sf0.1")
    }

    scored = toxicity_scores(spark, sample_dir("sf0.1")).collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.88
        and true_positives / (true_positives + false_positives) > 0.95
    )


def test_span_offsets_locate_insults_in_edge_case_rows(spark, model):
    clean_text = generate_text(random.Random(1), 100_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, clean_text]),
        *[(20, "é 𝄞 you ZORPFACE!")] * 2,
        (None, "a jïvvel"),
        (21, f"{clean_text} grubwix"),
    ]

    scored = score_toxicity(make_documents_df(spark, rows), model).collect()

    span_texts = [
        dict(rows)[row.doc_id][span.start : span.end]
        for row in scored
        for span in row.spans
    ]
    assert sorted(span_texts) == ["ZORPFACE", "ZORPFACE", "grubwix", "jïvvel"]
    assert [row.score for row in scored if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    assert collect_sorted_rows(
        drop_toxic(make_documents_df(spark, rows), model)
    ) == collect_sorted_rows(make_documents_df(spark, rows[:-4]))


def test_learns_toxic_phrases_of_benign_words_from_span_annotations(spark):
    rng, rows, labels = random.Random(2), [], []
    for doc_id in range(300):
        prefix = generate_text(rng, 8)
        phrase = ["go boil socks", "go home", "boil water", "warm socks"][doc_id % 4]
        rows.append((doc_id, f"{prefix} {phrase} {generate_text(rng, 5)}"))
        labels.append(
            (
                doc_id,
                int(doc_id % 4 == 0),
                [(len(prefix) + 1, len(prefix) + 14)] if doc_id % 4 == 0 else None,
            )
        )
    labels_df = make_labels_df(
        spark,
        labels,
        "doc_id long, toxic int, marked array<struct<start: int, end: int>>",
    )

    fitted_model = fit_toxicity(
        make_documents_df(spark, rows), labels_df, spans="marked"
    )
    scored_df = score_toxicity(
        make_documents_df(
            spark, {1: "now go boil socks please", 2: "go home and boil water"}
        ),
        fitted_model,
    )

    assert collect_sorted_rows(
        scored_df.select("predicted", "spans.start", "spans.end")
    ) == [(0, [], []), (1, [4], [17])]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0)]], ids=["none", "only toxic", "only clean"]
)
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, labels):
    docs_df = make_documents_df(spark, {1: "some words"})

    assert collect_sorted_values(
        score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))),
        "predicted",
    ) == [0]


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
