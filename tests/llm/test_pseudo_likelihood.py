"""Tests that the masked language model is normalized, uses bidirectional context, and generalizes to held-out text."""

import random
from collections import Counter
from statistics import median

import numpy as np
import pytest

from ferrywatch.llm.pseudo_likelihood import (
    Vocabulary,
    fit_masked_model,
    score_pseudo_likelihood,
)
from ferrywatch.llm.queries import masked_likelihoods
from ferrywatch.llm.window_network import NUM_OUTPUT_CLASSES, WindowNetwork
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents_df,
    read_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir, collect_sorted_values


def generate_word_triples(rng: random.Random, count: int) -> str:
    """Generate word triples whose middle word is jointly determined by its left and right neighbours."""
    pairs = [(rng.randrange(6), rng.randrange(6)) for _ in range(count)]
    return " ".join(
        f"left{left} middle{left}{right} right{right}" for left, right in pairs
    )


@pytest.fixture
def network() -> WindowNetwork:
    initial_params = WindowNetwork.untrained(np.ones(NUM_OUTPUT_CLASSES), seed=0).flat
    return WindowNetwork(
        initial_params + np.random.default_rng(1).normal(0, 0.2, len(initial_params))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        *((doc_id, generate_word_triples(rng, 250)) for doc_id in range(600)),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    return fit_masked_model(make_documents_df(spark, rows), epochs=2)


def test_word_probabilities_sum_to_one(network):
    words = make_text_batch([f"w{i}" for i in range(5_001)]).bare_words()
    counts = 100_000 // np.arange(1, 4_001)
    tail_counts = np.tile([1, 2, 3, 4, 5], 200)
    vocabulary = Vocabulary(words.hashes[:4_000], counts, counts.sum() + 3_000)

    contexts, class_ids, in_class_log_probs = vocabulary.examples(words)
    in_class_log_probs[4_000:5_000] += np.log(tail_counts)

    assert np.bincount(class_ids, np.exp(in_class_log_probs))[
        np.unique(class_ids)
    ] == pytest.approx(1)
    assert np.exp(
        network.log_probabilities(
            contexts[:NUM_OUTPUT_CLASSES], np.arange(NUM_OUTPUT_CLASSES)
        )
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    examples = rng.integers(0, 9, (6, 4)), rng.integers(0, NUM_OUTPUT_CLASSES, 6)

    gradient = network.gradient(*examples)

    for index in rng.choice(np.flatnonzero(gradient), 150):
        step = 1e-3 * (np.arange(len(gradient)) == index)
        log_prob_plus, log_prob_minus = (
            WindowNetwork(network.flat + delta).log_probabilities(*examples).sum()
            for delta in (step, -step)
        )
        assert (log_prob_plus - log_prob_minus) / 2e-3 == pytest.approx(
            gradient[index], abs=5e-3
        )


def test_predicts_word_from_left_and_right_context(model):
    contexts, class_ids, in_class_log_probs = model.vocabulary.examples(
        make_text_batch([generate_word_triples(random.Random(1), 100)]).bare_words()
    )

    probabilities = np.exp(
        WindowNetwork(model.parameters).log_probabilities(contexts, class_ids)
        + in_class_log_probs
    )

    assert probabilities[1::3].mean() > 0.8


def test_held_out_text_has_lower_perplexity_than_shuffled_or_junk_text(spark, model):
    rng = random.Random(2)
    text = generate_word_triples(rng, 100)
    docs_df = make_documents_df(
        spark,
        {1: text, 2: " ".join(rng.sample(text.split(), 300)), 3: "qq zz xx " * 50},
    )

    fluent, shuffled, junk = (
        value
        for _, value in collect_sorted_rows(
            score_pseudo_likelihood(docs_df, model), "doc_id", "perplexity"
        )
    )

    assert fluent < 2 and min(shuffled, junk) > 1_000


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    text = generate_word_triples(random.Random(3), 5)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, generate_word_triples(random.Random(4), 100_000)),
        (None, text),
    ]

    scored = collect_sorted_rows(
        score_pseudo_likelihood(make_documents_df(spark, rows), model)
    )

    assert scored[:4] == [(doc_id, 0, 0.0, None) for doc_id in range(4)]
    assert [row[2] for row in scored if row[0] in (20, None)] == pytest.approx(
        [scored[-1][2]] * 3, abs=1e-4
    )
    assert scored[-2][1] == 300_000 and scored[-2][3] < 2


def test_words_outside_broadcast_vocabulary_are_scored_by_frequency(spark):
    texts = ["a b " * 50, "rare " * 9 + "twice twice once"]
    small_vocab_model = fit_masked_model(
        make_documents_df(spark, enumerate(texts)), vocabulary_size=2
    )
    docs_df = make_documents_df(spark, enumerate(["rare", "twice", "once", "unseen"]))

    scores = np.array(
        [
            value
            for _, value in collect_sorted_rows(
                score_pseudo_likelihood(docs_df, small_vocab_model),
                "doc_id",
                "log_likelihood",
            )
        ]
    )

    assert np.exp(scores - scores[2]) == pytest.approx([9, 2, 1, 1], rel=1e-4)


def test_rare_word_probabilities_are_exact_per_row(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, generate_word_triples(rng, size))
        for size, doc_id in enumerate([1, 1, 2, None, None], start=20)
    ]
    rows += [rows[0], (3, None)]
    small_vocab_model = fit_masked_model(
        make_documents_df(spark, rows), vocabulary_size=10
    )

    scored = collect_sorted_rows(
        score_pseudo_likelihood(make_documents_df(spark, rows), small_vocab_model),
        "n_tokens",
        "log_likelihood",
    )

    words = make_text_batch(text for _, text in rows).bare_words()
    contexts, class_ids, _ = small_vocab_model.vocabulary.examples(words)
    word_counts = Counter(words.hashes)
    class_counts = Counter([*class_ids, NUM_OUTPUT_CLASSES - 1])
    in_class_probs = [
        word_counts[word] / class_counts[class_id]
        for word, class_id in zip(words.hashes, class_ids)
    ]
    log_probs = WindowNetwork(small_vocab_model.parameters).log_probabilities(
        contexts, class_ids
    ) + np.log(in_class_probs)
    expected = sorted(
        zip(words.counts, np.bincount(words.text_of, log_probs, len(rows)))
    )
    assert np.array(sorted(scored)) == pytest.approx(np.array(expected), abs=1e-3)


def test_query_counts_every_word_and_beats_uniform_baseline(spark):
    words = make_text_batch(read_sample_texts().values()).bare_words()

    scored = masked_likelihoods(spark, sample_dir("sf0.01")).toArrow()

    assert collect_sorted_values(scored, "n_tokens") == sorted(words.counts)
    assert (
        median(filter(None, collect_sorted_values(scored, "perplexity")))
        < len(set(words.hashes)) / 10
    )


def test_model_fitted_on_empty_input_can_score(spark):
    empty_model = fit_masked_model(make_documents_df(spark, []))

    assert (
        collect_sorted_rows(
            score_pseudo_likelihood(make_documents_df(spark, []), empty_model)
        )
        == []
    )
    assert collect_sorted_rows(
        score_pseudo_likelihood(
            make_documents_df(spark, {1: "a b", 2: None}), empty_model
        ),
        "n_tokens",
    ) == [(0,), (2,)]
