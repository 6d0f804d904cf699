"""Tests that the Jaccard join yields the same components as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from ferrywatch.llm import exchange, jaccard_join
from ferrywatch.llm.components import connected_components
from ferrywatch.llm.jaccard_join import JoinSettings, jaccard_components, jaccard_links
from ferrywatch.llm.queries import near_duplicate_groups
from ferrywatch.llm.staging import keep
from tests.llm.brute_force import near_duplicate_components, shingle_set
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_texts,
    generate_words,
)
from tests.support import collect_sorted_rows, sample_dir


def collect_by_doc_id(df) -> dict[int, tuple]:
    return {
        doc_id: (size, component) for doc_id, size, component in collect_sorted_rows(df)
    }


def test_query_matches_brute_force(spark):
    assert collect_by_doc_id(
        near_duplicate_groups(spark, sample_dir("sf0.01"))
    ) == near_duplicate_components(read_sample_texts())


def test_handles_edge_cases_transitive_chains_and_threshold_boundary(spark):
    rng = random.Random(2)
    numbered_words = [f"w{n}" for n in range(104)]
    chain_words = generate_words(rng, 200)
    long_text = generate_text(rng, 60_000)
    texts = [
        *[
            " ".join(numbered_words[start:stop])
            for start, stop in [(0, 104), (0, 79), (26, 104)]
        ],
        *EDGE_CASE_TEXTS * 2,
        *[
            "Few\tWORDS only",
            "few words  only",
            "few words",
            "ÄB",
            "äb",
            "a a a a a a a a",
            "a a a a a",
        ],
        *[
            " ".join(chain_words[start : start + 80])
            for start in rng.sample(range(0, 120, 8), 15)
        ],
        *[long_text, replace_random_words(rng, long_text, 500)],
    ]
    texts_by_id = {(i - 20) * 2**58: text for i, text in enumerate(texts)}
    at_threshold_id, below_threshold_id = list(texts_by_id)[1:3]

    actual = collect_by_doc_id(
        jaccard_components(
            make_documents_df(
                spark,
                [
                    *texts_by_id.items(),
                    (None, long_text),
                    (at_threshold_id, "a lesser text"),
                ],
            )
        )
    )

    assert actual == near_duplicate_components(texts_by_id)
    assert (actual[at_threshold_id], actual[below_threshold_id]) == (
        (75, min(texts_by_id)),
        (74, below_threshold_id),
    )


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(shingle_words=2, percent=60, fragments=3)]
)
def test_matches_brute_force_with_sparse_clusters_and_shared_passages(
    spark, monkeypatch, settings
):
    rng = random.Random(3)
    passage = generate_text(rng, 40)
    texts = [generate_text(rng, 90) for _ in range(4)]
    for _ in range(250):
        texts.append(
            replace_random_words(
                rng, rng.choice(texts), rng.randint(0, 30 // settings.shingle_words - 2)
            )
        )
    texts += [f"{generate_text(rng, rng.randint(1, 25))} {passage}" for _ in range(120)]
    texts_by_id = dict(zip(rng.sample(range(10_000), len(texts)), texts))
    monkeypatch.setattr(exchange, "_BUCKET_CAPACITY", 3_000)
    monkeypatch.setattr(jaccard_join, "_SLICE_MEMBERS", 16)

    actual = collect_by_doc_id(
        jaccard_components(make_documents_df(spark, texts_by_id), settings)
    )

    assert actual == near_duplicate_components(
        texts_by_id, settings.shingle_words, settings.percent
    )


def test_links_are_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 100)]
    for _ in range(60):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randint(0, 2)))
    shingle_sets = [shingle_set(text) for text in texts]
    pairs = combinations(
        sorted({shingle_sets.index(shingles) for shingles in shingle_sets}), 2
    )
    similarities = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]

    members_df, links_df = jaccard_links(make_documents_df(spark, enumerate(texts)))

    assert collect_sorted_rows(members_df) == [
        (doc_id, shingle_sets.index(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(links_df) == [
        link for link in similarities if link[2] >= 0.75
    ]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, comparison_counts = random.Random(4), []
    original = generate_text(rng, 150)

    def similar_pairs_spy(pairs_df, *args, compare=jaccard_join._similar_pairs):
        comparison_counts.append(pairs_df.distinct().count())
        return compare(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_similar_pairs", similar_pairs_spy)

    components_df = jaccard_components(
        make_documents_df(
            spark,
            {doc_id: replace_random_words(rng, original, 1) for doc_id in range(1_000)},
        )
    )

    assert {
        component for _, component in collect_by_doc_id(components_df).values()
    } == {0}
    assert sum(comparison_counts) < 5_000


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


def test_long_path_with_shuffled_ids_forms_one_component(spark):
    path = random.Random(5).sample(range(100), 100)
    links_df = spark.createDataFrame(
        [*zip(path, path[1:]), (200, 201), (201, 200), (300, 300)],
        "left long, right long",
    )

    assert collect_sorted_rows(connected_components(keep(links_df), keep)) == [
        *((node, 0) for node in range(1, 100)),
        (201, 200),
    ]
