"""Tests that the benchmark index finds the same leaks as a brute-force scan, without flagging clean texts."""

import random

import numpy as np
import pytest

from ferrywatch.llm.decontamination import drop_contaminated, find_leaks
from ferrywatch.llm.queries import benchmark_leaks
from ferrywatch.llm.simhash_index import (
    BenchmarkIndex,
    HammingIndex,
    LeakRule,
    fingerprint,
)
from tests.llm.brute_force import shingle_set
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_table,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)
    )


def best_cosine(text: str, item: str) -> float:
    words = text.split()
    size = len(item.split())
    item_shingles = shingle_set(item)
    windows = [
        shingle_set(" ".join(words[start : start + size]))
        for start in range(max(1, len(words) - size + 1))
    ]
    return max(
        len(window & item_shingles) / (len(window) * len(item_shingles)) ** 0.5
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    probes = np.repeat(fingerprints, 100) ^ np.packbits(
        rng.random((5_000, 64)) < rng.random((5_000, 1)) / 4
    ).view(np.uint64)

    actual = set(zip(*HammingIndex(fingerprints, radius).near(probes)))

    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize(
    "text",
    [generate_text(random.Random(0), 30), "repeated " * 9_000],
    ids=["short", "long"],
)
def test_fingerprint_is_weighted_majority_of_word_hash_bits(text):
    words = make_text_batch([text]).bare_words()
    votes = (
        np.unpackbits(words.hashes.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    )

    assert fingerprint(words, 0, len(words)) == np.packbits(
        np.minimum(words.lengths, 7) @ votes > 0
    ).view(np.uint64)


def test_detects_edited_items_with_high_recall_and_no_false_positives():
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(14, 120)) for _ in range(300)]
    texts = [
        f"{generate_text(rng, 9)} {replace_random_words(rng, item, rng.randint(1, 4))} {generate_text(rng, 9)}"
        for item in items
    ]

    leaks = (
        BenchmarkIndex(list(range(300)), items, {}, LeakRule())
        .leaks(make_text_batch(texts))
        .to_pylist()
    )

    actual = {
        (i, leak["item_id"]) for i, doc_leaks in enumerate(leaks) for leak in doc_leaks
    }
    expected = {(i, i) for i in range(300) if best_cosine(texts[i], items[i]) >= 0.75}
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 150


@pytest.mark.parametrize("padding", [0, 200])
def test_truncated_item_detection_matches_brute_force(padding):
    rng = random.Random(4)
    items = [generate_text(rng, rng.randint(14, 60)) for _ in range(200)]
    texts = []
    for item in map(str.split, items):
        num_words = round(len(item) * rng.uniform(0.55, 0.95))
        excerpt = " ".join(rng.choice([item[:num_words], item[-num_words:]]))
        texts.append(
            f"{generate_text(rng, padding)} {excerpt} {generate_text(rng, padding)}"
        )

    leaks = (
        BenchmarkIndex(list(range(200)), items, {}, LeakRule())
        .leaks(make_text_batch(texts))
        .to_pylist()
    )

    actual = {
        (i, leak["item_id"]): leak["similarity"]
        for i, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }
    cosines = enumerate(map(best_cosine, texts, items))
    expected = {(i, i): cosine for i, cosine in cosines if cosine >= 0.75}
    assert len(actual) == len(expected) > 50
    assert actual == pytest.approx(expected)


def test_query_finds_all_verbatim_items_without_unrelated_matches(spark):
    items = {row["item_id"]: row["text"] for row in read_sample_table("benchmark")}
    texts = read_sample_texts()

    actual = {
        (row.doc_id, leak.item_id): leak
        for row in benchmark_leaks(spark, sample_dir("sf0.01")).collect()
        for leak in row.leaks
    }

    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert verbatim and verbatim <= set(actual)
    for (doc_id, item_id), leak in actual.items():
        window_hashes, item_hashes = (
            set(make_text_batch([text]).bare_words().hashes)
            for text in (texts[doc_id][leak.start : leak.end], items[item_id])
        )
        assert len(window_hashes & item_hashes) >= 0.75 * len(item_hashes)


def test_handles_edge_case_rows_with_sharded_benchmark(spark):
    rng = random.Random(2)
    first = generate_text(rng, 30)
    second = generate_text(rng, 40)
    benchmark_df = make_benchmark_df(
        spark, [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "one")]
    )
    uppercase_text = f"é {first.upper().replace(' ', ', ')}!"
    long_text = f"{generate_text(rng, 200_000)} {first}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, uppercase_text)] * 2,
        (21, long_text),
        (22, second.split(" ", 3)[3]),
        (None, f"{first} {first}"),
    ]
    half_item_rows = [
        (30, " ".join(first.split()[:15])),
        (31, " ".join(first.split()[15:])),
    ]
    docs_df = make_documents_df(spark, rows + half_item_rows, partitions=1)

    actual = find_leaks(docs_df, benchmark_df, portion_words=50).collect()

    assert {
        row.doc_id: [tuple(leak)[:3] for leak in row.leaks]
        for row in actual
        if row.contaminated
    } == {
        20: [(1, 2, len(uppercase_text) - 1)],
        21: [(1, len(long_text) - len(first), len(long_text))],
        22: [(None, 0, len(second.split(" ", 3)[3]))],
        None: [(1, 0, len(first))],
    }
    assert len(actual) == len(rows + half_item_rows)
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *half_item_rows])
    )


def test_shared_template_is_not_flagged_as_leak(spark):
    rng = random.Random(3)
    template = generate_text(rng, 60)
    items = [(item_id, f"{template} {generate_text(rng, 4)}") for item_id in range(12)]
    docs_df = make_documents_df(
        spark, {1: f"{template} {generate_text(rng, 4)}", 2: items[5][1]}
    )

    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, items))

    assert collect_sorted_rows(leaks_df.select("doc_id", "leaks.item_id")) == [
        (1, []),
        (2, [5]),
    ]


def test_empty_tables(spark):
    assert collect_sorted_rows(
        find_leaks(
            make_documents_df(spark, {1: "a b c d e"}), make_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, [])]
    assert collect_sorted_rows(
        find_leaks(
            make_documents_df(spark, {1: None}),
            make_benchmark_df(spark, [(1, "a b c d e")]),
        )
    ) == [(1, False, 0, [])]
    assert (
        collect_sorted_rows(
            find_leaks(
                make_documents_df(spark, []),
                make_benchmark_df(spark, [(1, "a b c d e")]),
            )
        )
        == []
    )
