"""Tests that run-length indexes find exactly the byte spans duplicated from an earlier document."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrywatch.llm import exchange, repeats, staging
from ferrywatch.llm.arrays import sizes_to_offsets
from ferrywatch.llm.queries import repeated_passages
from ferrywatch.llm.repeats import remove_repeats, find_repeated_spans
from ferrywatch.llm.run_length_index import RunLengthIndex
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir, shuffle_writes


def encode_symbols(text: str) -> np.ndarray:
    return np.array(list(text.encode()), np.uint16)


def collect_by_doc_id(df) -> dict[int, tuple]:
    return {
        row.doc_id: ([tuple(span) for span in row.spans], bytes(row.kept))
        for row in df.collect()
    }


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", max_size=30), min_size=1),
    st.lists(st.text("abcd", max_size=20)),
    st.integers(1, 12),
)
def test_matching_statistics_return_longest_match_length_and_position(
    segments, patterns, limit
):
    text = "\0".join(segments * 2) + "\0"
    sizes = np.array([len(pattern) for pattern in patterns], np.int64)
    suffixes = [
        pattern[start : start + limit]
        for pattern in patterns
        for start in range(len(pattern))
    ]

    index = RunLengthIndex(encode_symbols(text))
    lengths, positions = index.matching_statistics(
        encode_symbols("".join(patterns)), sizes_to_offsets(sizes)[:-1], sizes, limit
    )

    for suffix, length, position in zip(suffixes, lengths, positions, strict=True):
        assert length == max(
            size for size in range(len(suffix) + 1) if suffix[:size] in text
        )
        assert text[position : position + length] == suffix[:length]


def test_duplicate_text_adds_no_runs_to_index():
    text = generate_text(random.Random(0), 60) + "\0"

    assert (
        RunLengthIndex(encode_symbols(text * 50)).runs
        == RunLengthIndex(encode_symbols(text)).runs
    )


def test_query_matches_brute_force(spark):
    texts = read_sample_texts()
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(deduplicated_bytes).hexdigest(),
        )
        for doc_id, (spans, deduplicated_bytes) in remove_repeated_spans(texts).items()
    ]

    assert (
        collect_sorted_rows(repeated_passages(spark, sample_dir("sf0.01"))) == expected
    )


def test_handles_edge_cases_span_boundaries_and_frequent_boilerplate(spark):
    rng = random.Random(1)
    source = generate_text(rng, 80)
    boilerplate = generate_text(rng, 14)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 30_000)
    texts = [
        *[
            source,
            f"<{source[:49]}>",
            f"<{source[100:150]}>",
            source[200:250] + source[10:60],
            source[:30],
            source[30:60],
        ],
        *EDGE_CASE_TEXTS * 2,
        *[
            "é" + "漢" * 20 + "ä",
            "©" + "漢" * 20 + "ö",
            generate_text(rng, 20) * 3,
            "z" * 70_000,
            "z" * 50,
            "ab" * 999,
            "ba" * 40,
        ],
        *[
            f"{generate_text(rng, 3)} {boilerplate} {generate_text(rng, 3)}"
            for _ in range(400)
        ],
        *[replace_random_words(rng, base_text, rng.randint(0, 9)) for _ in range(25)],
        *[long_text, replace_random_words(rng, long_text, 40)],
    ]
    texts_by_id = {(i - 200) * 2**54: text for i, text in enumerate(texts)}
    rows = [*texts_by_id.items(), (None, source), next(iter(texts_by_id.items()))]

    actual = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, rng.sample(rows, len(rows))))
    )

    assert actual == remove_repeated_spans(texts_by_id)
    assert [actual[doc_id][0] for doc_id in list(texts_by_id)[:6]] == [
        [],
        [],
        [(1, 51)],
        [(0, 100)],
        [],
        [],
    ]


@pytest.mark.parametrize("bucket_capacity", [10**6, 600])
def test_handles_many_short_matches_in_two_letter_alphabet(
    spark, monkeypatch, bucket_capacity
):
    rng = random.Random(2)
    texts_by_id = {
        doc_id: "".join(rng.choices("ab", k=rng.randint(0, 400)))
        for doc_id in range(100)
    }
    monkeypatch.setattr(exchange, "_BUCKET_CAPACITY", bucket_capacity)

    spans = collect_sorted_rows(
        find_repeated_spans(make_documents_df(spark, texts_by_id), length=17)
    )

    assert [span[:3] for span in spans] == [
        (doc_id, *span)
        for doc_id, (doc_spans, _) in remove_repeated_spans(texts_by_id, 17).items()
        for span in doc_spans
    ]
    assert all(
        source_id < doc_id
        and texts_by_id[doc_id][start : start + 17] in texts_by_id[source_id]
        for doc_id, start, _, source_id in spans
    )


def test_shuffle_size_per_pass_is_bounded_for_repetitive_corpus(spark, monkeypatch):
    rng = random.Random(3)
    phrases = [generate_text(rng, 12)[:35] for _ in range(40)]
    texts_by_id = {doc_id: "".join(rng.choices(phrases, k=40)) for doc_id in range(600)}
    shuffle_bytes = []

    def write_table_spy(df, path, write=staging.write_table):
        with shuffle_writes(spark) as metrics:
            staged_df = write(df, path)
        shuffle_bytes.append(metrics["bytes"])
        return staged_df

    monkeypatch.setattr(staging, "write_table", write_table_spy)
    monkeypatch.setattr(repeats, "_LEAST_PASS_BYTES", 2**23, raising=False)

    assert collect_by_doc_id(
        remove_repeats(make_documents_df(spark, texts_by_id))
    ) == remove_repeated_spans(texts_by_id)
    assert 0 < max(shuffle_bytes) < 2**23


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
