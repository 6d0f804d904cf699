"""Tests that the vectorized text and array helpers match their plain Python equivalents."""

import random
import re

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrywatch.llm.arrays import VectorizedHashMap, slice_by_size, sort_with_indices
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text_batch, generate_text

KEYS = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "end",
    "start",
    "x" * 100_001,
    "x" * 100_000 + "y",
    "“Quoted”—ПРИВЕТ, привет!",
    generate_text(random.Random(0), 99),
]


def assert_hashes_match_equality(hashes: np.ndarray, expected: list) -> None:
    pairs = set(zip(hashes.tolist(), expected, strict=True))
    assert len(pairs) == len(set(expected)) == len(set(hashes.tolist()))


def test_spaced_words_split_on_ascii_whitespace_and_text_boundaries():
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in TEXTS
    ]

    words = make_text_batch(TEXTS).spaced_words()

    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert_hashes_match_equality(
        words.hashes, [word for matches in expected for word in matches]
    )


def test_bare_words_ignore_case_and_punctuation_and_track_offsets():
    expected = [
        match
        for text in TEXTS
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text or "")
    ]
    batch = make_text_batch(TEXTS)

    words = batch.bare_words()

    assert batch.char_offsets(words.text_of, words.starts).tolist() == [
        match.start() for match in expected
    ]
    assert_hashes_match_equality(words.hashes, [match[0].lower() for match in expected])


@settings(database=None, deadline=None)
@given(KEYS)
def test_sort_with_indices_is_stable(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.uint64))

    assert sorted_keys.tolist() == sorted(keys)
    assert indices.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@settings(database=None, deadline=None)
@given(KEYS, KEYS)
def test_hash_map_lookup_matches_dict(stored_keys, query_keys):
    values = {key: i for i, key in enumerate(stored_keys)}
    hash_map = VectorizedHashMap(
        np.array(list(values), np.uint64), np.array(list(values.values()), np.int64), -1
    )

    assert hash_map[np.array(stored_keys + query_keys, np.uint64)].tolist() == [
        values.get(key, -1) for key in stored_keys + query_keys
    ]


def test_oversized_element_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
