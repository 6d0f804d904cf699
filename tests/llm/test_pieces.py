"""Tests that BPE-dropout follows merge priority, varies with the seed, and decodes losslessly."""

import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrywatch.llm.arrays import mix64
from ferrywatch.llm.piece_model import PieceModel
from ferrywatch.llm.pieces import (
    MODEL_NAME,
    decode_pieces,
    encode_pieces,
    resolve_tokenizer_file,
)
from ferrywatch.llm.queries import dropout_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir

LONG_WORDS = ["a" * 64, "a" * 65, "internationalization" * 9, " " * 150 + "x"]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(resolve_tokenizer_file(None, MODEL_NAME))


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_file(None, MODEL_NAME)
    )


def encode_bpe_naive(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode text by repeatedly applying the highest-scoring merge not skipped by hash-based dropout."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))

    def is_merge_allowed(boundary: int, piece: int) -> bool:
        return (
            piece != processor.unk_id()
            and mix64(mix64(np.array([key])) + (boundary << 24 | piece))[0]
            >= dropout * 2**64
        )

    while True:
        candidates = [
            (right[0], processor.piece_to_id(left[1] + right[1]))
            for left, right in zip(symbols, symbols[1:])
        ]
        merges = [
            (-processor.get_score(piece), index)
            for index, (boundary, piece) in enumerate(candidates)
            if is_merge_allowed(boundary, piece)
        ]
        if not merges:
            return [processor.piece_to_id(piece) for _, piece in symbols]
        _, index = min(merges)
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]


def test_ids_match_sentencepiece_without_dropout(model, library):
    texts = [
        *read_sample_texts("sf0.001").values(),
        *LONG_WORDS,
        "",
        " ",
        "\0 𝄞 漢字\r\n<s> </s> <0x41>",
    ]

    assert model.encode(texts, np.arange(len(texts)), 0).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("dropout", [0.1, 0.6])
def test_dropout_matches_naive_implementation(model, library, dropout):
    texts = [
        "The quick brown foxes  jumped over themselves",
        generate_text(random.Random(0), 20),
        *LONG_WORDS,
    ]

    expected = [
        encode_bpe_naive(library, text, key, dropout) for key, text in enumerate(texts)
    ]

    assert model.encode(texts, np.arange(len(texts)), dropout).to_pylist() == expected


def test_merges_are_skipped_at_dropout_rate(model):
    ids = model.encode([" ".join(["a"] * 20_000)], np.arange(1), 0.1).flatten()

    assert len(ids) / 20_000 == pytest.approx(1.1, abs=0.01)


@settings(database=None, deadline=None)
@given(
    texts=st.lists(st.text() | st.text("ab ▁\n"), max_size=5), dropout=st.floats(0, 1)
)
def test_encode_decode_round_trip_is_lossless(model, texts, dropout):
    assert model.decode(model.encode(texts, np.arange(len(texts)), dropout)) == texts


def test_query_output_decodes_to_original_documents(spark):
    encoded_df = dropout_pieces(spark, sample_dir("sf0.001"))

    assert dict(
        collect_sorted_rows(decode_pieces(encoded_df.filter("lossless")))
    ) == read_sample_texts("sf0.001")


def test_ids_depend_on_seed_and_document_but_not_on_partitioning(spark):
    text = generate_text(random.Random(1), 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, text),
        (None, text),
        (22, text * 1_000),
    ]

    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            encode_pieces(make_documents_df(spark, rows, partitions), seed=seed)
        )
        for partitions, seed in [(1, 0), (3, 0), (1, 1)]
    )

    assert baseline == repartitioned != reseeded
    assert baseline[:2] == [(0, [], 0, True), (1, [], 0, True)]
    assert (
        len({tuple(ids) for doc_id, ids, _, _ in baseline if doc_id in (20, 21, None)})
        == 3
    )
    assert all(lossless and count == len(ids) for _, ids, count, lossless in baseline)


def test_decoding_skips_null_control_and_out_of_range_ids(spark, library):
    rows = [
        (1, None),
        (2, [1, *library.encode("hello"), None, -5, 10**6, 2]),
        (None, [library.piece_to_id("<0xFF>")]),
    ]

    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, piece_ids array<int>")
    )

    assert collect_sorted_rows(decoded_df) == [(1, ""), (2, "hello"), (None, "�")]


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(make_documents_df(spark, []))).collect() == []
