"""Tests that shards contain every token exactly once, in a seeded, invertible order that can resume from any slot."""

import hashlib
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrywatch.llm.byte_pairs import SPLIT_PATTERN, BytePairTokenizer
from ferrywatch.llm.feistel import FeistelPermutation
from ferrywatch.llm.pieces import resolve_tokenizer_file
from ferrywatch.llm.queries import training_shards
from ferrywatch.llm.token_shards import read_layout, read_sequences
from ferrywatch.llm.training_order import (
    RANKS_FILE_NAME,
    ShardSettings,
    write_training_order,
)
from ferrywatch.sources.filesystem import Folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents_df,
    generate_text,
    read_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir, collect_sorted_values

SMALL_SHARD_SETTINGS = ShardSettings(sequence_length=37, shard_sequences=60, waves=2)
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(random.Random(n), n**2) for n in range(25))]
    ),
    (None, "no id"),
    *[(99, "twice")] * 2,
]


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer(resolve_tokenizer_file(None, RANKS_FILE_NAME))


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> tuple[str, list]:
    output_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    return output_dir, sorted(
        write_training_order(
            make_documents_df(spark, ROWS), output_dir, settings=SMALL_SHARD_SETTINGS
        ).collect()
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=7)
    indices = np.arange(size)

    slots = permutation.slots_of(indices)

    assert sorted(slots) == list(indices) == list(permutation.numbers_at(slots))


def test_permutation_is_uncorrelated_with_input_order_and_across_seeds():
    indices = np.arange(10_000)

    orders = [
        indices,
        *(FeistelPermutation(10**13, seed).slots_of(indices) for seed in (0, 1)),
    ]

    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.04


@settings(database=None, deadline=None)
@given(texts=st.lists(st.text() | st.text("< >") | st.text("as' \n 　é1."), max_size=4))
def test_per_word_encoding_matches_tiktoken(tokenizer, library, texts):
    ids, offsets = tokenizer.encode(make_text_batch(texts))

    expected = [[*library.encode_ordinary(text), tokenizer.end_id] for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("unit", [" ", "\n", "ab", "漢"])
def test_very_long_word_is_encoded_without_truncation(tokenizer, library, unit):
    ids, _ = tokenizer.encode(make_text_batch([unit * 1_100_000]))

    assert library.decode(ids[:-1].tolist()) == unit * 1_100_000


def test_inverting_permutation_restores_every_document(written, library):
    layout = read_layout(written[0])
    sequences = np.array(list(read_sequences(written[0])))

    token_stream = sequences[
        FeistelPermutation(layout.sequences, layout.seed).slots_of(
            np.arange(layout.sequences)
        )
    ].ravel()
    *encoded, padding = np.split(
        token_stream, np.flatnonzero(token_stream == layout.end_id) + 1
    )

    assert sorted(library.decode(ids[:-1].tolist()) for ids in encoded) == sorted(
        text or "" for _, text in ROWS
    )
    assert len(padding) < layout.sequence_length and set(padding) <= {layout.pad_id}


def test_manifest_matches_fixed_stride_shard_files(written):
    output_dir, manifest = written

    assert len(manifest) > 3 and [row.first_slot for row in manifest] == list(
        range(0, 60 * len(manifest), 60)
    )
    for row in manifest:
        content = Path(output_dir, row.file).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            row.n_sequences * 37 * 2,
            row.sha256,
        )


@pytest.mark.parametrize("slot", [1, 59, 60, 133, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    all_sequences = [ids.tolist() for ids in read_sequences(written[0])]

    assert [ids.tolist() for ids in read_sequences(written[0], slot)] == all_sequences[
        slot:
    ]


def test_interrupted_run_resumes_with_identical_output_regardless_of_partitioning(
    spark, written, tmp_path, monkeypatch
):
    def fail_after_first_wave(folder, name, content, publish=Folder.publish_note):
        publish(folder, name, content)
        if name.startswith("waves/"):
            raise OSError("the job died")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="the job died"):
        patch.setattr(Folder, "publish_note", fail_after_first_wave)
        write_training_order(
            make_documents_df(spark, ROWS[::-1], partitions=1),
            str(tmp_path),
            settings=SMALL_SHARD_SETTINGS,
        )
    first_shard_mtime = (tmp_path / written[1][0].file).stat().st_mtime_ns
    with pytest.raises(FileNotFoundError):
        read_layout(str(tmp_path))

    manifest_df = write_training_order(
        make_documents_df(spark, ROWS, partitions=3),
        str(tmp_path),
        settings=SMALL_SHARD_SETTINGS,
    )

    assert sorted(manifest_df.collect()) == written[1]
    assert (tmp_path / written[1][0].file).stat().st_mtime_ns == first_shard_mtime


def test_rejects_output_dir_written_with_different_seed(spark, written):
    with pytest.raises(FileExistsError):
        write_training_order(
            make_documents_df(spark, ROWS),
            written[0],
            settings=replace(SMALL_SHARD_SETTINGS, seed=1),
        )


def test_query_writes_every_token(spark, library):
    expected = sum(
        len(library.encode_ordinary(text)) + 1
        for text in read_sample_texts("sf0.001").values()
    )

    assert (
        sum(
            collect_sorted_values(
                training_shards(spark, sample_dir("sf0.001")), "n_tokens"
            )
        )
        == expected
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_training_order(make_documents_df(spark, []), str(tmp_path))
        )
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
