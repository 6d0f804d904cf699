"""Compact representations of documents' word shingle sets, for use in set similarity joins."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ferrywatch.llm.arrays import mix64, concat_ranges, runs, sort_with_indices
from ferrywatch.llm.exchange import (
    Corpus,
    Fields,
    KeyGroups,
    RecordLayout,
    group_by_key,
)
from ferrywatch.llm.tasks import Columns, map_blocks
from ferrywatch.llm.texts import Texts

_BYTES_PER_WORD = 7


def _distinct_shingles(
    block: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and hashes of each text's distinct shingles, sorted by hash."""
    text_idx, hashes = Texts.of(block["text"]).spaced_words().shingles(width)
    hashes, order = sort_with_indices(hashes)
    text_idx = text_idx.take(order)
    run_starts, _ = runs(hashes, text_idx)
    return text_idx.take(run_starts), hashes.take(run_starts)


def summarize_shingle_sets(corpus: Corpus, width: int) -> DataFrame:
    """Return each document's shingle set ``size`` and 128-bit digest (two columns). Equal sets have equal digests."""

    def summarize_block(block: pa.RecordBatch) -> Columns:
        text_idx, hashes = _distinct_shingles(block, width)
        digests = np.zeros((2, len(block)), np.uint64)
        np.add.at(digests[0], text_idx, hashes)
        np.add.at(digests[1], text_idx, mix64(hashes))
        return (
            block["doc_id"],
            np.bincount(text_idx, minlength=len(block)),
            *digests.view(np.int64),
        )

    return map_blocks(
        corpus.docs,
        summarize_block,
        "doc_id long, size long, digest_high long, digest_low long",
    )


def _groups_to_tokens(groups: KeyGroups, least_id: int) -> Columns:
    (relative_doc_ids,) = groups.fields
    shared_groups = np.flatnonzero((groups.sizes > 1) & ~groups.crowded)
    hot_groups = np.flatnonzero(groups.crowded)
    signatures = np.add.reduceat(mix64(relative_doc_ids), groups.starts)[shared_groups]
    tokens, first_idx, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    tokens = np.append(tokens, groups.keys[hot_groups])
    weights = np.append(weights, np.ones_like(hot_groups))
    selected_groups = np.append(shared_groups[first_idx], hot_groups)
    sizes = groups.sizes[selected_groups]
    doc_ids = (
        relative_doc_ids[concat_ranges(groups.starts[selected_groups], sizes)]
        + least_id
    )
    return doc_ids, np.repeat(tokens, sizes).view(np.int64), np.repeat(weights, sizes)


def find_shared_tokens(corpus: Corpus, width: int) -> DataFrame:
    """Return the tokens shared between documents, as rows of ``doc_id``, ``token`` and partial ``weight``.

    Shingles unique to one document cannot contribute to an overlap and are dropped. Shingles with identical
    posting lists are merged into one token, whose partial weights sum to the number of merged shingles. Hot-key
    shingles remain separate tokens. The overlap of two sets is then the total weight of their common tokens.
    """
    least_id = corpus.least_id

    def build_postings(block: pa.RecordBatch) -> Fields:
        text_idx, hashes = _distinct_shingles(block, width)
        return hashes, (block["doc_id"].to_numpy() - least_id).take(text_idx)

    return group_by_key(
        corpus,
        build_postings,
        RecordLayout((8, corpus.id_bytes)),
        corpus.total_bytes // _BYTES_PER_WORD,
        partial(_groups_to_tokens, least_id=least_id),
        "doc_id long, token long, weight long",
    )
