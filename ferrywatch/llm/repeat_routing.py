"""Assign routing keys to corpus regions so that identical byte windows are always indexed in the same shard.

A window's anchor is its minimizer: the minimum hash of its half-length substrings. Identical windows have
the same anchor, and adjacent windows usually share one. A window whose anchor appears in no other document
cannot be a duplicate and is dropped. All others get a routing key (the ``meeting`` column) derived from the
anchor's first occurrence in the corpus, which co-locates adjacent windows of a duplicated passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ferrywatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    runs,
    sort_with_indices,
)
from ferrywatch.llm.exchange import (
    PACKED_SCHEMA,
    Corpus,
    Fields,
    KeyGroups,
    RecordLayout,
    hash_to_bucket,
    required_byte_width,
    group_by_key,
)
from ferrywatch.llm.tasks import Columns, map_groups
from ferrywatch.llm.texts import Texts, eight_byte_view

# Routing key for windows whose anchor is too frequent for a single task to collect them.
HOT_KEY_BUCKET = 0

_MAX_OCCURRENCES = 256
_TILE_BYTES = 256
_COUNT_BITS = 5
_STRETCH_BYTES = 2**15


def compute_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor (minimizer hash) of every ``length``-byte window in ``data``."""
    words64 = eight_byte_view(data).copy()
    ngram_size = max(8, length // 2)
    anchors = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), ngram_size - 8]:
        anchors += words64[offset : offset + len(anchors)]
        anchors ^= anchors >> 32
        anchors *= GOLDEN_RATIO_64
    covered = 1
    while step := min(covered, length - ngram_size + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    return anchors


def _build_anchor_records(block: pa.RecordBatch, length: int, least_id: int) -> Fields:
    """Build one record per run of windows sharing an anchor: anchor key, document, and packed run start and size."""
    texts = Texts.of(block["text"])
    limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets], is_boundary[limits] = True, True
    num_windows = len(texts.data) - length + 1
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, num_windows, _STRETCH_BYTES):
        chunk = compute_window_anchors(
            texts.data[offset : offset + _STRETCH_BYTES + length - 1], length
        )
        changes = np.flatnonzero(
            is_boundary[offset : offset + len(chunk)]
            | np.append(True, chunk[1:] != chunk[:-1])
        )
        starts.append(changes + offset)
        anchors.append(chunk[changes])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)

    end = np.append(start, num_windows)[1:]
    doc_idx = np.searchsorted(texts.offsets, start, "right") - 1
    num_splits = np.where(
        start < limits[doc_idx], (end - start - 1 >> _COUNT_BITS) + 1, 0
    )
    start = np.repeat(start, num_splits) + (
        concat_ranges(np.zeros_like(num_splits), num_splits) << _COUNT_BITS
    )
    size = np.minimum(np.repeat(end, num_splits) - start, 2**_COUNT_BITS)
    doc_idx = np.repeat(doc_idx, num_splits)
    packed_runs = start - texts.offsets[doc_idx] << _COUNT_BITS | size - 1
    keys, order = sort_with_indices(np.repeat(mix64(anchor), num_splits))
    return (
        keys,
        (block["doc_id"].to_numpy() - least_id)[doc_idx[order]],
        packed_runs[order],
    )


def _route_shared_anchors(
    groups: KeyGroups, layout: RecordLayout, buckets: int
) -> Columns:
    """Assign a routing key to each shared anchor and emit it for every occurrence, bucketed by document."""
    doc_ids, packed_runs = groups.fields
    min_doc_ids = np.minimum.reduceat(doc_ids, groups.starts)
    first_doc_runs = np.where(
        doc_ids == np.repeat(min_doc_ids, groups.sizes),
        packed_runs,
        np.iinfo(np.int64).max,
    )
    tile_idx = (
        np.minimum.reduceat(first_doc_runs, groups.starts) >> _COUNT_BITS
    ) // _TILE_BYTES
    routing_keys = mix64(mix64(min_doc_ids) + tile_idx.view(np.uint64)) | np.uint64(1)
    routing_keys[groups.crowded | (groups.sizes > _MAX_OCCURRENCES)] = HOT_KEY_BUCKET
    is_shared = groups.crowded | (
        np.maximum.reduceat(doc_ids, groups.starts) != min_doc_ids
    )
    record_idx = concat_ranges(groups.starts[is_shared], groups.sizes[is_shared])
    fields = (
        doc_ids[record_idx],
        packed_runs[record_idx],
        np.repeat(routing_keys[is_shared], groups.sizes[is_shared]),
    )
    return layout.pack(hash_to_bucket(mix64(fields[0]), buckets), fields)


def _merge_adjacent_runs(
    batches: Iterator[pa.RecordBatch], layout: RecordLayout, least_id: int
) -> Iterator[Columns]:
    """Merge a document's adjacent runs that share a routing key. Hot-key runs are not merged."""
    doc_ids, packed_runs, routing_keys = (
        field.view(np.int64) for field in layout.unpack(list(batches))
    )
    order = np.lexsort((packed_runs, doc_ids))
    doc_ids = doc_ids[order]
    packed_runs = packed_runs[order]
    routing_keys = routing_keys[order]
    starts = packed_runs >> _COUNT_BITS
    sizes = packed_runs % 2**_COUNT_BITS + 1
    heads, _ = runs(
        doc_ids,
        routing_keys,
        starts + sizes - np.cumsum(sizes),
        np.cumsum(routing_keys == HOT_KEY_BUCKET),
    )
    yield doc_ids[heads] + least_id, starts[heads], np.add.reduceat(
        sizes, heads
    ), routing_keys[heads]


def find_shared_regions(corpus: Corpus, length: int) -> DataFrame:
    """Find candidate regions whose windows may also occur in another document.

    Returns ``doc_id``, ``start``, ``windows`` (the number of consecutive windows) and ``meeting`` (the routing key).
    A regular routing key covers the anchors from one tile of one text, each with a bounded number of occurrences.
    """
    field_widths = corpus.id_bytes, required_byte_width(corpus.longest << _COUNT_BITS)
    estimated_records = corpus.total_bytes * 4 // length
    routed_layout = RecordLayout((*field_widths, 5))
    routed = group_by_key(
        corpus,
        partial(_build_anchor_records, length=length, least_id=corpus.least_id),
        RecordLayout((4, *field_widths)),
        estimated_records,
        partial(
            _route_shared_anchors,
            layout=routed_layout,
            buckets=corpus.buckets_for(estimated_records // 2),
        ),
        PACKED_SCHEMA,
    )
    merge_runs = partial(
        _merge_adjacent_runs, layout=routed_layout, least_id=corpus.least_id
    )
    return map_groups(
        routed,
        "bucket",
        merge_runs,
        "doc_id long, start long, windows long, meeting long",
    )
