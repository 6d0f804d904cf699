"""Multi-index hashing of benchmark items' SimHash fingerprints, probed with item-sized sliding windows.

SimHash finds near-duplicates, but a similar window can be at any Hamming distance. A second pass therefore checks
every window that shares enough shingles with an item to reach the threshold or the best near-duplicate's score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ferrywatch.llm.arrays import (
    VectorizedHashMap,
    mix64,
    segment_ids,
    slice_by_size,
    concat_ranges,
    runs,
    sort_with_indices,
)
from ferrywatch.llm.tasks import group_records_by_text
from ferrywatch.llm.texts import Texts, Words

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_MAX_WORD_WEIGHT = 7
_SIZE_BITS = 4
_STRETCH_WORDS = 2**11
_PROBE_WORDS = 2**16
_VERIFY_SHINGLES = 2**19
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LeakRule:
    """A window matches an item at ``similarity`` or above. Windows within Hamming ``radius`` are checked first."""

    radius: int = 11
    similarity: float = 0.75
    shingle_words: int = 5


def window_size(item_words: int) -> int:
    """Round an item's length down by less than an eighth, to limit the number of distinct window sizes."""
    dropped_bits = max(0, item_words.bit_length() - _SIZE_BITS)
    return item_words >> dropped_bits << dropped_bits


def _cumulative_bit_weights(words: Words, start: int, stop: int) -> np.ndarray:
    """Return prefix sums of signed word weights for each of the 64 bits. Short (frequent) words weigh less."""
    weights = np.minimum(words.lengths[start:stop], _MAX_WORD_WEIGHT).astype(np.uint64)[
        :, None
    ]
    lane_dtype = np.int16 if 2 * _MAX_WORD_WEIGHT * len(weights) < 2**16 else np.int32
    bits = (
        np.unpackbits(words.hashes[start:stop].view(np.uint8))
        .astype(lane_dtype)
        .reshape(-1, 64)
    )
    # Add several lanes at once as one 64-bit integer (SWAR); they cannot overflow into each other.
    prefix_sums = np.zeros((len(weights) + 1, 64), lane_dtype)
    np.cumsum(
        bits.view(np.uint64) * (2 * weights),
        axis=0,
        out=prefix_sums[1:].view(np.uint64),
    )
    prefix_sums[1:] -= np.cumsum(weights, axis=0).astype(lane_dtype)
    return prefix_sums


def fingerprint(words: Words, start: int, stop: int) -> np.uint64:
    """Compute the SimHash of the words in ``[start, stop)``."""
    return np.packbits(_cumulative_bit_weights(words, start, stop)[-1] > 0).view(
        np.uint64
    )[0]


def _iter_fingerprint_blocks(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the fingerprints' 16-bit blocks, one array per block position."""
    return (
        fingerprints.view(np.uint16)[block_idx::_BLOCKS].astype(np.int64)
        for block_idx in range(_BLOCKS)
    )


class _BlockTable:
    """Lookup table for one block position, mapping each value to the entries within a small Hamming distance."""

    def __init__(self, block_values: np.ndarray, flip_masks: np.ndarray) -> None:
        values = (block_values[:, None] ^ flip_masks).reshape(-1)
        order = np.argsort(values)
        self._entries = (order // len(flip_masks)).astype(np.int32)
        self._starts, self._sizes = runs(values[order])
        self._occupied = np.bincount(values, minlength=_BLOCK_VALUES) > 0
        self._list_of = (np.cumsum(self._occupied) - 1).astype(np.uint16)

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and stored fingerprint index of every match."""
        hits = np.flatnonzero(self._occupied.take(probes))
        buckets = self._list_of.take(probes.take(hits)).astype(np.int64)
        sizes = self._sizes.take(buckets)
        return np.repeat(hits, sizes), self._entries.take(
            concat_ranges(self._starts.take(buckets), sizes)
        )


class HammingIndex:
    """Finds every stored fingerprint within a Hamming radius of each probe.

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in one of their four blocks.
    Each stored block is indexed under all values within that distance, so four lookups give full recall.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        self._tables = [
            _BlockTable(block, flip_masks)
            for block in _iter_fingerprint_blocks(fingerprints)
        ]

    def near(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and stored fingerprint indices of pairs within the radius. May contain duplicates."""
        pairs = []
        for table, block in zip(self._tables, _iter_fingerprint_blocks(probes)):
            probe_idx, entry_idx = table.matches(block)
            distances = np.bitwise_count(
                probes.take(probe_idx) ^ self._fingerprints.take(entry_idx)
            )
            within_radius = np.flatnonzero(distances <= self._radius)
            pairs.append((probe_idx[within_radius], entry_idx[within_radius]))
        return tuple(np.concatenate(pairs, axis=1))


class BenchmarkIndex:
    """Search index over a set of benchmark items. Each item must have enough words for at least one shingle."""

    def __init__(
        self,
        item_ids: list,
        texts: list[str],
        frequencies: dict[int, int],
        rule: LeakRule,
    ) -> None:
        """Build the index. ``frequencies`` maps each shingle shared by multiple benchmark items to its item count."""
        words = Texts.of(pa.array(texts, pa.string())).bare_words()
        self._item_ids = pa.array(item_ids, pa.int64())
        self._lengths = words.counts
        self._rule = rule

        # Index each item by its first and last windows, which together cover it.
        sizes = np.array([window_size(length) for length in words.counts.tolist()])
        self._by_size = {}
        for size in np.unique(sizes).tolist():
            entries = [
                (item, offset)
                for item in np.flatnonzero(sizes == size)
                for offset in {0, words.counts[item] - size}
            ]
            item_idx, window_offsets = np.array(entries).T
            fingerprints = np.array(
                [
                    fingerprint(words, start, start + size)
                    for start in words.offsets[item_idx] + window_offsets
                ]
            )
            self._by_size[size] = (
                HammingIndex(fingerprints, rule.radius),
                item_idx,
                window_offsets,
            )

        item_idx, shingles = words.shingles(rule.shingle_words)
        keys, unique_idx = np.unique(shingles + mix64(item_idx), return_index=True)
        item_idx = item_idx[unique_idx]
        weights = np.array(
            [
                1 / frequencies.get(shingle, 1)
                for shingle in shingles[unique_idx].view(np.int64).tolist()
            ]
        )
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, item_idx, weights)
        sq_weights = (weights / max_weights[item_idx]) ** 2
        self._squared_weights = VectorizedHashMap(keys, sq_weights, 0.0)
        self._squared_norms = np.bincount(item_idx, sq_weights)

        # Leave low-weight shingles (e.g. boilerplate) out of the inverted index and assume every window has them.
        is_low_weight = (
            sq_weights
            < (rule.similarity**2 / 2 * self._squared_norms / words.counts)[item_idx]
        )
        self._light_squares = np.bincount(item_idx, sq_weights * is_low_weight)
        sorted_shingles, order = sort_with_indices(shingles[unique_idx][~is_low_weight])
        self._holders = item_idx[~is_low_weight][order]
        self._held_squares = sq_weights[~is_low_weight][order]
        self._holder_starts, self._holder_counts = runs(sorted_shingles)
        self._holder_lists = VectorizedHashMap(
            sorted_shingles[self._holder_starts],
            np.arange(len(self._holder_starts)),
            -1,
        )

    def leaks(self, texts: Texts) -> pa.Array:
        """Return, per text, the most similar window for each matched item. Ties go to the earliest window."""
        words = texts.bare_words()
        simhash_candidates = [
            *self._sliding_candidates(words),
            *self._short_candidates(words),
        ]
        text_idx, item_idx, start, _, similarity = self._best_windows(
            words, simhash_candidates
        )
        thresholds = VectorizedHashMap(
            text_idx * len(self._lengths) + item_idx, similarity, self._rule.similarity
        )
        candidates = [
            np.stack([text_idx, item_idx, start]),
            *self._sharing_candidates(words, thresholds),
        ]
        text_idx, item_idx, start, last, similarity = self._best_windows(
            words, candidates
        )
        return group_records_by_text(
            text_idx,
            len(texts),
            item_id=self._item_ids.take(item_idx),
            start=texts.char_offsets(text_idx, words.starts[start]),
            end=texts.char_offsets(text_idx, words.starts[last] + words.lengths[last]),
            similarity=similarity,
        )

    def _best_windows(
        self, words: Words, candidates: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return (text, item, first word, last word, similarity) of the best qualifying window per text and item."""
        text_idx, item_idx, start = np.concatenate(
            [np.zeros((3, 0), np.int64), *candidates], axis=1
        )
        length = np.minimum(self._lengths[item_idx], words.counts[text_idx])
        start = np.clip(
            start, words.offsets[text_idx], words.offsets[text_idx + 1] - length
        )
        similarity = np.zeros(len(text_idx))
        for batch in slice_by_size(length, _VERIFY_SHINGLES):
            similarity[batch] = self._similarity(
                words, item_idx[batch], start[batch], length[batch]
            )

        order = np.lexsort((start, -similarity, item_idx, text_idx))
        order = order[similarity[order] >= self._rule.similarity]
        best = order[runs(text_idx[order], item_idx[order])[0]]
        return (
            text_idx[best],
            item_idx[best],
            start[best],
            start[best] + length[best] - 1,
            similarity[best],
        )

    def _sharing_candidates(
        self, words: Words, thresholds: VectorizedHashMap
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, first word) for windows that could reach the text-item pair's cosine threshold.

        A window with cosine similarity ``c`` covers at least a fraction ``c ** 2`` of the item's squared weights.
        """
        width = self._rule.shingle_words
        max_item_length = self._lengths.max()
        for batch_start in range(0, len(words), _PROBE_WORDS):
            batch_stop = batch_start + _PROBE_WORDS
            item_idx, positions, sq_weights = self._shared_shingles(
                words,
                batch_start,
                min(batch_stop + max_item_length, len(words) - width + 1),
            )
            text_idx = words.text_of[positions]
            keys = item_idx * 2 * len(words) + positions
            length = np.minimum(self._lengths[item_idx], words.counts[text_idx])
            threshold = (
                thresholds[text_idx * len(self._lengths) + item_idx]
                - _ROUNDING_TOLERANCE
            )
            required_weight = (
                threshold**2 * self._squared_norms[item_idx]
                - self._light_squares[item_idx]
            )

            # Anchor each window at its first shared shingle; it must extend far enough to reach the required weight.
            prefix_sums = np.cumsum(sq_weights)
            lookahead = (
                np.append(keys, 2**62)[
                    np.searchsorted(
                        prefix_sums, prefix_sums - sq_weights + required_weight
                    )
                ]
                - keys
            )
            lookback = np.minimum(
                length - width - np.maximum(lookahead, 0), np.diff(keys, prepend=-1) - 1
            )
            min_start = np.maximum(
                positions - lookback, np.maximum(words.offsets[text_idx], batch_start)
            )
            max_start = np.minimum(
                positions,
                np.minimum(words.offsets[text_idx + 1] - length, batch_stop - 1),
            )
            sizes = np.maximum(max_start - min_start + 1, 0)
            yield np.stack(
                [
                    np.repeat(text_idx, sizes),
                    np.repeat(item_idx, sizes),
                    concat_ranges(min_start, sizes),
                ]
            )

    def _shared_shingles(
        self, words: Words, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Return sorted (item, first word, squared weight) for indexed shingles starting in ``[start, stop)``."""
        list_idx = self._holder_lists[
            words.shingles_at(np.arange(start, stop), self._rule.shingle_words)
        ]
        hits = np.flatnonzero(list_idx >= 0)
        sizes = self._holder_counts[list_idx[hits]]
        postings = concat_ranges(self._holder_starts[list_idx[hits]], sizes)
        positions = np.repeat(hits + start, sizes)
        order = np.argsort(self._holders[postings], kind="stable")
        return (
            self._holders[postings[order]],
            positions[order],
            self._held_squares[postings[order]],
        )

    def _sliding_candidates(self, words: Words) -> Iterator[np.ndarray]:
        """Yield (text, item, estimated first word of the item) for windows within an item's Hamming radius."""
        for batch_start in range(0, len(words), _PROBE_WORDS):
            fingerprints: dict[int, list[np.ndarray]] = {
                size: [] for size in self._by_size
            }
            for start in range(
                batch_start, min(batch_start + _PROBE_WORDS, len(words)), _STRETCH_WORDS
            ):
                prefix_sums = _cumulative_bit_weights(
                    words, start, start + _STRETCH_WORDS + max(self._by_size)
                )
                for size, chunks in fingerprints.items():
                    end_sums = prefix_sums[size : size + _STRETCH_WORDS]
                    chunks.append(np.packbits(end_sums > prefix_sums[: len(end_sums)]))
            for size, (index, item_idx, window_offsets) in self._by_size.items():
                window_idx, entry_idx = index.near(
                    np.concatenate(fingerprints[size]).view(np.uint64)
                )
                text_idx = words.text_of[window_idx + batch_start]
                within_text = (
                    text_idx == words.text_of[window_idx + batch_start + size - 1]
                )
                yield np.stack(
                    [
                        text_idx,
                        item_idx[entry_idx],
                        window_idx + batch_start - window_offsets[entry_idx],
                    ]
                )[:, within_text]

    def _short_candidates(self, words: Words) -> Iterator[np.ndarray]:
        """Yield (text, item, first word) for texts shorter than a window, using whole-text fingerprints."""
        short_texts = np.flatnonzero(
            (words.counts >= self._rule.shingle_words)
            & (words.counts < max(self._by_size))
        )
        fingerprints = np.array(
            [
                fingerprint(words, *words.offsets[text_idx : text_idx + 2])
                for text_idx in short_texts
            ],
            np.uint64,
        )
        for size, (index, item_idx, _) in self._by_size.items():
            probe_idx, entry_idx = index.near(fingerprints)
            text_idx = short_texts[probe_idx]
            yield np.stack([text_idx, item_idx[entry_idx], words.offsets[text_idx]])[
                :, words.counts[text_idx] < size
            ]

    def _similarity(
        self, words: Words, item_idx: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Compute the weighted shingle cosine similarity per window-item pair. Shingles not in the item weigh 1."""
        sizes = length - self._rule.shingle_words + 1
        window_idx = segment_ids(sizes)
        shingles = words.shingles_at(
            concat_ranges(start, sizes), self._rule.shingle_words
        )
        keys, order = sort_with_indices(shingles + mix64(window_idx))
        unique_idx = order[runs(keys)[0]]
        window_idx = window_idx[unique_idx]
        sq_weights = self._squared_weights[
            shingles[unique_idx] + mix64(item_idx[window_idx])
        ]
        shared_weight = np.bincount(window_idx, sq_weights)
        unmatched_count = np.bincount(window_idx, sq_weights == 0)
        return np.round(
            shared_weight
            / np.sqrt(
                (shared_weight + unmatched_count) * self._squared_norms[item_idx]
            ),
            9,
        )
