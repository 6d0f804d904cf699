"""Run-length index (r-index): a run-length encoded Burrows-Wheeler transform (BWT), sampled at run boundaries."""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ferrywatch.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    runs,
    sort_with_indices,
)

# Symbols are byte values plus one, which reserves 0 to terminate each sequence.
TERMINATOR = 0

_SYMBOL_BITS, _FIRST_DEPTH = 9, 4
# The fixed overhead of one vectorized step over all lanes roughly equals the cost of processing this many symbols.
_SYMBOLS_PER_STEP = 700


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Terminators compare as distinct, so sequence length bounds passes."""
    n = len(symbols)
    keys = np.zeros(n, np.uint64)
    is_terminated = np.zeros(n, bool)
    for offset in range(_FIRST_DEPTH):
        shifted = np.roll(symbols, -offset)
        is_terminated |= shifted == TERMINATOR
        keys |= (shifted * ~is_terminated).astype(np.uint64) << 64 - _SYMBOL_BITS * (
            offset + 1
        )
    suffix_array = np.arange(n)
    ranks = np.empty(n, np.uint32)
    rows = np.arange(n)
    tied_suffixes = suffix_array
    depth = _FIRST_DEPTH
    rank_bits = n.bit_length()
    while len(rows):
        keys, order = sort_with_indices(keys)
        suffix_array[rows] = tied_suffixes = tied_suffixes.take(order)
        is_boundary = np.append(is_terminated.take(tied_suffixes), True)
        is_boundary[0] = True
        is_boundary[1:-1] |= keys[1:] != keys[:-1]
        ranks[tied_suffixes] = group_ranks = np.maximum.accumulate(
            rows * is_boundary[:-1]
        )
        tied_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows = rows.take(tied_idx)
        tied_suffixes = tied_suffixes.take(tied_idx)
        group_ranks = group_ranks.take(tied_idx)
        keys = (group_ranks << rank_bits | ranks.take(tied_suffixes + depth)).view(
            np.uint64
        ) << 64 - 2 * rank_bits
        depth *= 2
    return suffix_array


def _split_into_lanes(
    starts: np.ndarray, sizes: np.ndarray, max_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split patterns into lanes that overlap by ``max_len - 1`` symbols, giving fewer but wider vectorized steps.

    Where two lanes overlap, the right lane arrives later and has the full context, so it overwrites the left's results.
    """
    stride = 1 + math.isqrt(int(sizes.sum()) * max_len // _SYMBOLS_PER_STEP)
    counts = np.maximum(1, -((max_len - 1 - sizes) // stride))
    offsets = stride * concat_ranges(np.zeros_like(counts), counts)
    return np.repeat(starts, counts) + offsets, np.minimum(
        np.repeat(sizes, counts) - offsets, stride + max_len - 1
    )


@dataclass
class _Cursors:
    """Search state for each pattern: the BWT row, the text position of that row's suffix, and the match length."""

    rows: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """Stores a symbol, an LF-mapping offset and two suffix array samples per BWT run, plus the text for comparisons.

    The suffix array is discarded after sampling. Duplicate sequences lengthen existing runs without adding new ones.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self._starts, run_sizes = runs(bwt)
        self._ends = self._starts + run_sizes - 1
        self._heads = bwt[self._starts]
        self._start_samples, self._end_samples = (
            suffix_array[self._starts],
            suffix_array[self._ends],
        )
        self._text = symbols

        self._by_symbol = np.argsort(self._heads, kind="stable")
        self._symbol_keys = (
            self._heads[self._by_symbol].astype(np.int64) * self.runs + self._by_symbol
        )
        self._shifts = np.empty(self.runs, np.int64)
        self._shifts[self._by_symbol] = sizes_to_offsets(run_sizes[self._by_symbol])[
            :-1
        ]
        self._shifts -= self._starts

        is_run_start = np.zeros(-(-len(symbols) // 64) * 64, bool)
        is_run_start[self._starts] = True
        self._marks = np.packbits(is_run_start, bitorder="little").view(np.uint64)
        self._marks_before = sizes_to_offsets(
            np.bitwise_count(self._marks).astype(np.int64)
        )

    @property
    def runs(self) -> int:
        """The number of BWT runs. The index size scales with this value."""
        return len(self._heads)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        prefix_bits = self._marks.take(rows >> 6) << (~rows & 63).view(np.uint64)
        return self._marks_before.take(rows >> 6) + np.bitwise_count(prefix_bits) - 1

    def matching_statistics(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_len: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match in the index at each position of the patterns ``symbols[start:start + size]``.

        Returns the match lengths, capped at ``max_len``, and their start positions in the indexed text.
        All patterns are searched backwards in lockstep, one symbol per step.
        """
        lengths = np.zeros(len(symbols), np.int32)
        positions = np.zeros(len(symbols), np.int32)
        contexts = sliding_window_view(
            np.append(self._text, np.zeros(max_len, self._text.dtype)), max_len
        )
        starts, sizes = _split_into_lanes(starts, sizes, max_len)
        longest_first = np.argsort(-sizes)
        ends = (starts + sizes - 1)[longest_first]
        cursors = _Cursors(
            np.zeros_like(ends),
            np.full_like(ends, self._start_samples[0]),
            np.zeros_like(ends),
        )
        for step, num_active in enumerate(
            np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)))
        ):
            cursors = _Cursors(
                cursors.rows[:num_active],
                cursors.positions[:num_active],
                cursors.lengths[:num_active],
            )
            offsets = ends[:num_active] - step
            self._prepend(cursors, symbols.take(offsets), contexts)
            lengths[offsets], positions[offsets] = cursors.lengths, cursors.positions
        return lengths, positions

    def _prepend(
        self, cursors: _Cursors, symbols: np.ndarray, contexts: np.ndarray
    ) -> None:
        """Extend each match to the left by one symbol. A symbol missing from the indexed text resets the match."""
        run_idx = self._run_of(cursors.rows)
        mismatched = np.flatnonzero(self._heads.take(run_idx) != symbols)
        if len(mismatched):
            run_idx[mismatched] = self._jump(
                cursors, mismatched, symbols[mismatched], run_idx[mismatched], contexts
            )
            mismatched = mismatched[
                self._heads[run_idx[mismatched]] != symbols[mismatched]
            ]
        cursors.rows += self._shifts.take(run_idx)
        cursors.positions -= 1
        np.minimum(cursors.lengths + 1, contexts.shape[1], out=cursors.lengths)
        (
            cursors.rows[mismatched],
            cursors.positions[mismatched],
            cursors.lengths[mismatched],
        ) = (0, self._start_samples[0], 0)

    def _jump(
        self,
        cursors: _Cursors,
        lanes: np.ndarray,
        symbols: np.ndarray,
        run_idx: np.ndarray,
        contexts: np.ndarray,
    ) -> np.ndarray:
        """Move to the end of the symbol's previous run or the start of its next, whichever shares a longer prefix."""
        insert_idx = np.searchsorted(
            self._symbol_keys, symbols.astype(np.int64) * self.runs + run_idx
        )
        prev_run, next_run = nearest = self._by_symbol.take(
            [insert_idx - 1, insert_idx], mode="clip"
        )
        samples = np.stack([self._end_samples[prev_run], self._start_samples[next_run]])
        is_mismatch = contexts[samples] != contexts[cursors.positions[lanes]]
        is_mismatch[..., -1] = True
        lcp = np.where(
            self._heads[nearest] == symbols,
            np.minimum(is_mismatch.argmax(-1), cursors.lengths[lanes]),
            -1,
        )
        use_prev = lcp[0] >= lcp[1]
        cursors.rows[lanes] = np.where(
            use_prev, self._ends[prev_run], self._starts[next_run]
        )
        cursors.positions[lanes], cursors.lengths[lanes] = np.where(
            use_prev, *samples
        ), np.maximum(*lcp)
        return np.where(use_prev, prev_run, next_run)
