"""A keyed permutation of ``range(size)``, computed per element without materializing or sorting the range."""

from dataclasses import dataclass

import numpy as np

from ferrywatch.llm.arrays import mix64

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the next power of four, restricted to ``range(size)`` by cycle-walking.

    An out-of-range output is re-encrypted until it is in range. Each value stays on its own cycle, so
    outputs never collide, and this takes fewer than four iterations on average.
    """

    size: int
    seed: int

    def slots_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._round_keys())

    def numbers_at(self, positions: np.ndarray) -> np.ndarray:
        """Invert the permutation, returning the original index at each position."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return mix64(mix64(np.array([self.seed])) + np.arange(_ROUNDS, dtype=np.uint64))

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        permuted = values.astype(np.uint64)
        pending = np.arange(len(values))
        if (permuted >= self.size).any():
            raise ValueError(f"only numbers below {self.size} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        while len(pending):
            left = permuted[pending] >> half_bits
            right = permuted[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            permuted[pending] = right << half_bits | left
            pending = pending[permuted[pending] >= self.size]
        return permuted.view(np.int64)
