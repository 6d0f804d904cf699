"""Vectorised tokenisation, word hashing and shingling for blocks of texts stored as flat arrays."""

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from ferrywatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)

_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ASCII_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at every byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


@cache
def _build_bmp_case_fold_table() -> np.ndarray:
    """Map non-ASCII BMP word characters to their two-byte lowercase (if any) or themselves, and the rest to 0."""
    table = np.zeros(0x10000, np.int64)
    for code_point in range(0x80, 0x10000):
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = lower if 0x80 <= lower < 0x800 else code_point
    return table


def _fold(data: np.ndarray) -> np.ndarray:
    """Case-fold UTF-8 and zero out everything but letters, marks and digits, preserving byte offsets."""
    folded = np.frombuffer(
        bytearray(data).translate(_ASCII_WORD_BYTES) + bytes(3), np.uint8
    )
    lead_idx = np.flatnonzero(folded >= 0xC0)
    byte1, byte2, byte3 = (
        folded[lead_idx + offset].astype(np.int64) for offset in range(3)
    )
    widths = 2 + (byte1 >= 0xE0) + (byte1 >= 0xF0)
    code_points = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = _build_bmp_case_fold_table()[
        np.select(
            [widths == 2, widths == 3], [code_points, code_points << 6 | byte3 & 0x3F]
        )
    ]
    is_two_byte = widths == 2
    folded[lead_idx[is_two_byte]], folded[lead_idx[is_two_byte] + 1] = (
        0xC0 | code_points[is_two_byte] >> 6,
        0x80 | code_points[is_two_byte] & 0x3F,
    )
    folded[concat_ranges(lead_idx[code_points == 0], widths[code_points == 0])] = 0
    return folded[: len(data)]


@dataclass(frozen=True)
class Words:
    """A tokenised block of texts. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    wide: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.counts)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word, zero-padded for shorter words."""
        return self.read(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self.heads + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        chunk_hashes = mix64(
            mix64(
                self.read(
                    self.starts[word_idx] + byte_offsets,
                    self.lengths[word_idx] - byte_offsets,
                )
            )
            + byte_offsets.view(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read byte ranges of the case-folded text as integers, truncating each to eight bytes."""
        return self.wide[starts] & _BYTE_MASKS.take(lengths, mode="clip")

    def shingles_at(self, start_idx: np.ndarray, width: int) -> np.ndarray:
        """Return the 64-bit hash of the ``width``-word shingle starting at each given word index."""
        combined = self.hashes.take(start_idx)
        for offset in range(1, width):
            combined *= GOLDEN_RATIO_64
            combined += self.hashes[offset:].take(start_idx)
        return mix64(combined)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every ``width``-word shingle. Shorter texts yield one, empty texts none."""
        sizes = np.maximum(self.counts - width + 1, 0)
        text_idx = [segment_ids(sizes)]
        hashes = [self.shingles_at(concat_ranges(self.offsets[:-1], sizes), width)]
        for word_count in range(1, width):
            text_idx.append(np.flatnonzero(self.counts == word_count))
            hashes.append(self.shingles_at(self.offsets[text_idx[-1]], word_count))
        return np.concatenate(text_idx), np.concatenate(hashes)


@dataclass(frozen=True)
class Texts:
    """Texts stored in one contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spaced_words(self) -> Words:
        """Tokenise on ASCII whitespace, lowercasing ASCII letters only."""
        raw = self.data.tobytes()
        return self._cut(
            np.frombuffer(raw.lower(), np.uint8),
            np.frombuffer(raw.translate(_NOT_WHITE_SPACE), bool),
        )

    def bare_words(self) -> Words:
        """Tokenise into lowercase runs of letters, marks and digits, so matching ignores punctuation and case."""
        folded = _fold(self.data)
        return self._cut(folded, folded != 0)

    def _cut(self, folded: np.ndarray, in_word: np.ndarray) -> Words:
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word > continues_word[1:])
        return Words(
            eight_byte_view(folded),
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, self.offsets),
        )

    def char_offsets(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the block to code point offsets within the given texts."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[text_idx]
        return (
            positions
            - text_starts
            - (
                np.searchsorted(continuation_idx, positions)
                - np.searchsorted(continuation_idx, text_starts)
            )
        )
