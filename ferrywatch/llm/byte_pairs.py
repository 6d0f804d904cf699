"""Byte-level BPE tokenization from a tiktoken rank file, encoding each distinct word once per block."""

import base64
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from ferrywatch.llm.arrays import sizes_to_offsets, concat_ranges
from ferrywatch.llm.texts import Texts

# Standard pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine overflows its stack on very long runs, so words over this limit are encoded in chunks.
MAX_WORD_BYTES = 2**14
_RUN = re.compile(rb" {1,%d}|[^ ]{1,%d}[\x80-\xBF]*" % (MAX_WORD_BYTES, MAX_WORD_BYTES))
# Safe as a delimiter because no word contains a space between two printable characters.
_SEPARATOR = "< >"


class BytePairTokenizer:
    """A BPE tokenizer that extends a rank file's vocabulary with end-of-text and padding tokens."""

    def __init__(self, ranks_file: str) -> None:
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_id = max(self.ranks.values()) + 1
        self.pad_id = self.end_id + 1
        self.dtype = np.dtype("<u2" if self.pad_id < 2**16 else "<u4")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoder, built lazily in the process that uses it."""
        special_ids = {_SEPARATOR: self.end_id}
        return tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_ids,
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        splits = _find_split_offsets(texts)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(splits) - 1, buffers
        ).dictionary_encode()
        dictionary_text = _SEPARATOR.join(
            [*words.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        dictionary_tokens = self._encoding.encode_to_numpy(
            dictionary_text, allowed_special="all"
        ).astype(self.dtype)
        word_ends = np.flatnonzero(dictionary_tokens == self.end_id)
        word_indices = words.indices.to_numpy()
        token_counts = (np.diff(word_ends, prepend=-1) - 1)[word_indices]
        token_ids = dictionary_tokens[
            concat_ranges(word_ends[word_indices] - token_counts, token_counts)
        ]
        offsets = sizes_to_offsets(token_counts)[np.searchsorted(splits, texts.offsets)]
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _find_split_offsets(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits at text boundaries and before any space adjacent to printable ASCII, where ``SPLIT_PATTERN``
    always splits too. Runs longer than ``MAX_WORD_BYTES`` are split further.
    """
    is_printable = texts.data - np.uint8(0x21) < 0x5E
    is_split = np.zeros(len(texts.data) + 1, bool)
    is_split[1:-2] = (texts.data[1:-1] == 0x20) & (is_printable[:-2] | is_printable[2:])
    is_split[texts.offsets] = True
    splits = np.flatnonzero(is_split)
    for word_index in np.flatnonzero(np.diff(splits) > MAX_WORD_BYTES):
        for run in _RUN.finditer(
            texts.data[splits[word_index] : splits[word_index + 1]].tobytes()
        ):
            is_split[splits[word_index] + run.end()] |= (
                run.end() - run.start() >= MAX_WORD_BYTES
            )
    return np.flatnonzero(is_split)
