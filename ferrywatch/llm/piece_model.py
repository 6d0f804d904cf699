"""A SentencePiece BPE vocabulary, with BPE-dropout vectorised over a batch of texts."""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from ferrywatch.llm.arrays import (
    VectorizedHashMap,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from ferrywatch.llm.texts import Texts

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# A merge candidate is packed into one integer, from high to low bits: rank, position in the word, merged piece id.
# A word's minimum entry is therefore its highest-priority merge, with ties going to the leftmost.
_PIECE_BITS, _PLACE_BITS = 24, 8
_PIECE_MASK = 2**_PIECE_BITS - 1
_PLACE_MASK = 2**_PLACE_BITS - 1
_NO_MERGE = 2**62
_MERGED_AWAY = -1
_WORD_WIDTHS = (3, 5, 8, 12, 18, 64)


@dataclass
class _SymbolLinkedList:
    """A doubly linked list of a batch's symbols during merging. Each is stored at its first character's index."""

    symbols: np.ndarray
    following: np.ndarray
    preceding: np.ndarray
    salts: np.ndarray
    skip_below: np.uint64

    def allows(self, boundaries: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the merges that are not dropped, based on a keyed hash of the boundary and piece."""
        return mix64(self.salts.take(boundaries) + pieces) >= self.skip_below


class PieceModel:
    """The vocabulary and merge rules of a SentencePiece BPE model with byte fallback.

    No normalisation is applied, and a literal U+2581 is encoded as bytes rather than treated as a space,
    so decoding is lossless. Otherwise, ids without dropout match those from the SentencePiece library.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.vocab_size()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in self._byte_ids:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        self._prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        all_ids = list(range(self.size))
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        ).tolist()
        vocab = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece, piece_id in zip(model.id_to_piece(normal_ids), normal_ids)
        }
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in all_ids], pa.large_binary()
        )
        self._index_merges(
            vocab,
            np.unique(-np.array(model.get_score(all_ids)), return_inverse=True)[
                1
            ].tolist(),
        )

    def _index_merges(self, vocab: dict[str, int], ranks: list[int]) -> None:
        codepoint_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(codepoint_to_id) + 2, self.size, np.int32)
        self._character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())
        entries = {
            vocab[piece[:split]] << _PIECE_BITS
            | vocab[piece[split:]]: ranks[piece_id] << _PLACE_BITS + _PIECE_BITS
            | piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._merges = VectorizedHashMap(
            np.array(list(entries)), np.array(list(entries.values())), _NO_MERGE
        )
        self._merge_entries = entries

        # Two characters that are not adjacent in any piece can never merge, so they mark a word boundary.
        bigrams = {
            pair
            for piece in vocab
            for pair in zip(piece, piece[1:])
            if pair[0] in vocab and pair[1] in vocab
        }
        mergeable_chars = sorted({char for pair in bigrams for char in pair})
        self._alphabet = np.zeros(self.size + 1, np.int64)
        self._alphabet[[vocab[char] for char in mergeable_chars]] = np.arange(
            1, len(mergeable_chars) + 1
        )
        self._first_merges = np.full((len(mergeable_chars) + 1,) * 2, _NO_MERGE + 1)
        for left, right in ((vocab[left], vocab[right]) for left, right in bigrams):
            entry = entries.get(left << _PIECE_BITS | right, _NO_MERGE)
            self._first_merges[self._alphabet[left], self._alphabet[right]] = entry

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode texts as piece ids, skipping each candidate merge whose scaled hash falls below ``dropout``.

        The hash covers the text's key, the position of the merge boundary in the text and the resulting piece.
        """
        prefixed = [self._prefix + text if text else "" for text in texts]
        sizes = np.array([len(text) + 1 for text in prefixed], np.int64)
        text_ends = np.cumsum(sizes) - 1
        # The space marker has no symbol id here, so using it as a separator prevents merges across texts.
        codepoints = np.frombuffer(
            "".join(text + _SPACE_MARK for text in prefixed).encode("utf-32-le"),
            np.uint32,
        )
        symbols = self._character_ids.take(codepoints, mode="clip")
        positions = np.arange(len(codepoints), dtype=np.int32)
        salts = np.repeat(mix64(keys).view(np.int64), sizes) + (
            concat_ranges(np.zeros_like(sizes), sizes) << _PIECE_BITS
        )
        linked_list = _SymbolLinkedList(
            symbols,
            positions + 1,
            positions - 1,
            salts,
            np.uint64(min(int(dropout * 2**64), 2**64 - 1)),
        )

        alphabet_idx = self._alphabet.take(symbols)
        candidates = self._first_merges.take(
            alphabet_idx[:-1] * len(self._first_merges) + alphabet_idx[1:]
        )
        word_ends = np.flatnonzero(candidates > _NO_MERGE)
        lengths = np.diff(word_ends, prepend=-1)
        starts = word_ends + 1 - lengths
        for prev_width, width in zip((1, *_WORD_WIDTHS), _WORD_WIDTHS):
            words = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            boundaries = np.minimum(
                starts[words] + np.arange(width)[:, None], word_ends[words]
            )
            self._merge_in_step(linked_list, starts[words], candidates.take(boundaries))
        for start, length in zip(
            starts[lengths > _WORD_WIDTHS[-1]], lengths[lengths > _WORD_WIDTHS[-1]]
        ):
            self._merge_by_heap(linked_list, int(start), int(length))

        symbols[text_ends] = _MERGED_AWAY
        return self._spell_out(symbols, codepoints, text_ends)

    def _merge_in_step(
        self, linked_list: _SymbolLinkedList, starts: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Apply vectorised merges to short words, one per column, trying one candidate per word in each iteration."""
        width, n_words = candidates.shape
        candidates |= np.arange(width)[:, None] << _PIECE_BITS
        flat_candidates = candidates.reshape(-1)
        while len(
            active_words := np.flatnonzero((best := candidates.min(axis=0)) < _NO_MERGE)
        ):
            best = best.take(active_words)
            position, piece = best >> _PIECE_BITS & _PLACE_MASK, best & _PIECE_MASK
            left, flat_idx = (
                starts.take(active_words) + position,
                position * n_words + active_words,
            )
            right = linked_list.following.take(left).astype(np.int64)
            flat_candidates[flat_idx] = _NO_MERGE
            allowed = np.flatnonzero(linked_list.allows(right, piece))
            position, piece, left, right, flat_idx = (
                values.take(allowed)
                for values in (position, piece, left, right, flat_idx)
            )

            next_idx = linked_list.following.take(right).astype(np.int64)
            linked_list.symbols[left], linked_list.symbols[right] = piece, _MERGED_AWAY
            linked_list.following[left], linked_list.preceding[next_idx] = (
                next_idx,
                left,
            )
            flat_candidates[flat_idx + (right - left) * n_words] = _NO_MERGE
            flat_candidates[flat_idx] = (
                self._merges[piece << _PIECE_BITS | linked_list.symbols.take(next_idx)]
                | position << _PIECE_BITS
            )

            non_initial = np.flatnonzero(position)
            position, piece, left, flat_idx = (
                values.take(non_initial) for values in (position, piece, left, flat_idx)
            )
            prev_idx = linked_list.preceding.take(left).astype(np.int64)
            entries = self._merges[
                linked_list.symbols.take(prev_idx).astype(np.int64) << _PIECE_BITS
                | piece
            ]
            flat_candidates[flat_idx + (prev_idx - left) * n_words] = (
                entries | position + prev_idx - left << _PIECE_BITS
            )

    def _merge_by_heap(
        self, linked_list: _SymbolLinkedList, start: int, length: int
    ) -> None:
        """Apply merges to one long word using a heap, in O(n log n) time and the same order as ``_merge_in_step``."""
        symbols = [*linked_list.symbols[start : start + length].tolist(), self.size]
        next_idx = list(range(1, length + 2))
        prev_idx = list(range(-1, length))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << _PIECE_BITS | symbols[right]
            if (entry := self._merge_entries.get(pair)) is not None:
                heapq.heappush(
                    heap, (entry >> _PIECE_BITS, left, right, pair, entry & _PIECE_MASK)
                )

        for position in range(length - 1):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, pair, piece = heapq.heappop(heap)
            if (
                symbols[left] << _PIECE_BITS | symbols[right] == pair
                and linked_list.allows([start + right], piece)[0]
            ):
                symbols[left], symbols[right] = piece, _MERGED_AWAY
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        linked_list.symbols[start : start + length] = symbols[:-1]

    def _spell_out(
        self, symbols: np.ndarray, codepoints: np.ndarray, text_ends: np.ndarray
    ) -> pa.ListArray:
        """Return each text's final piece ids, using UTF-8 byte fallback for out-of-vocabulary characters."""
        remaining_idx = np.flatnonzero(symbols != _MERGED_AWAY)
        ids = symbols.take(remaining_idx)
        oov_idx = np.flatnonzero(ids == self.size)
        oov_codepoints = codepoints[remaining_idx[oov_idx]]
        widths = np.ones(len(ids), np.int64)
        widths[oov_idx] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_codepoints, "right"
        )
        ids = np.repeat(ids, widths)
        ids[ids == self.size] = self._byte_ids[
            np.frombuffer(
                oov_codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        offsets = sizes_to_offsets(widths)[
            np.searchsorted(remaining_idx, np.append(0, text_ends))
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null, special and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = Texts.of(
            self._surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= self.size)))
        )
        offsets = pieces.offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        data = pieces.data.tobytes()
        return [
            data[start:end].decode(errors="replace").removeprefix(self._prefix)
            for start, end in zip(offsets, offsets[1:])
        ]
