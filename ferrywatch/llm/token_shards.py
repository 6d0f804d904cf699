"""File format, writer and readers for token shards materialised in training order.

A directory contains ``layout.json`` and shards of little-endian token ids. Sequences have a fixed length, so
slot (global sequence index) ``s`` is in shard ``s // shard_sequences`` at a directly computable byte offset,
and a trainer only needs to checkpoint the next slot. The ``complete.json`` success marker is written last.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem, FileType

LAYOUT_NOTE = "layout.json"
COMPLETE_NOTE = "complete.json"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot. ``corpus`` is a token checksum that identifies the dataset."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    pad_id: int
    seed: int
    corpus: str

    @property
    def shards(self) -> int:
        """The number of shards; only the last may be partial."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots_in(self, shard_id: int) -> range:
        """Return the range of slots stored in a shard."""
        return range(
            shard_id * self.shard_sequences,
            min((shard_id + 1) * self.shard_sequences, self.sequences),
        )


def shard_name(shard_id: int) -> str:
    """Return a shard's file name."""
    return f"shard-{shard_id:08d}.bin"


def write_shard(folder: str, shard_id: int, sequences: np.ndarray) -> str:
    """Write a shard and return its SHA-256. Renaming a completed temp file makes task retries idempotent."""
    filesystem, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(sequences.data)
    filesystem.move(temp_path, f"{path}/{shard_name(shard_id)}")
    return hashlib.sha256(sequences.data).hexdigest()


def read_layout(folder: str) -> ShardLayout:
    """Read the layout of a completed shard directory, given as a URI or an absolute path."""
    filesystem, path = FileSystem.from_uri(folder)
    if filesystem.get_file_info(f"{path}/{COMPLETE_NOTE}").type == FileType.NotFound:
        raise FileNotFoundError(f"{folder} holds no finished shards")
    with filesystem.open_input_stream(f"{path}/{LAYOUT_NOTE}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, seeking to ``first_slot`` and then reading sequentially."""
    layout, (filesystem, path) = read_layout(folder), FileSystem.from_uri(folder)
    for shard_id in range(first_slot // layout.shard_sequences, layout.shards):
        slots = layout.slots_in(shard_id)
        num_skipped = min(len(slots), max(0, first_slot - slots.start))
        with filesystem.open_input_file(f"{path}/{shard_name(shard_id)}") as file:
            file.seek(num_skipped * layout.stride)
            for _ in slots[num_skipped:]:
                yield np.frombuffer(file.read(layout.stride), layout.dtype)
