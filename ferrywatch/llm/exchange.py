"""A packed shuffle for large numbers of small records, such as one per shingle in a corpus.

Spark's per-row overhead would be several times the size of a record. Instead, each block of texts emits
one row per bucket, containing that bucket's records as packed fixed-width integers, and Spark shuffles those.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.llm.arrays import mix64, runs, sort_with_indices
from ferrywatch.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    map_groups,
    iter_text_blocks,
)
from ferrywatch.llm.texts import Texts

PACKED_SCHEMA = "bucket long, records binary"

_RECORDS_PER_BUCKET = 2**19
_BUCKET_CAPACITY = 4 * _RECORDS_PER_BUCKET
_BLOCK_HOT_KEY_THRESHOLD = 32
_FLAG = np.uint64(1)

Fields = Sequence[np.ndarray]


def required_byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store integers from 0 to ``max_value``."""
    return max(1, (max_value.bit_length() + 7) // 8)


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map 64-bit hashes to bucket ids, preserving order."""
    return (((hashes >> 32) * np.uint64(buckets)) >> 32).view(np.int64)


@dataclass(frozen=True)
class Corpus:
    """Documents with one ``text`` per ``doc_id``, plus the statistics used to size their shuffle."""

    docs: DataFrame
    least_id: int
    id_bytes: int
    total_bytes: int
    longest: int

    @classmethod
    def measure(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus with statistics: drop null ids, treat null text as empty and keep the max text per id."""
        df = docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        ).dropna()
        sizes = df.groupBy("doc_id").agg(
            F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("size")
        )
        stats = sizes.agg(
            F.max("rows"),
            F.min("doc_id"),
            F.max("doc_id"),
            F.sum("size"),
            F.max("size"),
        ).first()
        max_rows_per_id, min_id, max_id, total_bytes, max_text_bytes = (
            value or 0 for value in stats
        )
        if max_rows_per_id > 1:
            df = df.groupBy("doc_id").agg(F.max("text").alias("text"))
        return cls(
            df,
            min_id,
            required_byte_width(max_id - min_id),
            total_bytes,
            max_text_bytes,
        )

    def buckets_for(self, n_records: int) -> int:
        """Return a bucket count large enough to keep buckets small and use every core."""
        return max(
            self.docs.sparkSession.sparkContext.defaultParallelism,
            -(-n_records // _RECORDS_PER_BUCKET),
        )


@dataclass(frozen=True)
class RecordLayout:
    """The byte widths of a record's fields. Each field stores that many low-order bytes of a 64-bit integer."""

    widths: tuple[int, ...]

    @property
    def _record(self) -> np.dtype:
        return np.dtype(
            [(str(index), f"V{width}") for index, width in enumerate(self.widths)]
        )

    def pack(self, buckets: np.ndarray, fields: Fields) -> Columns:
        """Pack records into ``PACKED_SCHEMA`` rows, one per non-empty bucket."""
        sorted_buckets, order = sort_with_indices(buckets.view(np.uint64) << 32)
        records = np.empty(len(order), self._record)
        for index, (field, width) in enumerate(zip(fields, self.widths)):
            records[str(index)] = np.ndarray(
                len(order), f"V{width}", field.take(order), strides=8
            )
        starts, _ = runs(sorted_buckets)
        offsets = np.append(starts, len(order)) * records.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
        return buckets[order[starts]], pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        )

    def unpack(self, batches: Sequence[pa.RecordBatch]) -> Fields:
        """Unpack all records into one unsigned integer array per field."""
        records = np.concatenate(
            [Texts.of(batch["records"]).data for batch in batches]
        ).view(self._record)
        fields = [np.zeros(len(records), np.uint64) for _ in self.widths]
        for index, (field, width) in enumerate(zip(fields, self.widths)):
            np.ndarray(len(records), f"V{width}", field, strides=8)[:] = records[
                str(index)
            ]
        return fields


@dataclass(frozen=True)
class KeyGroups:
    """Records sorted and grouped by key. Group ``i`` is the ``sizes[i]`` records starting at ``starts[i]``.

    A group contains all records for its key unless ``crowded`` marks it as a hot key. A hot key's
    records are split across many groups, all of which are flagged.
    """

    keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    crowded: np.ndarray
    fields: Fields

    @classmethod
    def of(
        cls, layout: RecordLayout, batches: Sequence[pa.RecordBatch], all_crowded: bool
    ) -> "KeyGroups":
        """Group packed records by their first field, whose lowest bit is the hot-key flag."""
        flagged_keys, *fields = layout.unpack(batches)
        unused_bits = 64 - 8 * layout.widths[0]
        sorted_keys, order = sort_with_indices(flagged_keys << unused_bits)
        sorted_keys >>= unused_bits
        starts, sizes = runs(sorted_keys | _FLAG)
        is_hot = (sorted_keys[starts + sizes - 1] & _FLAG).astype(bool) | all_crowded
        return cls(
            sorted_keys[starts] | _FLAG,
            starts,
            sizes,
            is_hot,
            [field[order].view(np.int64) for field in fields],
        )


def group_by_key(
    corpus: Corpus,
    map_fn: Callable[[pa.RecordBatch], Fields],
    layout: RecordLayout,
    expected_records: int,
    reduce_fn: Callable[[KeyGroups], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle records by key and apply ``reduce_fn`` to the resulting groups.

    ``map_fn`` converts a block of documents into record fields, sorted by the first field, a 64-bit hash.

    Hot keys are salted to avoid skew. When a key is frequent within a block, its records are spread across
    all buckets, and one marker record goes to the key's original bucket to flag it as hot (``crowded``).
    A bucket that still overflows is streamed in chunks, with all of its keys treated as hot.
    """
    buckets = corpus.buckets_for(expected_records)
    hot_threshold = min(
        _BLOCK_HOT_KEY_THRESHOLD,
        max(2, _BUCKET_CAPACITY * BLOCK_BYTES // (corpus.total_bytes + 1)),
    )
    capacity_bytes = _BUCKET_CAPACITY * sum(layout.widths)

    def partition_block(block: pa.RecordBatch) -> Columns:
        keys, *fields = map_fn(block)
        keys = keys & ~_FLAG
        starts, sizes = runs(keys)
        hot_indices = np.flatnonzero(np.repeat(sizes >= hot_threshold, sizes))
        markers = starts[sizes >= hot_threshold]
        partition_keys = keys.copy()
        partition_keys[hot_indices] = mix64(
            keys[hot_indices] + hot_indices.view(np.uint64)
        )
        partition_keys[markers] = keys[markers]
        keys[hot_indices] |= _FLAG
        return layout.pack(hash_to_bucket(partition_keys, buckets), [keys, *fields])

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered, buffered_bytes = [], 0
        for batch in batches:
            buffered.append(batch)
            buffered_bytes += len(Texts.of(batch["records"]).data)
            if buffered_bytes > capacity_bytes:
                break
        else:
            yield reduce_fn(KeyGroups.of(layout, buffered, all_crowded=False))
            return
        for chunk in iter_text_blocks(chain(buffered, batches), column="records"):
            yield reduce_fn(KeyGroups.of(layout, [chunk], all_crowded=True))

    # Hot-key detection depends on block boundaries, so sort to keep them deterministic across task retries.
    packed = map_blocks(
        corpus.docs.sortWithinPartitions("doc_id"), partition_block, PACKED_SCHEMA
    )
    return map_groups(packed, "bucket", reduce_bucket, schema)
