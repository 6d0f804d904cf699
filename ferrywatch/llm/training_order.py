"""Materialise a corpus as token ids in training order.

The documents' tokens are concatenated into one stream, which is split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a global slot, and each range of slots maps to one partition and one
shard (see ``token_shards``). The trainer can then read sequentially and still get globally shuffled data.

The output bytes depend on the rows, the vocabulary and the settings, not on the cluster or the partitioning.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from ferrywatch.llm.byte_pairs import BytePairTokenizer
from ferrywatch.llm.feistel import FeistelPermutation
from ferrywatch.llm.pieces import resolve_tokenizer_file
from ferrywatch.llm.staging import staging, write_table
from ferrywatch.llm.tasks import Columns, map_blocks, map_partitions
from ferrywatch.llm.texts import Texts
from ferrywatch.llm.token_shards import (
    COMPLETE_NOTE,
    LAYOUT_NOTE,
    ShardLayout,
    shard_name,
    write_shard,
)
from ferrywatch.sources.filesystem import Folder

RANKS_FILE_NAME = "byte_bpe_multi_50k.tiktoken"
MANIFEST_SCHEMA = "shard long, file string, first_slot long, n_sequences long, n_tokens long, n_bytes long, sha256 string"

# Offsets are summed over at most 2**_SECTION_BITS sections, which bounds the data collected and broadcast.
_SECTION_BITS = 16
_ENCODE_BYTES = 2**23


@dataclass(frozen=True)
class ShardSettings:
    """Shard dimensions and shuffle seed. Shards are written in ``waves``, each with its own Spark shuffle."""

    sequence_length: int = 2048
    shard_sequences: int = 8192
    seed: int = 0
    waves: int = 3


def _tokenize_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, seed: int
) -> DataFrame:
    """Return each document's ``tokens`` as bytes, with ``lot``, the hash used as its sort key in the stream."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_block(block: pa.RecordBatch) -> Columns:
        token_ids, offsets = broadcast_tokenizer.value.encode(Texts.of(block["text"]))
        buffers = [
            None,
            pa.py_buffer(offsets * token_ids.itemsize),
            pa.py_buffer(token_ids),
        ]
        return (
            block["lot"],
            np.diff(offsets),
            pa.Array.from_buffers(pa.large_binary(), len(block), buffers),
        )

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    keyed_docs = docs.select(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text).alias("lot"),
        text.alias("text"),
    )
    return map_blocks(
        keyed_docs,
        encode_block,
        "lot long, n_tokens long, tokens binary",
        _ENCODE_BYTES,
    )


def _with_section_offsets(tokenized_docs: DataFrame) -> DataFrame:
    """Add each document's token offset within its section. Sections are contiguous ranges of the ``lot`` sort key."""
    cumulative_window = (
        Window.partitionBy("section")
        .orderBy("lot", "tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return tokenized_docs.withColumn(
        "section", F.shiftright("lot", 64 - _SECTION_BITS)
    ).select(
        "section",
        (F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")).alias("start"),
        "n_tokens",
        F.xxhash64("lot", "tokens").alias("checksum"),
        "tokens",
    )


def _assign_stream_offsets(sectioned_docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with global stream offsets, and the total token count."""
    section_totals = (
        sectioned_docs.groupBy("section")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("section")
    )
    offsets = sizes_to_offsets(section_totals["n_tokens"].to_numpy())
    sections = sectioned_docs.sparkSession.createDataFrame(
        pa.table({"section": section_totals["section"], "origin": offsets[:-1]})
    )
    stream = sectioned_docs.join(F.broadcast(sections), "section").withColumn(
        "start", F.col("start") + F.col("origin")
    )
    return stream, int(offsets[-1])


def _split_at_sequence_boundaries(
    stream: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and return the fragments in ``shards``, with their shard and offset."""
    permutation = FeistelPermutation(layout.sequences, layout.seed)
    seq_len = layout.sequence_length
    bytes_per_token = np.dtype(layout.dtype).itemsize

    def split_batch(batch: pa.RecordBatch) -> Columns:
        starts = batch["start"].to_numpy()
        tokens = Texts.of(batch["tokens"])
        ends = starts + np.diff(tokens.offsets) // bytes_per_token
        fragment_counts = (ends - 1) // seq_len - starts // seq_len + 1
        row, sequence = segment_ids(fragment_counts), concat_ranges(
            starts // seq_len, fragment_counts
        )
        shard, local_slot = np.divmod(
            permutation.slots_of(sequence), layout.shard_sequences
        )
        in_wave = (shard >= shards.start) & (shard < shards.stop)
        row, sequence, shard, local_slot = (
            values[in_wave] for values in (row, sequence, shard, local_slot)
        )
        bounds = np.clip(
            [sequence * seq_len, (sequence + 1) * seq_len], starts[row], ends[row]
        )
        fragments = [
            tokens.data[start:end].tobytes()
            for start, end in zip(
                *tokens.offsets[row] + (bounds - starts[row]) * bytes_per_token
            )
        ]
        return shard, local_slot * seq_len + bounds[0] % seq_len, fragments

    return map_partitions(
        stream.select("start", "tokens"),
        partial(map, split_batch),
        "shard int, place long, tokens binary",
    )


def _assemble_and_write_shard(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, folder: str
) -> Iterator[Columns]:
    """Write one partition as a shard, copying each fragment directly to its offset to avoid a sort."""
    token_ids = np.full(
        layout.shard_sequences * layout.sequence_length, layout.pad_id, layout.dtype
    )
    n_tokens = 0
    for batch in batches:
        shard = batch["shard"][0].as_py()
        for offset, tokens in zip(batch["place"].to_pylist(), batch["tokens"]):
            fragment = np.frombuffer(tokens.as_buffer(), layout.dtype)
            token_ids[offset : offset + len(fragment)] = fragment
            n_tokens += len(fragment)
    if n_tokens:
        slots = layout.slots_in(shard)
        digest = write_shard(
            folder, shard, token_ids[: len(slots) * layout.sequence_length]
        )
        yield zip(
            [
                shard,
                shard_name(shard),
                slots.start,
                len(slots),
                n_tokens,
                len(slots) * layout.stride,
                digest,
            ]
        )


def _write_shard_range(
    stream: DataFrame, layout: ShardLayout, shards: range, target: Folder
) -> str:
    """Write a range of shards, one per partition, unless an earlier run already did. Return the manifest name."""

    def write_wave() -> dict[str, str]:
        manifest_name = f"manifests/{uuid.uuid4().hex}"
        fragments = _split_at_sequence_boundaries(
            stream, layout, shards
        ).repartitionById(len(shards), "shard")
        manifest = map_partitions(
            fragments,
            partial(_assemble_and_write_shard, layout=layout, folder=target.uri),
            MANIFEST_SCHEMA,
        )
        write_table(manifest, target / manifest_name)
        return {"manifest": manifest_name}

    return target.settle_note(f"waves/{shards.start}-{shards.stop}.json", write_wave)[
        "manifest"
    ]


def write_training_order(
    docs: DataFrame,
    folder: str,
    ranks_file: str | None = None,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Write the shards to a folder that PyArrow can access from every executor, and return their manifest.

    Every row is encoded in full and terminated with the end token, so a null or empty text yields only that
    token. Duplicate rows and null ids are encoded like any other, other columns are ignored, and empty input
    produces no shards. The last sequence is padded. Rerunning after an interruption skips completed waves;
    a folder written with different tokens or settings raises ``FileExistsError``.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    tokenizer = BytePairTokenizer(resolve_tokenizer_file(ranks_file, RANKS_FILE_NAME))
    with staging(spark, "training-order") as stage:
        sectioned_docs = stage(
            _with_section_offsets(_tokenize_documents(docs, tokenizer, settings.seed))
        )
        stream, n_tokens = _assign_stream_offsets(sectioned_docs)
        layout = ShardLayout(
            sequences=-(-n_tokens // settings.sequence_length),
            sequence_length=settings.sequence_length,
            shard_sequences=settings.shard_sequences,
            dtype=tokenizer.dtype.str,
            end_id=tokenizer.end_id,
            pad_id=tokenizer.pad_id,
            seed=settings.seed,
            corpus=str(
                sectioned_docs.agg(
                    F.sum(F.col("checksum").cast("decimal(38)"))
                ).first()[0]
            ),
        )
        if target.settle_note(LAYOUT_NOTE, lambda: asdict(layout)) != asdict(layout):
            raise FileExistsError(
                f"{folder} holds shards of other documents or settings"
            )

        shards_per_wave = max(1, -(-layout.shards // settings.waves))
        shard_ranges = [
            range(layout.shards)[start : start + shards_per_wave]
            for start in range(0, layout.shards, shards_per_wave)
        ]
        manifests = [
            _write_shard_range(stream, layout, shards, target)
            for shards in shard_ranges
        ]
    target.settle_note(COMPLETE_NOTE, lambda: {"manifests": manifests})
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        *(target / name for name in manifests)
    )
