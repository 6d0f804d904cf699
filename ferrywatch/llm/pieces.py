"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding.

Standard BPE always splits a word into the same pieces. With dropout, each candidate merge is skipped
with a fixed probability, so a model sees many segmentations of each word during training. The decision
uses a hash of the seed, document id, position and piece instead of an RNG, so ids are deterministic across
task retries and repartitioning. Use a different seed for each epoch. No shuffle is needed.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.llm.arrays import slice_by_size
from ferrywatch.llm.piece_model import PieceModel
from ferrywatch.llm.tasks import Columns, map_blocks, map_partitions

MODEL_NAME = "piece_bpe_32k.model"

# Merging accesses several arrays per character and is fastest when they fit in the CPU cache.
_BLOCK_SIZE = 2**19


def resolve_tokenizer_file(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path to ``default_name`` under ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def encode_pieces(
    docs: DataFrame, model_file: str | None = None, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each text, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` (a round-trip check).

    A ``dropout`` of 0 is standard BPE, and 1 yields single characters. Ties in merge rank go to the leftmost
    pair. A null or empty text has no pieces, and there is no limit on text or word length. All rows are
    preserved: duplicates get identical ids, and a null id is hashed like any other. Other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout is a probability, not {dropout}")
    model = docs.sparkSession.sparkContext.broadcast(
        PieceModel(resolve_tokenizer_file(model_file, MODEL_NAME))
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        ids = model.value.encode(texts, batch["key"].to_numpy(), dropout)
        lossless = [
            text == decoded for text, decoded in zip(texts, model.value.decode(ids))
        ]
        return batch["doc_id"], ids, ids.value_lengths(), lossless

    doc_id = F.col("doc_id").cast("long")
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    input_df = docs.select(
        doc_id, F.xxhash64(F.lit(seed), doc_id).alias("key"), text.alias("text")
    )
    return map_blocks(
        input_df,
        encode_batch,
        "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean",
        _BLOCK_SIZE,
    )


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    A null or empty list yields an empty string. Null, special and out-of-range ids are skipped, and
    invalid UTF-8 becomes U+FFFD. All rows are preserved, and other columns are ignored.
    """
    model = encoded.sparkSession.sparkContext.broadcast(
        PieceModel(resolve_tokenizer_file(model_file, MODEL_NAME))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["piece_ids"].value_lengths().fill_null(0).to_numpy(), _BLOCK_SIZE
            ):
                yield batch["doc_id"][row_slice], model.value.decode(
                    batch["piece_ids"][row_slice]
                )

    return map_partitions(
        encoded.select(F.col("doc_id").cast("long"), "piece_ids"),
        decode_partition,
        "doc_id long, text string",
    )
