"""Score documents by masked pseudo-likelihood: how well each word is predicted from its left and right context.

The model is trained on the entire corpus that it scores. Words are counted across all documents, then
the network (see ``window_network``) is trained in rounds with parameter averaging: each partition starts
from the broadcast parameters and trains on its share of the round's documents, and Spark averages the results.

Counts are stored for every word. The most frequent words' counts are broadcast with the network; the
remaining long-tail counts stay in a table that is joined during scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.llm.arrays import GOLDEN_RATIO_64, VectorizedHashMap, sizes_to_offsets
from ferrywatch.llm.staging import keep, staging
from ferrywatch.llm.tasks import Columns, map_blocks, map_partitions, iter_text_blocks
from ferrywatch.llm.texts import Texts, Words
from ferrywatch.llm.window_network import (
    NUM_OUTPUT_CLASSES,
    INPUT_VOCAB_SIZE,
    CONTEXT_OFFSETS,
    WindowNetwork,
)
from ferrywatch.operators.relational import skew_aware_join

# The number of words whose counts are broadcast rather than joined.
VOCABULARY_SIZE = 2**17

# Round boundaries within an epoch, as fractions of the documents. Parameter averaging works best from a warm start.
_ROUND_BOUNDS = (0, 1 / 16, 1 / 4, 1)
_BATCH_WORDS = 4096
_ROW_WIDTH = 32
_ENDING_BITS = 11
_EDGE_INPUT = INPUT_VOCAB_SIZE - 2**_ENDING_BITS - 1
_COUNT_BYTES = 2**23
_TAIL_CELL = NUM_OUTPUT_CLASSES - 1


class Vocabulary:
    """Maps every word, however rare, to an input id and an output class of the network.

    Frequent words get a dedicated input id and class. Rarer words split a class's probability in proportion
    to their counts, and share an input id with words that have the same suffix. Tail words share the last
    class, which reserves one extra count for unseen words.
    """

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, total_words: int
    ) -> None:
        """``hashes`` and ``counts`` describe the most frequent words, in descending order of count."""
        self._ranks = VectorizedHashMap(
            hashes, np.arange(len(hashes), dtype=np.int32), len(hashes)
        )
        cum_mass = (NUM_OUTPUT_CLASSES - 1) * sizes_to_offsets(
            np.sqrt(counts).astype(np.int64)
        )
        classes = np.unique(
            cum_mass[:-1] // max(1, cum_mass[-1] // (NUM_OUTPUT_CLASSES - 1)),
            return_inverse=True,
        )[1]
        self._cells = np.append(classes, _TAIL_CELL).astype(np.int16)
        self.cell_counts = np.bincount(
            self._cells, np.append(counts, total_words - counts.sum() + 1)
        )
        self._log_shares = np.log(np.append(counts, 1) / self.cell_counts[self._cells])

    def examples(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's context input ids, output class, and log probability within that class.

        For a tail word, the probability is that of a single occurrence and must still be multiplied by its count.
        """
        ranks = self._ranks[words.hashes]
        widths = np.minimum(words.lengths, 3)
        suffix_ids = (
            words.read(words.starts + words.lengths - widths, widths) * GOLDEN_RATIO_64
            >> 64 - _ENDING_BITS
        )
        padding = max(CONTEXT_OFFSETS)
        positions = np.arange(len(words)) + padding * (words.text_of + 1)
        input_ids = np.full(
            len(words) + padding * len(words.offsets), _EDGE_INPUT, np.int16
        )
        is_frequent = ranks < min(_EDGE_INPUT, len(self._cells) - 1)
        input_ids[positions] = np.where(
            is_frequent, ranks, _EDGE_INPUT + 1 + suffix_ids.view(np.int64)
        )
        contexts = np.stack(
            [input_ids.take(positions + offset) for offset in CONTEXT_OFFSETS], axis=1
        )
        return contexts, self._cells.take(ranks), self._log_shares.take(ranks)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """The vocabulary, the network parameters, and a materialized table of every ``word`` hash with its ``count``."""

    vocabulary: Vocabulary
    parameters: np.ndarray
    word_counts: DataFrame


def _count_words(docs: DataFrame) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> Columns:
        return np.unique(
            Texts.of(block["text"]).bare_words().hashes.view(np.int64),
            return_counts=True,
        )

    partial_counts = map_blocks(
        docs.select("text"), count_block, "word long, count long", _COUNT_BYTES
    )
    return keep(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def _build_vocabulary(word_counts: DataFrame, vocabulary_size: int) -> Vocabulary:
    # Prefilter by log2 frequency band so that the top-k sort reads only slightly more words than it returns.
    banded = word_counts.withColumn("band", F.floor(F.log2("count")))
    histogram = sorted(
        banded.groupBy("band").agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    bands, band_sizes, occurrences = np.array(histogram, np.int64).reshape(-1, 3).T
    min_band = int(bands[np.cumsum(band_sizes) >= vocabulary_size].max(initial=0))
    top_k = (
        banded.filter(F.col("band") >= min_band)
        .orderBy(F.desc("count"), "word")
        .limit(vocabulary_size)
        .toArrow()
    )
    return Vocabulary(
        top_k["word"].to_numpy(), top_k["count"].to_numpy(), occurrences.sum()
    )


def _split_batches(indices: np.ndarray) -> list[np.ndarray]:
    return (
        np.array_split(indices, -(-len(indices) // _BATCH_WORDS))
        if len(indices)
        else []
    )


def _train_round(
    texts: DataFrame, model: MaskedLanguageModel, seed: int
) -> MaskedLanguageModel:
    """Train one model replica per partition and apply the mean parameter delta, weighted by word count."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.parameters)
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary, parameters = broadcast_model.value
        network = WindowNetwork(parameters)
        rng = np.random.default_rng(seed)
        num_words = 0
        for block in iter_text_blocks(batches):
            contexts, classes, _ = vocabulary.examples(
                Texts.of(block["text"]).bare_words()
            )
            for batch_idx in _split_batches(rng.permutation(len(classes))):
                network.learn(contexts.take(batch_idx, axis=0), classes[batch_idx])
            num_words += len(classes)
        if num_words:
            weighted_delta = (num_words * (network.flat - parameters)).reshape(
                -1, _ROW_WIDTH
            )
            yield np.arange(len(weighted_delta)), np.full(
                len(weighted_delta), num_words
            ), *weighted_delta.T

    delta_cols = [f"change_{i}" for i in range(_ROW_WIDTH)]
    deltas = map_partitions(
        texts,
        train,
        ", ".join(["row long, words long", *(f"{col} float" for col in delta_cols)]),
    )
    mean_deltas = deltas.groupBy("row").agg(
        *((F.sum(col) / F.sum("words")).alias(col) for col in delta_cols)
    )
    delta_table = mean_deltas.toArrow().sort_by("row")
    broadcast_model.unpersist()
    if not len(delta_table):
        return model
    delta = np.stack(
        [delta_table[col].to_numpy() for col in delta_cols], axis=1
    ).reshape(-1)
    return replace(model, parameters=model.parameters + delta.astype(np.float32))


def fit_masked_model(
    docs: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Train on every word in the ``text`` column once per epoch. Empty input produces an empty vocabulary.

    The parameters depend on how the input is partitioned, so only compare scores from the same model.
    """
    word_counts = _count_words(docs)
    vocabulary = _build_vocabulary(word_counts, vocabulary_size)
    model = MaskedLanguageModel(
        vocabulary,
        WindowNetwork.untrained(vocabulary.cell_counts, seed).flat,
        word_counts,
    )
    for epoch in range(epochs):
        split_key = (
            F.pmod(F.xxhash64(F.lit(seed + epoch), "doc_id"), F.lit(2**16)) / 2**16
        )
        for lo, hi in pairwise(_ROUND_BOUNDS):
            model = _train_round(
                docs.filter((split_key >= lo) & (split_key < hi)).select("text"),
                model,
                seed + epoch,
            )
    return model


def _sum_tail_log_counts(scores: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Sum the log counts of the ``tail`` words for each ``row``. Singleton and unseen words contribute 0."""
    tail_words = scores.select("row", F.explode("tail").alias("word"))
    tail_counts = skew_aware_join(
        tail_words, word_counts.filter("count > 1"), ["word"], "inner"
    )
    return tail_counts.groupBy("row").agg(F.sum(F.log("count")).alias("log_counts"))


def score_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Score each document's full text, returning ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity``.

    The log-likelihood is the sum of each word's natural log probability given the two words on either
    side. A text that is null or has no words gets a log-likelihood of 0 and a null perplexity. All rows are
    returned, including duplicates and rows with a null id; identical texts score the same up to
    rounding. Unseen words are treated as having a count of 1. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.parameters)
    )

    def score_block(block: pa.RecordBatch) -> Columns:
        vocabulary, parameters = broadcast_model.value
        words = Texts.of(block["text"]).bare_words()
        network = WindowNetwork(parameters)
        contexts, classes, in_class_log_probs = vocabulary.examples(words)
        log_probs = network.log_probabilities(contexts, classes) + in_class_log_probs
        in_tail = np.flatnonzero(classes == _TAIL_CELL)
        tails = pa.ListArray.from_arrays(
            np.searchsorted(in_tail, words.offsets),
            words.hashes[in_tail].view(np.int64),
        )
        return (
            block["doc_id"],
            words.counts,
            np.bincount(words.text_of, log_probs, len(block)),
            tails,
        )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    scored = map_blocks(
        texts,
        score_block,
        "doc_id long, n_tokens long, log_likelihood double, tail array<long>",
    )
    with staging(docs.sparkSession, "likelihoods") as stage:
        # doc_id may be duplicated or null, so add a surrogate key. Materialize it so both sides of the join agree.
        partial_scores = stage(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        joined = partial_scores.join(
            _sum_tail_log_counts(partial_scores, model.word_counts), "row", "left"
        )
        total_log_likelihood = F.col("log_likelihood") + F.coalesce(
            "log_counts", F.lit(0.0)
        )
        scores = keep(
            joined.select(
                "doc_id", "n_tokens", total_log_likelihood.alias("log_likelihood")
            )
        )
    broadcast_model.unpersist()
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_likelihood"), "n_tokens"))
    )
