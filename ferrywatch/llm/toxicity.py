"""Toxicity scoring: a linear-chain CRF tags toxic spans, and its marginals are aggregated into a document score.

The CRF is trained on labelled tokens. Token labels come from annotated spans where available, and are
otherwise derived from the document labels (see ``token_labels``). Training uses a bounded sample of
the labelled documents; scoring processes every word of every text and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywatch.llm.arrays import mix64, sizes_to_offsets, runs
from ferrywatch.llm.crf import (
    hash_word_forms,
    ChainCrf,
    compute_feature_indices,
    sequence_start_mask,
)
from ferrywatch.llm.staging import staging
from ferrywatch.llm.tasks import (
    Columns,
    group_records_by_text,
    map_blocks,
    make_text_udf,
)
from ferrywatch.llm.texts import Texts, Words
from ferrywatch.llm.token_labels import label_tokens

THRESHOLD = 0.3
MAX_DOCUMENTS = 20_000
MAX_SEQUENCES = 24_000

_WORDS_PER_SEQUENCE = 16
_RIDGE_PENALTY = 0.1
_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibration_features(
    words: Words, marginals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum marginal and its calibration features: intercept, toxic mass and length.

    The mass is a sum of squares, so the small marginals of a long non-toxic text contribute almost nothing.
    """
    max_marginal, toxic_mass = np.zeros((2, len(words.counts)))
    has_words = words.counts > 0
    max_marginal[has_words] = np.maximum.reduceat(
        marginals, words.offsets[:-1][has_words]
    )
    toxic_mass[has_words] = np.add.reduceat(marginals**2, words.offsets[:-1][has_words])
    return max_marginal, np.stack(
        [np.ones_like(toxic_mass), np.log1p(toxic_mass), np.log1p(words.counts / 1000)],
        axis=1,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as its maximum word marginal times the calibrated probability of a toxic label."""

    tagger: ChainCrf
    calibration: np.ndarray

    def judge(self, texts: Texts) -> pa.Array:
        """Return each text's score and its spans of consecutive words with a toxic probability of at least 0.5."""
        words = texts.bare_words()
        marginals = self.tagger.marginals(
            compute_feature_indices(words), sequence_start_mask(words)
        ).astype(np.float64)
        max_marginal, features = _calibration_features(words, marginals)

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        starts, sizes = runs(
            toxic_indices - np.arange(len(toxic_indices)), words.text_of[toxic_indices]
        )
        first_words = toxic_indices[starts]
        last_words = toxic_indices[starts + sizes - 1]
        text_indices = words.text_of[first_words]
        spans = group_records_by_text(
            text_indices,
            len(texts),
            start=texts.char_offsets(text_indices, words.starts[first_words]),
            end=texts.char_offsets(
                text_indices, words.starts[last_words] + words.lengths[last_words]
            ),
            probability=np.maximum.reduceat(marginals[toxic_indices], starts).round(6),
        )
        scores = max_marginal * _sigmoid(features @ self.calibration)
        return pa.StructArray.from_arrays([scores.round(6), spans], ["score", "spans"])

    def verdict(self, spark: SparkSession) -> Column:
        """Return a struct column that applies ``judge`` to ``text``. The broadcast model has a fixed size of 4 MB."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: broadcast_model.value.judge(texts), _PREDICTION_SCHEMA
        )("text")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    span_aggs = (
        [F.flatten(F.collect_set("spans")).alias("spans")]
        if "spans" in labels.columns
        else []
    )
    valid_labels = labels.filter(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    toxic_agg = F.max(F.col("toxic").cast("boolean").cast("long")).alias("toxic")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(toxic_agg, *span_aggs)
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(
        max_documents
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .distinct()
    )


def _build_training_sequences(block: pa.RecordBatch) -> Columns:
    """Split labelled texts into short sequences of features and labels. A word is toxic if it starts inside a span."""
    texts = Texts.of(block["text"])
    words = texts.bare_words()
    spans = block["spans"].flatten()
    base_offsets = np.repeat(
        texts.offsets[:-1], block["spans"].value_lengths().fill_null(0).to_numpy()
    )
    word_positions = texts.offsets[words.text_of] + texts.char_offsets(
        words.text_of, words.starts
    )
    spans_started, spans_ended = (
        np.sort(base_offsets + spans.field(name).to_numpy()).searchsorted(
            word_positions, "right"
        )
        for name in ("start", "end")
    )
    labels = (spans_started > spans_ended).astype(np.int8)

    starts, sizes = runs(
        words.text_of,
        (np.arange(len(words)) - words.offsets[words.text_of]) // _WORDS_PER_SEQUENCE,
    )
    offsets = sizes_to_offsets(sizes)
    return (
        np.maximum.reduceat(labels, starts) > 0,
        mix64(np.add.reduceat(words.hashes, starts)).view(np.int64),
        pa.ListArray.from_arrays(
            offsets * hash_word_forms, compute_feature_indices(words).T.reshape(-1)
        ),
        pa.ListArray.from_arrays(offsets, labels),
    )


def _fit_tagger(annotated_docs: DataFrame, max_sequences: int) -> ChainCrf:
    """Fit the CRF on sequences with a toxic word and three times as many from non-toxic documents, sampled by hash."""

    def sample_sequences(is_toxic: bool, count: int) -> pa.Table:
        schema = "toxic boolean, lot long, slots array<int>, labels array<tinyint>"
        sequences = map_blocks(
            annotated_docs.filter(F.col("toxic") == int(is_toxic)),
            _build_training_sequences,
            schema,
        )
        return (
            sequences.filter(F.col("toxic") == is_toxic)
            .orderBy("lot")
            .limit(count)
            .toArrow()
        )

    sample = pa.concat_tables(
        [
            sample_sequences(True, max_sequences // 4),
            sample_sequences(False, max_sequences - max_sequences // 4),
        ]
    )
    feature_indices = sample["slots"].combine_chunks()
    labels = sample["labels"].combine_chunks()
    features = feature_indices.flatten().to_numpy().reshape(-1, hash_word_forms).T
    return ChainCrf.fit(
        features,
        labels.flatten().to_numpy(),
        sizes_to_offsets(labels.value_lengths().to_numpy()),
    )


def _fit_calibration(sample: DataFrame, tagger: ChainCrf) -> np.ndarray:
    """Fit a ridge logistic regression on the calibration features, weighting each text by its maximum marginal."""

    def extract_features(block: pa.RecordBatch) -> Columns:
        words = Texts.of(block["text"]).bare_words()
        max_marginal, features = _calibration_features(
            words,
            tagger.marginals(
                compute_feature_indices(words), sequence_start_mask(words)
            ),
        )
        return block["toxic"], max_marginal, *features.T

    feature_table = map_blocks(
        sample,
        extract_features,
        "toxic long, peak double, one double, mass double, length double",
    ).toArrow()
    labels, max_marginal, *feature_columns = (
        column.to_numpy() for column in feature_table.columns
    )
    features = np.stack(feature_columns, axis=1)
    weights = np.zeros(len(feature_columns))
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * max_marginal * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian,
            features.T @ (max_marginal * (labels - probabilities))
            - _RIDGE_PENALTY * weights,
        )
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    max_documents: int = MAX_DOCUMENTS,
    max_sequences: int = MAX_SEQUENCES,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    ``spans`` names a column of ``labels`` with annotated (``start``, ``end``) offsets in code points.
    At most ``max_documents`` documents are sampled by a hash of their id, and from those at most
    ``max_sequences`` sequences of 16 words are collected to fit the CRF. Null labels and labels with no
    matching document are ignored, conflicting labels resolve to toxic, and texts are deduplicated.
    Without examples of both classes, the model scores every text near 0.
    """
    span_columns = [F.col(spans).alias("spans")] if spans else []
    with staging(docs.sparkSession, "toxicity") as stage:
        sample = stage(
            _sample_labelled_docs(
                docs, labels.select("doc_id", "toxic", *span_columns), max_documents
            )
        )
        tagger = _fit_tagger(sample if spans else label_tokens(sample), max_sequences)
        return ToxicityModel(tagger, _fit_calibration(sample, tagger))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each full text and return ``doc_id``, ``score``, ``predicted`` and the toxic ``spans`` in code points.

    The score depends only on the text. A text that is null or has no words scores 0, and a score equal to
    the threshold is predicted toxic. Every row is returned, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    scored_docs = docs.select(
        "doc_id", model.verdict(docs.sparkSession).alias("verdict")
    )
    predicted = (F.col("verdict.score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", "verdict.score", predicted.alias("predicted"), "verdict.spans"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return docs.filter(model.verdict(docs.sparkSession)["score"] < threshold)
