"""Derive weak token labels from document labels by finding cues: word forms that predict the label."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.llm.arrays import VectorizedHashMap, runs, sort_with_indices
from ferrywatch.llm.crf import word_forms
from ferrywatch.llm.tasks import (
    Columns,
    group_records_by_text,
    map_blocks,
    make_text_udf,
)
from ferrywatch.llm.texts import Texts

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
MAX_CUES = 50_000

# Minimum increase in toxic rate for a cue, as a fraction of the gap between the base rate and 1.
_MIN_LIFT = 0.7
# A form is redundant if nearly all of its toxic documents are explained by a single stronger cue.
_MAX_COOCCURRENCE_RATE = 0.9


def _count_word_forms(block: pa.RecordBatch) -> Columns:
    """Compute the toxic and total document frequency of each word form in a block."""
    words = Texts.of(block["text"]).bare_words()
    forms, order = sort_with_indices(word_forms(words).reshape(-1))
    text_idx = words.text_of.take(order, mode="wrap") if len(words) else order
    unique_idx, _ = runs(forms, text_idx)
    starts, doc_counts = runs(forms[unique_idx])
    toxic_counts = np.add.reduceat(
        block["toxic"].to_numpy()[text_idx[unique_idx]], starts
    )
    return forms[unique_idx[starts]].view(np.int64), toxic_counts, doc_counts


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a form's toxic rate against the base rate."""
    toxic = F.col("toxic")
    clean = F.col("documents") - F.col("toxic")
    terms = [
        count * F.log(count / F.col("documents") / rate)
        for count, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    ]
    return sum(F.coalesce(term, F.lit(0.0)) for term in terms)


def _find_associated_forms(sample: DataFrame, max_cues: int) -> np.ndarray:
    """Return forms significantly associated with toxicity, allowing for multiple comparisons, strongest first."""
    text_bytes = F.octet_length("text")
    toxic_bytes, total_bytes = sample.agg(
        F.sum(text_bytes * F.col("toxic")), F.sum(text_bytes)
    ).first()
    if not toxic_bytes or toxic_bytes == total_bytes:
        return np.zeros(0, np.uint64)
    base_rate = toxic_bytes / total_bytes
    counts_df = map_blocks(
        sample, _count_word_forms, "form long, toxic long, documents long", 2**20
    )
    totals_df = counts_df.groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )
    high_lift_df = totals_df.filter(
        F.col("toxic") >= (base_rate + _MIN_LIFT * (1 - base_rate)) * F.col("documents")
    )
    significant_df = high_lift_df.withColumn(
        "evidence", _log_likelihood_ratio(base_rate)
    ).filter(F.col("evidence") >= math.log(toxic_bytes / 6))
    top_rows = (
        significant_df.orderBy(F.desc("evidence"), "form").limit(max_cues).collect()
    )
    return np.array([row.form for row in top_rows], np.int64).view(np.uint64)


def _drop_redundant_forms(sample: DataFrame, forms: np.ndarray) -> np.ndarray:
    """Drop forms that nearly always co-occur with one stronger cue, e.g. the other words of a widely copied insult."""
    ranks = VectorizedHashMap(forms, np.arange(len(forms)), -1)

    def pair_with_strongest_cue(block: pa.RecordBatch) -> Columns:
        words = Texts.of(block["text"]).bare_words()
        form_ranks = ranks[word_forms(words).reshape(-1)]
        hits = np.flatnonzero(form_ranks >= 0)
        text_idx, cues = np.unique(
            [words.text_of[hits % max(len(words), 1)], form_ranks[hits]], axis=1
        )
        starts, sizes = runs(text_idx)
        return cues, np.repeat(cues[starts], sizes)

    pairs_df = map_blocks(
        sample.filter("toxic = 1"), pair_with_strongest_cue, "cue long, strongest long"
    )
    cooccurrence_rate = F.max(
        F.when(F.col("cue") != F.col("strongest"), F.col("count")).otherwise(0)
    ) / F.sum("count")
    rates_df = (
        pairs_df.groupBy("cue", "strongest")
        .count()
        .groupBy("cue")
        .agg(cooccurrence_rate.alias("share"))
    )
    return forms[
        sorted(
            row.cue
            for row in rates_df.filter(
                F.col("share") < _MAX_COOCCURRENCE_RATE
            ).collect()
        )
    ]


def _with_spans(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    is_cue = VectorizedHashMap(cues, np.ones(len(cues), bool), False)

    def find_cue_spans(texts: Texts) -> pa.Array:
        words = texts.bare_words()
        cue_word_idx = np.flatnonzero(
            np.any([is_cue[forms] for forms in word_forms(words)], axis=0)
        )
        text_idx = words.text_of[cue_word_idx]
        start = words.starts[cue_word_idx]
        end = texts.char_offsets(text_idx, start + words.lengths[cue_word_idx])
        return group_records_by_text(
            text_idx, len(texts), start=texts.char_offsets(text_idx, start), end=end
        )

    toxic_text = F.when(F.col("toxic") == 1, F.col("text"))
    return sample.withColumn(
        "spans",
        make_text_udf(sample.sparkSession, find_cue_spans, SPANS_SCHEMA)(toxic_text),
    )


def label_tokens(sample: DataFrame, max_cues: int = MAX_CUES) -> DataFrame:
    """Add a ``spans`` column marking the cue words in toxic texts, given ``toxic`` labels (0 or 1).

    Cues are selected in two passes of at most ``max_cues`` each. The second pass excludes toxic texts
    already matched by the first, so that insults in underrepresented languages can be detected.
    """
    common_cues = _drop_redundant_forms(
        sample, _find_associated_forms(sample, max_cues)
    )
    unmatched_df = (
        _with_spans(sample, common_cues).filter(F.size("spans") == 0).drop("spans")
    )
    rare_cues = _drop_redundant_forms(
        unmatched_df, _find_associated_forms(unmatched_df, max_cues)
    )
    return _with_spans(sample, np.union1d(common_cues, rare_cues))
