"""Benchmark decontamination: find evaluation items, verbatim or lightly edited, inside training documents.

Each item-sized sliding window of a text is fingerprinted with a SimHash of its words. A multi-index over
Hamming blocks retrieves all candidate items within a radius, which are then verified by exact cosine
similarity of weighted word shingles. Shingles common to many items are down-weighted, so a shared question
template does not count as a leak. Windows outside the radius are retrieved by shingle overlap, so no
sufficiently similar window is missed.

The benchmark is broadcast, and only digests of the corpus are shuffled. Chunks with a bounded word count
are broadcast one at a time, so a larger benchmark needs more passes but no more memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ferrywatch.llm.arrays import sizes_to_offsets, concat_ranges
from ferrywatch.llm.simhash_index import BenchmarkIndex, LeakRule
from ferrywatch.llm.staging import keep, staging
from ferrywatch.llm.tasks import Columns, map_blocks, make_text_udf
from ferrywatch.llm.texts import Texts
from ferrywatch.operators.relational import (
    skew_aware_join,
    broadcast_if_small,
    union_all,
)

BENCHMARK_CHUNK_WORDS = 100_000

_MAX_DIGESTS = 200_000
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, similarity: double>>"
)


def _shingle_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    def shingle_block(block: pa.RecordBatch) -> Columns:
        words = Texts.of(block["text"]).bare_words()
        sizes = np.maximum(words.counts - width + 1, 0)
        shingles = words.shingles_at(
            concat_ranges(words.offsets[:-1], sizes), width
        ).view(np.int64)
        return (
            block["item_id"],
            block["text"],
            words.counts,
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), shingles),
        )

    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    shingled = map_blocks(
        items,
        shingle_block,
        "item_id long, text string, n_words long, shingles array<long>",
    )
    return (
        shingled.filter(F.col("n_words") >= width)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )


def _with_shingle_frequencies(items: DataFrame) -> DataFrame:
    """Add a map from each shingle an item shares with other items to the number of items containing it."""
    exploded = items.select(
        "item", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    shared = skew_aware_join(
        exploded,
        exploded.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    frequencies = shared.groupBy("item").agg(
        F.map_from_entries(F.collect_set(F.struct("shingle", "count"))).alias("shared")
    )
    return items.join(frequencies, "item", "left").select(
        "item_id", "text", "n_words", "shared"
    )


def _iter_item_chunks(items: DataFrame, portion_words: int) -> Iterator[list[Row]]:
    chunk, word_count = [], 0
    for item in items.toLocalIterator():
        if chunk and word_count + item.n_words > portion_words:
            yield chunk
            chunk, word_count = [], 0
        chunk.append(item)
        word_count += item.n_words
    if chunk:
        yield chunk


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")


def _find_leaks_by_digest(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, portion_words: int
) -> DataFrame:
    """Return ``digest`` and ``leaks`` for each distinct text that contains a benchmark item."""
    spark = docs.sparkSession

    def find_chunk_leaks(items: list[Row]) -> DataFrame:
        frequencies = {
            shingle: count
            for item in items
            for shingle, count in (item.shared or {}).items()
        }
        ids = [item.item_id for item in items]
        texts = [item.text for item in items]
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(ids, texts, frequencies, rule)
        )
        leaks = make_text_udf(
            spark, lambda block: index.value.leaks(block), _LEAKS_SCHEMA
        )("text")
        matches = stage(docs.select(_text_digest(), F.explode(leaks)))
        index.destroy()
        return matches

    with staging(spark, "benchmark") as stage:
        items = stage(
            _with_shingle_frequencies(
                _shingle_benchmark_items(benchmark, rule.shingle_words)
            )
        )
        empty_df = docs.limit(0).select(
            _text_digest(), F.explode(F.array().cast(_LEAKS_SCHEMA))
        )
        matches = union_all(
            [empty_df, *map(find_chunk_leaks, _iter_item_chunks(items, portion_words))]
        ).toDF("digest", "leak")
        return keep(
            matches.groupBy("digest").agg(
                F.sort_array(F.collect_set("leak")).alias("leaks")
            )
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    portion_words: int = BENCHMARK_CHUNK_WORDS,
) -> DataFrame:
    """Search every document for every benchmark item (``item_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``contaminated``, ``n_items`` and ``leaks``. For each matched
    item, ``leaks`` holds the code point offsets of the most similar window (the first, in a tie). Case and
    punctuation are ignored. A text shorter than an item is compared in full, and null or empty texts never
    match. Items shorter than one shingle are skipped, duplicate items count once, and an empty benchmark
    produces no matches. Null ids are preserved; other columns are ignored.
    """
    leaks_by_digest = _find_leaks_by_digest(docs, benchmark, rule, portion_words)
    leaks = F.coalesce("leaks", F.array())
    return keep(
        skew_aware_join(
            docs.select("doc_id", _text_digest()), leaks_by_digest, ["digest"]
        ).select(
            "doc_id",
            (F.size(leaks) > 0).alias("contaminated"),
            F.size(leaks).alias("n_items"),
            leaks.alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    portion_words: int = BENCHMARK_CHUNK_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    leaked = broadcast_if_small(
        _find_leaks_by_digest(docs, benchmark, rule, portion_words).select("digest"),
        _MAX_DIGESTS,
    )
    return (
        docs.select(_text_digest(), F.struct("*").alias("row"))
        .join(leaked, "digest", "anti")
        .select("row.*")
    )
