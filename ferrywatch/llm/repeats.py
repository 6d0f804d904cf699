"""Exact substring deduplication: use run-length indexes to remove long passages found in an earlier document.

A single index over the whole corpus would run as one task, so candidate regions are first routed to
shards that co-locate identical windows (see ``repeat_routing``). Each shard builds a run-length index
over the regions of its earlier documents, computes matching statistics for the later ones against it,
and marks the long matches. It then recurses into each half on the windows that are still unmatched.

Windows whose anchor is a hot key, such as a licence line in a third of the corpus, would overload a shard.
These are matched exactly by an aggregation with a map-side combine.

The larger the corpus, the more of it is routed, and regions and windows overlap. These steps therefore run
in passes, each of which shuffles a fixed fraction of the corpus size and frees its disk space before the next.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.functions.logic import holds
from ferrywatch.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges, runs
from ferrywatch.llm.exchange import Corpus
from ferrywatch.llm.repeat_routing import HOT_KEY_BUCKET, find_shared_regions
from ferrywatch.llm.run_length_index import TERMINATOR, RunLengthIndex
from ferrywatch.llm.staging import Stage, keep, staging
from ferrywatch.llm.tasks import Columns, map_partitions
from ferrywatch.llm.texts import Texts
from ferrywatch.operators.relational import skew_aware_join, union_all

MIN_MATCH_BYTES = 50

_SHARD_BYTES = 2**20 + 2**19
# Target shuffle size per pass as a fraction of corpus bytes, and the minimum size that justifies a separate pass.
_PASS_SHARE, _LEAST_PASS_BYTES = 0.75, 2**27
# Per-row shuffle overhead, excluding the text.
_ROW_BYTES = 32
_MATCHES_SCHEMA = "doc_id long, start long, windows long, source_id long"


@dataclass(frozen=True)
class _Pieces:
    """Regions (runs of consecutive windows) in a shard's byte buffer, sorted by group and then by document."""

    group: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    offset: np.ndarray
    windows: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "_Pieces":
        return _Pieces(
            self.group[rows],
            self.doc_id[rows],
            self.start[rows],
            self.offset[rows],
            self.windows[rows],
        )

    def document_ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each region's document rank within its group, and the number of documents in that group."""
        doc_idx = segment_ids(runs(self.group, self.doc_id)[1])
        group_starts, group_sizes = runs(self.group)
        ranks = doc_idx - np.repeat(doc_idx[group_starts], group_sizes)
        return ranks, np.repeat(ranks[group_starts + group_sizes - 1] + 1, group_sizes)


def _match_shard(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    """Find a shard's windows that occur in an earlier document by repeatedly bisecting each group's documents.

    After each iteration, a window's remaining occurrences all lie in one half of one group. A match in
    the next iteration can therefore only come from the same group, so all groups can share one index.
    """
    if not (batch_list := list(batches)):
        return
    shard = pa.concat_batches(batch_list).sort_by(
        [("meeting", "ascending"), ("doc_id", "ascending")]
    )
    content = Texts.of(shard["content"])
    symbols = content.data.astype(np.uint16) + 1
    keys = (shard[name].to_numpy() for name in ("meeting", "doc_id", "start"))
    regions = _Pieces(*keys, content.offsets[:-1], shard["windows"].to_numpy())
    while True:
        ranks, doc_counts = regions.document_ranks()
        regions = regions[doc_counts > 1]
        later = (ranks >= doc_counts // 2)[doc_counts > 1]
        if not later.any():
            return
        earlier = regions[~later]
        sizes = regions.windows + length - 1
        indexed = np.insert(
            symbols[concat_ranges(earlier.offset, sizes[~later])],
            np.cumsum(sizes[~later]),
            TERMINATOR,
        )
        index = RunLengthIndex(indexed)
        match_lengths, match_starts = index.matching_statistics(
            symbols, regions.offset[later], sizes[later], length
        )

        offsets = concat_ranges(regions.offset, regions.windows)
        region_idx = segment_ids(regions.windows)
        run_starts, run_sizes = runs(region_idx, match_lengths[offsets] == length)
        offsets = offsets[run_starts]
        region_idx = region_idx[run_starts]
        subgroup_ids = segment_ids(runs(regions.group, later)[1])
        starts = offsets + (regions.start - regions.offset)[region_idx]
        subregions = _Pieces(
            subgroup_ids[region_idx],
            regions.doc_id[region_idx],
            starts,
            offsets,
            run_sizes,
        )
        is_duplicate = match_lengths[offsets] == length
        matches = subregions[is_duplicate]
        regions = subregions[~is_duplicate]
        source_idx = (
            np.searchsorted(
                sizes_to_offsets(sizes[~later] + 1),
                match_starts[matches.offset],
                "right",
            )
            - 1
        )
        yield matches.doc_id, matches.start, matches.windows, earlier.doc_id[source_idx]


def _passes(corpus: Corpus, shuffle_bytes: int, key: str) -> list[Column]:
    """Return predicates that split a shuffle of ``shuffle_bytes`` into passes. Rows with equal ``key`` share a pass."""
    num_passes = max(
        1,
        -(
            -shuffle_bytes
            // max(_LEAST_PASS_BYTES, int(corpus.total_bytes * _PASS_SHARE))
        ),
    )
    return [
        F.pmod(F.xxhash64(key), F.lit(num_passes)) == pass_idx
        for pass_idx in range(num_passes)
    ]


def _collect_sum(rows: DataFrame, value: Column) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0


def _find_indexed_matches(
    corpus: Corpus, regions: DataFrame, length: int, stage: Stage
) -> DataFrame:
    num_rows, num_bytes = (
        value or 0
        for value in regions.agg(F.count("*"), F.sum(F.col("windows") + length)).first()
    )
    passes = _passes(corpus, num_bytes + num_rows * _ROW_BYTES, "meeting")
    num_shards = max(
        regions.sparkSession.sparkContext.defaultParallelism,
        num_bytes // len(passes) // _SHARD_BYTES,
    )

    def run_pass(pass_regions: DataFrame) -> DataFrame:
        sharded = pass_regions.repartitionById(
            num_shards, F.pmod(F.hash("meeting"), F.lit(num_shards))
        )
        return map_partitions(
            sharded, partial(_match_shard, length=length), _MATCHES_SCHEMA
        )

    return union_all(stage(run_pass(regions.filter(in_pass))) for in_pass in passes)


def _with_source_id(df: DataFrame) -> DataFrame:
    """Add ``source_id``: the lowest ``doc_id`` with the same ``content``, or null if only one document contains it."""
    id_ranges = df.groupBy("content").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    return skew_aware_join(
        df, id_ranges.filter("source_id < last_id").drop("last_id"), ["content"]
    )


def _find_hot_key_matches(
    corpus: Corpus, regions: DataFrame, length: int, stage: Stage
) -> DataFrame:
    """Match hot-key regions to their earliest document, first as whole regions, then window by window for the rest."""
    is_duplicate = holds(F.col("source_id") < F.col("doc_id"))
    with_source = union_all(
        stage(
            _with_source_id(regions.filter(in_pass)).withColumn(
                "content", F.when(~is_duplicate, F.col("content"))
            )
        )
        for in_pass in _passes(
            corpus,
            2 * _collect_sum(regions, F.col("windows") + length + _ROW_BYTES),
            "content",
        )
    )
    unmatched = with_source.filter(~is_duplicate)
    windows = unmatched.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    ).select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.substring("content", F.col("skip") + 1, length).alias("content"),
    )
    window_matches = union_all(
        stage(
            _with_source_id(windows.filter(in_pass))
            .filter(is_duplicate)
            .drop("content")
        )
        for in_pass in _passes(
            corpus,
            2 * _collect_sum(unmatched, F.col("windows")) * (length + _ROW_BYTES),
            "content",
        )
    )
    return (
        with_source.filter(is_duplicate)
        .drop("content")
        .unionByName(window_matches.withColumn("windows", F.lit(1)))
    )


def _bind_text_bytes(build: Callable[[Column], Column]) -> Column:
    """Apply ``build`` to the bytes of ``text``, binding them once so that Spark does not copy them for every slice."""
    return F.transform(F.array(F.col("text").cast("binary")), build)[0]


def _extract_region_bytes(
    docs: DataFrame, regions: DataFrame, length: int
) -> DataFrame:
    """Add each region's bytes as ``content``. Regions are grouped by document so each text is read only once."""

    def slice_regions(data: Column) -> Column:
        return F.transform(
            "regions",
            lambda region: region.withField(
                "content", data.substr(region.start + 1, region.windows + length - 1)
            ),
        )

    grouped = regions.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "meeting")).alias("regions")
    )
    return docs.join(grouped.hint("shuffle_hash"), "doc_id").select(
        "doc_id", F.inline(_bind_text_bytes(slice_regions))
    )


def _merge_spans(matches: DataFrame, length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent matched windows into maximal byte spans."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    intervals = matches.withColumn(
        "end", F.col("start") + F.col("windows") + length - 1
    )
    with_gaps = intervals.withColumn(
        "gap", F.col("start") > F.lag("end").over(window_spec)
    )
    spans = (
        with_gaps.withColumn("span", F.count_if("gap").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by("source_id", "start").alias("source_id"),
        )
    )
    return spans.drop("span")


def _compute_repeated_spans(corpus: Corpus, length: int) -> DataFrame:
    if length < 8:
        raise ValueError(f"a match must have 8 bytes at least, not {length}")
    with staging(corpus.docs.sparkSession, "repeats") as stage:
        regions = stage(find_shared_regions(corpus, length))
        candidates = union_all(
            stage(
                _extract_region_bytes(
                    corpus.docs.filter(in_pass), regions.filter(in_pass), length
                )
            )
            for in_pass in _passes(
                corpus, corpus.total_bytes + regions.count() * _ROW_BYTES, "doc_id"
            )
        )
        is_hot_key = F.col("meeting") == HOT_KEY_BUCKET
        indexed_matches = _find_indexed_matches(
            corpus, candidates.filter(~is_hot_key), length, stage
        )
        hot_key_matches = _find_hot_key_matches(
            corpus, candidates.filter(is_hot_key).drop("meeting"), length, stage
        )
        return keep(_merge_spans(indexed_matches.unionByName(hot_key_matches), length))


def find_repeated_spans(docs: DataFrame, length: int = MIN_MATCH_BYTES) -> DataFrame:
    """Return the byte spans that ``remove_repeats`` removes: ``doc_id``, ``start``, ``end`` and ``source_id``.

    ``source_id`` is one of the earlier documents that contain the span's first ``length`` bytes.
    """
    return _compute_repeated_spans(Corpus.measure(docs), length)


def remove_repeats(docs: DataFrame, length: int = MIN_MATCH_BYTES) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a lower id.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the ``kept`` bytes, which
    may begin or end mid-character. Matches are computed on the original input and never cross document
    boundaries; repeats within a single document are retained. Null text is treated as empty, and text shorter
    than ``length`` is unchanged. The output has one row per id: rows with a null id are dropped, and for
    duplicate ids the lexicographically greatest text is used. Other columns are ignored.
    """
    corpus = Corpus.measure(docs)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans_by_doc = (
        _compute_repeated_spans(corpus, length).groupBy("doc_id").agg(sorted_spans)
    )
    spans = F.coalesce("spans", F.array())
    num_bytes = F.octet_length("text").cast("long")

    def slice_between_spans(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], num_bytes)
        return F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    retained_bytes = F.concat_ws("", _bind_text_bytes(slice_between_spans)).cast(
        "binary"
    )
    joined = corpus.docs.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return joined.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        spans.alias("spans"),
        retained_bytes.alias("kept"),
    )
