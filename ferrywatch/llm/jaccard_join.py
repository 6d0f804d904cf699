"""An exact Jaccard self-join on word shingles, using vertical partitioning.

All shingles are ordered globally by ascending frequency. Pivots split that order into evenly sized
fragments, and thereby split each document into disjoint segments. A pair's overlap is computed
separately in each fragment, and the partial overlaps are summed per pair.

Candidate pairs come from prefix filtering on the same order: two similar sets must share a shingle early
enough for the remaining ones to reach the threshold. The documents with a given shingle in their prefix
form its prefix group. Finding components never expands a group into all of its pairs:

1. Each member is compared with the group's leader only, which connects a cluster of near-duplicates.
2. Members still outside the group's largest component are compared with every member that
   they are not yet connected to.

A pair is skipped only if it cannot be similar or is already connected, so the components are exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.llm.components import connected_components, with_component
from ferrywatch.llm.exchange import Corpus
from ferrywatch.llm.shingle_sets import summarize_shingle_sets, find_shared_tokens
from ferrywatch.llm.staging import Stage, keep, staging
from ferrywatch.operators.relational import skew_aware_join, broadcast_if_small

_SLICE_MEMBERS = 1024


@dataclass(frozen=True)
class JoinSettings:
    """Join settings: documents match when their ``shingle_words``-word shingle sets are at least ``percent``% similar."""

    shingle_words: int = 5
    percent: int = 75
    fragments: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.fragments < 2:
            raise ValueError(
                f"{self} needs a word, a percentage from 1 to 100 and two fragments at least"
            )

    def room(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match one of ``size``, given their ``overlap``."""
        return F.floor(overlap * (100 + self.percent) / self.percent) - size


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Assign the minimum id as the representative of documents with identical sets. Empty sets never match."""
    set_keys = ["size", "digest_high", "digest_low"]
    min_ids = (
        summaries.filter("size > 0")
        .groupBy(*set_keys)
        .agg(F.min("doc_id").alias("least"))
    )
    representative = F.coalesce("least", "doc_id").alias("representative")
    return skew_aware_join(summaries, min_ids, set_keys).select(
        "doc_id", "size", representative
    )


def _filter_candidate_tokens(
    tokens: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Keep the tokens of representatives that have enough shared shingles to reach the similarity threshold."""
    sizes = members.filter("doc_id = representative").select("doc_id", "size")
    token_weights = (
        tokens.repartition("doc_id")
        .groupBy("doc_id", "token")
        .agg(F.sum("weight").alias("weight"))
    )
    with_sizes = token_weights.join(sizes, "doc_id").withColumn(
        "shared", F.sum("weight").over(Window.partitionBy("doc_id"))
    )
    return with_sizes.filter(100 * F.col("shared") >= settings.percent * F.col("size"))


def _with_token_rank(tokens: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add each token's global ``rank`` and its ``room``, the maximum size of a match that shares no earlier token."""
    frequencies = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    return skew_aware_join(tokens, frequencies, ["token"], "inner").select(
        *tokens.columns,
        (F.col("frequency") + F.col("token") / 2.0**64).alias("rank"),
        settings.room(F.sum("weight").over(suffix_window), F.col("size")).alias("room"),
    )


def _split_into_segments(ranked_tokens: DataFrame, fragments: int) -> DataFrame:
    """Split tokens at rank quantiles, returning one token-to-weight map per document and fragment."""
    pivots = ranked_tokens.approxQuantile(
        "rank", [i / fragments for i in range(1, fragments)], 0.01
    )
    fragment = sum(((F.col("rank") > pivot).cast("int") for pivot in pivots), F.lit(0))
    segment = F.map_from_entries(F.collect_list(F.struct("token", "weight")))
    return (
        ranked_tokens.withColumn("fragment", fragment)
        .groupBy("doc_id", "size", "fragment")
        .agg(segment.alias("segment"))
    )


def _similar_pairs(
    pairs: DataFrame, segments: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
    left_df, right_df = (
        segments.toDF(side, f"{side}_size", "fragment", f"{side}_segment")
        for side in ("left", "right")
    )
    segment_pairs = skew_aware_join(
        skew_aware_join(pairs.distinct(), left_df, ["left"], "inner"),
        right_df,
        ["right", "fragment"],
        "inner",
    )
    shared_weights = F.map_zip_with(
        "left_segment", "right_segment", lambda _, a, b: F.when(a == b, a).otherwise(0)
    )
    partial_overlap = F.aggregate(
        F.map_values(shared_weights),
        F.lit(0).cast("long"),
        lambda acc, weight: acc + weight,
    )
    overlaps = segment_pairs.groupBy("left", "right", "left_size", "right_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    is_similar = settings.room(F.col("overlap"), F.col("left_size")) >= F.col(
        "right_size"
    )
    union_size = F.col("left_size") + F.col("right_size") - F.col("overlap")
    return overlaps.filter(is_similar).select(
        "left", "right", (F.col("overlap") / union_size).alias("similarity")
    )


def _build_prefix_groups(ranked_tokens: DataFrame, settings: JoinSettings) -> DataFrame:
    """Group documents by each token that could be their first in common with a match, and pick a leader per group.

    The leader has the highest fraction of shared shingles, making it the member most like the others.
    """
    prefixes = ranked_tokens.filter(
        100 * F.col("room") >= settings.percent * F.col("size")
    )
    group_stats = prefixes.groupBy("token").agg(
        F.max(F.struct(F.col("shared") / F.col("size"), "doc_id"))["doc_id"].alias(
            "leader"
        ),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
    )
    candidates = skew_aware_join(prefixes, group_stats, ["token"], "inner").filter(
        "room >= least_size AND size <= most_room"
    )
    return candidates.select("token", "doc_id", "size", "room", "leader")


def _find_cross_component_pairs(labelled: DataFrame) -> DataFrame:
    """Find candidate pairs within a prefix group whose documents belong to different components.

    At least one must be outside the group's largest component. The join is salted to split up large groups.
    """
    group_stats = (
        labelled.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.ceil(F.sum("count") / _SLICE_MEMBERS).alias("slices"),
            F.count("*").alias("components"),
        )
    )
    multi_component = skew_aware_join(
        labelled, group_stats.filter("components > 1"), ["token"], "inner"
    )
    salted_members = multi_component.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), "slices") + 1
    )
    non_main_members = multi_component.filter("component != main").withColumn(
        "slice", F.explode(F.sequence(F.lit(1), "slices"))
    )
    return (
        non_main_members.alias("a")
        .join(salted_members.alias("b"), ["token", "slice"])
        .filter(
            "(b.component = b.main OR b.component < a.component) AND a.room >= b.size AND b.room >= a.size"
        )
        .select(
            F.least("a.doc_id", "b.doc_id").alias("left"),
            F.greatest("a.doc_id", "b.doc_id").alias("right"),
        )
    )


def _compute_components(
    ranked_tokens: DataFrame, settings: JoinSettings, stage: Stage
) -> DataFrame:
    segments = stage(_split_into_segments(ranked_tokens, settings.fragments))
    prefix_groups = stage(_build_prefix_groups(ranked_tokens, settings))
    leader_pairs = prefix_groups.filter("doc_id != leader").select(
        F.col("doc_id").alias("left"), F.col("leader").alias("right")
    )
    initial_components = connected_components(
        stage(_similar_pairs(leader_pairs, segments, settings)), stage
    )

    candidate_pairs = _find_cross_component_pairs(
        stage(with_component(prefix_groups, initial_components, "doc_id"))
    )
    new_edges = stage(_similar_pairs(candidate_pairs, segments, settings))
    return connected_components(
        initial_components.toDF("left", "right").unionByName(
            new_edges.drop("similarity")
        ),
        stage,
    )


def _prepare_members_and_tokens(
    docs: DataFrame, settings: JoinSettings, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    corpus = Corpus.measure(docs)
    members = stage(
        _with_representatives(
            stage(summarize_shingle_sets(corpus, settings.shingle_words))
        )
    )
    tokens = stage(
        _filter_candidate_tokens(
            find_shared_tokens(corpus, settings.shingle_words), members, settings
        )
    )
    return members, stage(_with_token_rank(tokens, settings))


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id).

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are identified by 63-bit hashes.
    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and never
    matches. The threshold is inclusive. The result has one row per id: null ids are dropped, and for
    duplicate ids the text that sorts last is used. Other columns are ignored.
    """
    with staging(docs.sparkSession, "jaccard-join") as stage:
        members, ranked_tokens = _prepare_members_and_tokens(docs, settings, stage)
        labelled = with_component(
            members,
            _compute_components(ranked_tokens, settings, stage),
            "representative",
        )
        return keep(
            labelled.select("doc_id", "size", "component").toDF(
                "doc_id", "n_shingles", "component_id"
            )
        )


def jaccard_links(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the join's members and links DataFrames, using the same matching rules as ``jaccard_components``.

    Members maps each ``doc_id`` to its ``representative``, the minimum id with the same shingle set. Links has
    one row per similar pair of representatives: ``left``, ``right`` and ``similarity``. A cluster of distinct
    near-duplicates has quadratically many links, so prefer ``jaccard_components`` unless the pairs are needed.
    """
    with staging(docs.sparkSession, "jaccard-join") as stage:
        members, ranked_tokens = _prepare_members_and_tokens(docs, settings, stage)
        singletons = stage(_build_prefix_groups(ranked_tokens, settings)).withColumn(
            "component", F.col("doc_id")
        )
        links = _similar_pairs(
            _find_cross_component_pairs(singletons),
            stage(_split_into_segments(ranked_tokens, settings.fragments)),
            settings,
        )
        return keep(members.drop("size")), keep(links)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate by keeping all rows and columns for each component's minimum id. Rows with a null id are kept."""
    duplicates = (
        jaccard_components(docs, settings)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates), docs["doc_id"] == duplicates["doc_id"], "anti"
    )
