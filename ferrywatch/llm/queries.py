"""Predefined queries that run the corpus operators with default settings on a directory of Parquet tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywatch.llm.decontamination import find_leaks
from ferrywatch.llm.exact_dedup import find_exact_duplicates
from ferrywatch.llm.html_extraction import extract_main_text
from ferrywatch.llm.jaccard_join import jaccard_components
from ferrywatch.llm.pieces import encode_pieces
from ferrywatch.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from ferrywatch.llm.repeats import remove_repeats
from ferrywatch.llm.toxicity import fit_toxicity, score_toxicity
from ferrywatch.llm.training_order import write_training_order
from ferrywatch.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark or pages."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are used for evaluation and never for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with BPE-dropout, and whether they decode to the original text."""
    return encode_pieces(read_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled, fixed-stride shards of token ids and return the shard manifest."""
    output_dir = make_unique_path(spark, "shards")
    log.info("Writing the shards to %s", output_dir)
    return write_training_order(read_table(spark, data_dir, "documents"), output_dir)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains and their positions."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a SHA-256 digest of the remaining bytes."""
    removed_bytes = F.col("n_bytes") - F.length("kept")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def masked_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood and perplexity under a model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, fit_masked_model(docs))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing markup, menus, ads and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to retain."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
