"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and SentencePiece encoding.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last filter rows and preserve the schema. See each operator for how it handles nulls,
ties and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.llm.decontamination import drop_contaminated
from ferrywatch.llm.exact_dedup import drop_exact_duplicates
from ferrywatch.llm.jaccard_join import drop_near_duplicates
from ferrywatch.llm.pieces import encode_pieces
from ferrywatch.llm.queries import is_held_out, read_table
from ferrywatch.llm.staging import keep, staging
from ferrywatch.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity CRF on the training labels and drop documents scoring 0.3 or more. Empty texts are kept."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())),
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, 75% similarity). Blank texts are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with merge-dropout and report whether the ids round-trip. Empty texts produce no ids."""
    return encode_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", as_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, encode) = STAGES
    with staging(spark, "corpus-pipeline") as materialize:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(encode(spark, docs, sf_dir))
