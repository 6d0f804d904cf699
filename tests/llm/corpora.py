"""Builders for small test corpora. All words are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywatch.llm.texts import Texts
from tests.support import sample_dir

# Column names the operators use internally. They are added to every test table to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "bucket component content count end group identity kept key label leaks lot n_tokens path piece_ids row score "
    "size spans start tokens toxic value verdict weight word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "\0",
    "Ünï ÇØDÉ ß İ 漢字 𝄞 a b ▁x",
    "  two  spaces \n",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(
    spark: SparkSession, texts: Mapping | Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text mapping or from (ID, text) pairs."""
    pairs = list(texts.items() if isinstance(texts, Mapping) else texts)
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(partitions))


def make_text_batch(texts: Iterable[str | None]) -> Texts:
    return Texts.of(pa.array(list(texts), pa.string()))


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(generate_words(rng, 2))
    return " ".join(words)


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()


def read_sample_texts(scale: str = "sf0.01") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_sample_table("documents", scale)}
