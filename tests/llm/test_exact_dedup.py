"""Tests that Grace hash deduplication groups exactly the identical texts, regardless of how often it spills."""

import random

import duckdb

from ferrywatch.llm import staging
from ferrywatch.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from ferrywatch.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir


def run_reference_sql(table: duckdb.DuckDBPyRelation):
    return table.query("documents", EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()


def test_query_matches_reference_sql(spark):
    input_dir = sample_dir("sf0.01")

    assert_same_rows(
        exact_duplicate_groups(spark, input_dir),
        run_reference_sql(duckdb.read_parquet(f"{input_dir}/documents.parquet")),
    )


def test_hash_collisions_are_resolved_by_content():
    table = ContentHashTable(capacity=800)

    canonical_rows = [
        table.leader(7, content, row)
        for row, content in enumerate([b"a", b"b", b"a", b"c", b"d", b"b"])
    ]

    assert canonical_rows == [0, 1, 0, 3, None, 1]


def test_oversized_buckets_are_repartitioned_until_they_fit(spark, monkeypatch):
    rng, write_calls = random.Random(1), []
    distinct_texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *(generate_text(rng, 5) for _ in range(300)),
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(rng.sample(distinct_texts * 2 + ["a third of all rows"] * 300, 918)),
        partitions=3,
    )
    monkeypatch.setattr(
        staging,
        "write_table",
        lambda *args, write=staging.write_table: write_calls.append(args)
        or write(*args),
    )

    groups_df = find_exact_duplicates(docs_df, table_bytes=2_000, buckets=2)

    assert len(write_calls) >= 5
    assert_same_rows(
        groups_df,
        run_reference_sql(
            duckdb.from_arrow(docs_df.select("doc_id", "text").toArrow())
        ),
    )


def test_keeps_one_row_per_text_with_null_ids_and_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            (None, "a"),
            (3, "a"),
            (3, "a"),
            (3, "A"),
            (None, "b"),
            (None, "b"),
            (-1, None),
            (-2, ""),
        ],
    )

    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (-2, -1, 2, False),
        (-1, -1, 2, True),
        (3, 3, 1, True),
        (3, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (-1, None),
        (3, "A"),
        (3, "a"),
        (None, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
