"""Test that deduplication drops only exact duplicates and avoids shuffling unique rows."""

import random
from functools import partial

import pytest

from ferrywatch import ExtractFolder, OutputFolder
from ferrywatch.operators import cleansing
from ferrywatch.plans.intake import clean_extracts
from ferrywatch.sources.schemas import DAILY, EVENTS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    daily,
    make_event,
    make_source_df,
    make_health_model,
    collect_sorted_rows,
    count_rows_read,
    make_rule_result,
    shuffle_writes,
    make_constant_daily_rows,
    task_metrics,
    write_extracts,
)


def clean_and_get_counts(extracts, output: OutputFolder) -> list[tuple[int, int, int]]:
    return [
        (counts.kept, counts.quarantined, counts.dropped_copies)
        for counts in clean_extracts(extracts, output)
    ]


def test_deduplication_does_not_shuffle_unique_row_payloads(spark):
    rng = random.Random(0)
    # Use synthetic random hex strings as error text so that it does not compress.
    events = [
        make_event(
            "A", timestamp_at(0), transfer_id=n, error_text=rng.randbytes(250).hex()
        )
        for n in range(2_000)
    ]

    with shuffle_writes(spark) as shuffle_metrics:
        valid_table = cleansing.split_valid_and_quarantined(
            EVENTS, make_source_df(spark, EVENTS, events + events[:10])
        )[0].toArrow()

    assert_same_rows(valid_table, make_source_df(spark, EVENTS, events))
    assert 0 < shuffle_metrics["bytes"] < 100 * len(events)


@pytest.mark.parametrize("row_limit", [0, 10])
def test_deduplication_keeps_distinct_rows_on_hash_collision(spark, row_limit):
    # Spark's hash skips nulls, so (1, null) and (null, 1) collide.
    distinct_rows = [(1, 2), (1, None), (None, 1), (None, None)]
    df = spark.createDataFrame(
        distinct_rows + distinct_rows[2:], "`a.b` long, count long"
    )

    assert (
        collect_sorted_rows(cleansing.deduplicate_rows(df, row_limit)) == distinct_rows
    )


def test_cleaning_scans_each_source_three_times(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "in",
        transfer_daily=[
            *make_constant_daily_rows("A", range(1_000)),
            daily("A", 0),
            daily("A", 1, p95=1),
            daily("A", None),
        ],
        transfer_events=[
            *(
                make_event("A", timestamp_at(0), transfer_id=n)
                for n in [0, *range(1_000)]
            ),
            make_event(None, timestamp_at(0)),
        ],
        quality_results=[
            *(make_rule_result("A", n, None, 1) for n in [0, *range(1_000)]),
            *[make_rule_result("A", 0, "R-1", None)] * 2,
        ],
    )

    with task_metrics(spark) as tasks:
        counts = clean_and_get_counts(
            ExtractFolder(spark, input_dir), OutputFolder(spark, str(tmp_path / "out"))
        )

    assert counts == [(999, 3, 1), (1_000, 1, 1), (1_000, 2, 1)]
    assert count_rows_read(tasks) < 3.1 * 3_000


def test_reports_counts_for_empty_and_fully_invalid_sources(spark, empty_dir, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    invalid_model = make_health_model(spark, transfer_daily=[daily(None, None)] * 2)

    assert (
        clean_and_get_counts(ExtractFolder(spark, empty_dir), output) == [(0, 0, 0)] * 3
    )
    assert clean_and_get_counts(invalid_model.extracts, output) == [
        (0, 2, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]


@pytest.mark.parametrize("row_limit", [0, 10])
def test_daily_key_conflicts_ignore_invalid_rows_and_exact_duplicates(
    spark, monkeypatch, row_limit
):
    monkeypatch.setattr(cleansing, "sift", partial(cleansing.sift, row_limit=row_limit))
    valid_rows = [
        daily("alone", 0),
        daily("copied", 0, workflow=None),
        daily("beside a fault", 0),
    ]
    invalid_rows = [
        daily("beside a fault", 0, p95=0),
        daily(None, 0),
        daily(None, 0),
        daily("alone", None),
    ]
    conflicting_rows = [daily("contested", 0), daily("contested", 0, workflow=None)]

    valid_df, quarantined_df = cleansing.split_valid_and_quarantined(
        DAILY,
        make_source_df(
            spark,
            DAILY,
            [
                *valid_rows,
                valid_rows[1],
                *invalid_rows,
                *conflicting_rows,
                conflicting_rows[0],
            ],
        ),
    )

    assert_same_rows(valid_df, make_source_df(spark, DAILY, valid_rows))
    assert_same_rows(
        quarantined_df.select(*DAILY.columns),
        make_source_df(spark, DAILY, invalid_rows + conflicting_rows),
    )
