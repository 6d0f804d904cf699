"""Check that streaming jobs match batch results with out-of-order rows, multi-file input, and mid-run crashes."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ferrywatch import ExtractFolder, streaming
from ferrywatch.queries.sql import build_statement
from ferrywatch.sources.filesystem import Folder
from ferrywatch.sources.schemas import (
    DAILY,
    DEPLOYMENTS,
    EVENTS,
    LANDED_FILES,
    SOURCES,
    SourceTable,
)
from ferrywatch.streaming.job import StreamJob
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    day,
    make_deployment,
    connect_duckdb,
    make_event,
    landed,
    collect_sorted_rows,
    collect_sorted_values,
)

NUM_DELIVERIES = 3
MERGING_JOBS = {
    name: job
    for name, job in streaming.STREAM_JOBS.items()
    if job is not streaming.FinalizedDayStream
}


def write_inbox_file(inbox: Path, source: SourceTable, records: list[dict]) -> str:
    """Append one Parquet file to a source table and return the inbox path."""
    table_dir = inbox / f"{source.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(source, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(inbox)


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run each merging job over three deliveries, injecting a crash right after each table commits the second."""
    fleet = generate_edge_case_fleet()
    original_publish = Folder.publish_note

    def publish_then_crash(folder: Folder, name: str, content: dict) -> None:
        original_publish(folder, name, content)
        if "/dying" in folder.path and content.get("load") == "1":
            raise OSError("the job died")

    def run_with_restarts(
        job_class: type[StreamJob], base_dir: Path
    ) -> tuple[pa.Table, int]:
        inbox = write_inbox_file(base_dir / "in", DAILY, fleet[DAILY.name])
        crash_count = 0
        for delivery in range(NUM_DELIVERIES):
            for source in set(SOURCES) - {DAILY}:
                write_inbox_file(
                    base_dir / "in",
                    source,
                    fleet[source.name][delivery::NUM_DELIVERIES],
                )
            while True:
                try:
                    result = job_class(spark, str(base_dir / "out")).catch_up(inbox)
                    break
                except StreamingQueryException as error:
                    assert "the job died" in str(error) and crash_count < 5
                    crash_count += 1
        return result.toArrow(), crash_count

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Folder, "publish_note", publish_then_crash)
        yield {
            name: pool.submit(
                run_with_restarts, job_class, tmp_path_factory.mktemp("dying")
            )
            for name, job_class in MERGING_JOBS.items()
        }


@pytest.mark.parametrize("name", MERGING_JOBS)
def test_interrupted_stream_processes_rows_exactly_once(
    interrupted_runs, odd_dir, name
):
    result, crash_count = interrupted_runs[name].result()

    assert crash_count >= 1
    assert_same_rows(
        result,
        connect_duckdb(odd_dir)
        .sql(build_statement(f"stream_{name.replace('-', '_')}"))
        .to_arrow_table(),
    )


def test_date_partitioned_table_is_processed_in_multiple_micro_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    quality_df = ExtractFolder(spark, odd_dir).quality
    quality_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "quality_results.parquet")
    )
    extracts = ExtractFolder(spark, str(tmp_path))
    job = streaming.RuleBreachStream(spark, str(tmp_path / "out"))
    monkeypatch.setattr(
        extracts, "stream", partial(extracts.stream, micro_batch_bytes=60_000)
    )

    result_df = job.catch_up(extracts)

    assert job.rule_days.has_load(1)
    assert_same_rows(
        result_df,
        connect_duckdb(odd_dir)
        .sql(build_statement("stream_rule_breaches"))
        .to_arrow_table(),
    )
    assert_same_rows(extracts.quality, quality_df)


def test_late_failure_merges_two_incidents(spark, tmp_path):
    job = streaming.RetryIncidentStream(spark, str(tmp_path / "out"))

    def ingest_and_get_incidents(*day_offsets):
        inbox = write_inbox_file(
            tmp_path / "in",
            EVENTS,
            [make_event("A", timestamp_at(offset), "failed") for offset in day_offsets],
        )
        return collect_sorted_rows(
            job.catch_up(inbox), "start_date", "days", "batches_failed"
        )

    assert ingest_and_get_incidents(5, 6, 8) == [(day(5), 2, 2), (day(8), 1, 1)]
    assert ingest_and_get_incidents(7, 5) == [(day(5), 4, 5)]


def test_late_batch_splits_feed_gap_and_other_site_activity_opens_new_gap(
    spark, tmp_path
):
    job = streaming.FeedSilenceStream(spark, str(tmp_path / "out"))

    def ingest_and_get_gaps(*events):
        return collect_sorted_rows(
            job.catch_up(write_inbox_file(tmp_path / "in", EVENTS, list(events)))
        )

    assert ingest_and_get_gaps(
        make_event("A", timestamp_at(0)),
        make_event("A", timestamp_at(1)),
        make_event("A", timestamp_at(6)),
    ) == [("A", timestamp_at(1), timestamp_at(6))]
    assert ingest_and_get_gaps(
        make_event("A", timestamp_at(2, micros=1)), make_event("B", timestamp_at(8))
    ) == [
        ("A", timestamp_at(1), timestamp_at(2, micros=1)),
        ("A", timestamp_at(2, micros=1), timestamp_at(6)),
        ("A", timestamp_at(6), None),
    ]


def test_late_batch_is_reclassified_when_on_time_duplicate_arrives(spark, tmp_path):
    job = streaming.EventRoutingStream(spark, str(tmp_path / "out"))
    late_event = make_event(
        "A", timestamp_at(0), ingested_ts_utc=timestamp_at(1, micros=1)
    )
    on_time_event = make_event("A", timestamp_at(0), ingested_ts_utc=timestamp_at(1))

    def ingest_and_get_counts(*events):
        return collect_sorted_rows(
            job.catch_up(write_inbox_file(tmp_path / "in", EVENTS, list(events)))
        )

    assert ingest_and_get_counts(late_event, make_event(None, timestamp_at(0))) == [
        (day(0), "A", 0, 1, 0)
    ]
    assert job.late_batches.read().count() == 1
    assert ingest_and_get_counts(on_time_event) == [(day(0), "A", 1, 0, 1)]
    assert job.late_batches.read().count() == 0
    assert collect_sorted_rows(
        job.batches.read(), "transfer_id", "ingested_ts_utc"
    ) == [(1, timestamp_at(1, micros=1))]
    assert job.quarantine.read().count() == 1


def test_redelivered_file_replaces_its_previous_site_days(spark, tmp_path):
    job = streaming.ExtractIngestStream(spark, str(tmp_path / "out"))

    def ingest_and_get_sites(file_id, offset, *lines):
        file = landed(
            file_id,
            "events",
            "\n".join(["site_id,event_ts_utc", *lines]),
            "a.csv",
            offset,
        )
        return collect_sorted_values(
            job.catch_up(write_inbox_file(tmp_path / "in", LANDED_FILES, [file])),
            "site_id",
        )

    assert ingest_and_get_sites(1, 5, "first,2025-11-03T10:00:00Z", "torn") == ["first"]
    assert ingest_and_get_sites(2, 6, "second,2025-12-03T10:00:00Z") == ["second"]
    assert ingest_and_get_sites(3, 4, "stale,2025-11-03T10:00:00Z") == ["second"]
    assert ingest_and_get_sites(4, 7) == []
    assert collect_sorted_rows(job.quarantine.read(), "file_id", "line") == [
        (1, "torn")
    ]


def test_failure_matches_deployment_from_previous_week(spark, tmp_path):
    job = streaming.DeploymentFailureStream(spark, str(tmp_path / "out"))
    write_inbox_file(
        tmp_path / "in", DEPLOYMENTS, [make_deployment(1, "A", timestamp_at(6, 20))]
    )

    def ingest_and_get_matches(source, *records):
        return collect_sorted_values(
            job.catch_up(write_inbox_file(tmp_path / "in", source, list(records))),
            "deployment_id",
        )

    assert ingest_and_get_matches(EVENTS) == []
    assert ingest_and_get_matches(
        EVENTS, make_event("A", timestamp_at(7), "failed")
    ) == [1]
    assert ingest_and_get_matches(
        DEPLOYMENTS, make_deployment(2, "A", timestamp_at(6, 21))
    ) == [1, 2]


def test_day_is_finalized_once_and_accepts_late_batches_until_then(spark, tmp_path):
    job = streaming.FinalizedDayStream(spark, str(tmp_path / "out"))

    def ingest_and_get_finalized_days(*timestamps):
        inbox = write_inbox_file(
            tmp_path / "in",
            EVENTS,
            [make_event("A", timestamp) for timestamp in timestamps],
        )
        return collect_sorted_rows(job.catch_up(inbox), "event_date", "batches_total")

    write_inbox_file(
        tmp_path / "in",
        EVENTS,
        [make_event("wrong clock", timestamp_at(900), ingested_ts_utc=timestamp_at(0))],
    )
    assert ingest_and_get_finalized_days(timestamp_at(0), timestamp_at(11, 23)) == []
    assert ingest_and_get_finalized_days(timestamp_at(0, 23), timestamp_at(12, 0)) == [
        (day(0), 2)
    ]
    assert ingest_and_get_finalized_days(
        timestamp_at(0), timestamp_at(1), timestamp_at(13)
    ) == [(day(0), 2), (day(1), 1)]
    assert collect_sorted_values(job.set_aside.read(), "reason") == [
        "dated_after_arrival",
        "delivered_after_settlement",
    ]


def test_far_future_event_without_ingestion_time_finalizes_no_days(spark, tmp_path):
    job = streaming.FinalizedDayStream(spark, str(tmp_path / "out"), grace_days=2)
    null_ingestion_events = [
        make_event("A", timestamp_at(offset), ingested_ts_utc=None)
        for offset in (0, 9_000)
    ]
    grace_boundary_events = [
        make_event("A", timestamp_at(0), ingested_ts_utc=timestamp_at(3, 0, micros))
        for micros in (-1, 0)
    ]

    assert (
        collect_sorted_rows(
            job.catch_up(
                write_inbox_file(tmp_path / "in", EVENTS, null_ingestion_events)
            )
        )
        == []
    )
    finalized_df = job.catch_up(
        write_inbox_file(
            tmp_path / "in",
            EVENTS,
            [
                *grace_boundary_events,
                make_event("A", timestamp_at(1)),
                make_event("A", timestamp_at(3)),
            ],
        )
    )

    assert collect_sorted_rows(finalized_df, "event_date", "batches_total") == [
        (day(0), 2)
    ]
    assert collect_sorted_values(job.pending(), "event_date") == [
        day(1),
        day(3),
        day(9_000),
    ]
    assert collect_sorted_values(job.set_aside.read(), "reason") == [
        "arrived_after_grace_period"
    ]


@pytest.mark.parametrize("newest_first", [False, True])
def test_finalization_is_independent_of_file_split_and_order_and_accounts_for_every_row(
    spark, odd_dir, tmp_path, monkeypatch, newest_first
):
    events = sorted(
        generate_edge_case_fleet()[EVENTS.name],
        key=lambda row: row["event_ts_utc"] or timestamp_at(0),
        reverse=newest_first,
    )
    for file_index in range(3):
        inbox = write_inbox_file(
            tmp_path / "in",
            EVENTS,
            events[file_index * len(events) // 3 : (file_index + 1) * len(events) // 3],
        )
    extracts = ExtractFolder(spark, inbox)
    job = streaming.FinalizedDayStream(spark, str(tmp_path / "out"))
    monkeypatch.setattr(
        extracts, "stream", partial(extracts.stream, micro_batch_bytes=1)
    )

    finalized_df = job.catch_up(extracts)

    assert job.counted.has_load(2)
    assert_same_rows(
        finalized_df,
        connect_duckdb(odd_dir)
        .sql(build_statement("stream_settled_days"))
        .to_arrow_table(),
    )
    count_dfs = [
        job.counted.read(matching=finalized_df.select("event_date", "site_id")),
        job.pending(),
    ]
    assert sum(
        sum(collect_sorted_values(df, "event_rows")) for df in count_dfs
    ) + job.set_aside.read().count() == len(events)


def test_finalized_day_stream_polls_at_configured_interval(
    spark, tmp_path, monkeypatch
):
    job = streaming.FinalizedDayStream(spark, str(tmp_path / "out"), grace_days=0)

    def raise_on_sleep(seconds):
        raise InterruptedError(f"asked to wait {seconds} s")

    monkeypatch.setattr(streaming.settled, "sleep", raise_on_sleep)
    with pytest.raises(InterruptedError, match="wait 300 s"):
        job.keep_up(
            write_inbox_file(
                tmp_path / "in",
                EVENTS,
                [make_event("A", timestamp_at(0)), make_event("A", timestamp_at(1))],
            ),
            "5 minutes",
        )

    assert collect_sorted_values(job.result(), "event_date") == [day(0)]
