"""Tests that stored tables reach the same state when loads are split, reordered, replayed or interrupted."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ferrywatch import OutputFolder
from ferrywatch.operators.weekly import weekly_rollup
from ferrywatch.plans.incremental import (
    BatchMartStore,
    DailyStore,
    EventStore,
    load_or_compute_baselines,
)
from ferrywatch.plans.refresh import ModelStore
from ferrywatch.sources import stored_table
from ferrywatch.sources.filesystem import Folder
from ferrywatch.sources.schemas import DAILY, EVENTS, QUALITY, UPDATES
from ferrywatch.sources.stored_table import (
    LoadConflictError,
    ReplaceByKeyTable,
    StoredTable,
    partition_by_week,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    daily,
    day,
    make_event,
    make_source_df,
    make_health_model,
    collect_sorted_rows,
    shuffle_writes,
    make_constant_daily_rows,
    update,
    collect_sorted_values,
)


@pytest.fixture
def table(spark, tmp_path) -> ReplaceByKeyTable:
    daily_table = ReplaceByKeyTable(
        spark,
        str(tmp_path),
        DAILY.schema,
        partition_by_week("event_date"),
        keys=["event_date", "site_id"],
    )
    assert daily_table.read().count() == 0
    daily_table.append(
        "first", make_source_df(spark, DAILY, make_constant_daily_rows("A", [0, 7, 14]))
    )
    return daily_table


def count_rows_per_file(folder: Path) -> dict[Path, int]:
    """Return the row count of each Parquet data file under ``folder``."""
    return {
        path: pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    }


def test_append_preserves_existing_files(spark, table):
    files_before = set(table.read().inputFiles())

    table.append(
        "a/b c", make_source_df(spark, DAILY, [daily("B", 8), daily("C", None)])
    )

    assert files_before < set(table.read().inputFiles())
    assert collect_sorted_values(table.read({"2025-11-10"}), "site_id") == ["A", "B"]
    assert table.read().count() == 5


def test_replace_with_empty_dataframe_deletes_matching_keys(spark, table):
    table.replace(
        "second",
        make_source_df(spark, DAILY, [daily("A", 7)]),
        make_source_df(spark, DAILY, []),
    )

    assert collect_sorted_values(table.read(), "event_date") == [day(0), day(14)]


def test_reusing_load_id_with_different_rows_raises_conflict(spark, table):
    table.append(
        "second",
        make_source_df(spark, DAILY, [daily("B", 0, received=None, delivered=5)]),
    )

    assert not table.append(
        "first", make_source_df(spark, DAILY, make_constant_daily_rows("A", [14, 7, 0]))
    )
    for load_id, rows in [
        ("first", make_constant_daily_rows("A", [0, 7, 14, 14])),
        ("second", [daily("B", 0, 5, None, 5)]),
    ]:
        with pytest.raises(LoadConflictError, match=load_id):
            table.append(load_id, make_source_df(spark, DAILY, rows))
    assert table.read().count() == 4


def test_file_count_is_independent_of_task_count(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": 40})
    daily_df = make_source_df(
        spark,
        DAILY,
        [daily(site, offset) for site in "ABCDEFGH" for offset in range(63)],
    ).repartition(40)

    StoredTable(
        spark, str(tmp_path), DAILY.schema, partition_by_week("event_date")
    ).append("nine weeks", daily_df)

    assert len(count_rows_per_file(tmp_path)) == 9


def test_small_segments_are_compacted_without_rewriting_large_one_and_can_be_expired(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "SEGMENTS_PER_FOLD", 3)
    table.append(
        "large",
        make_source_df(spark, DAILY, [daily(str(n**3), 0, n) for n in range(20_000)]),
    )
    large_files = set(table.read().inputFiles())
    for load_id, offset in enumerate([0, 14, 0, 7, 0], start=1):
        updated_df = make_source_df(spark, DAILY, [daily("A", offset, p95=load_id)])
        table.replace(
            load_id, updated_df, updated_df if offset < 14 else updated_df.limit(0)
        )
    assert large_files < set(table.read().inputFiles())

    for max_segments in (5, 1):
        for folder in table.obsolete_folders():
            shutil.rmtree(folder)
        assert len(list((tmp_path / "rows").iterdir())) <= max_segments
        updated_df = table.read().filter("site_id = 'A'")
        assert collect_sorted_rows(updated_df, "event_date", "p95_latency_seconds") == [
            (day(0), 5),
            (day(7), 4),
        ]
        table.compact()
    assert all(map(table.has_load, ["first", 1, 2, 3, 4, 5]))


def test_load_failure_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    incoming_df = make_source_df(spark, DAILY, [daily("B", 0)])

    def fail_commit(*_):
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_note", fail_commit)
        table.append("second", incoming_df)
    assert (table.has_load("second"), table.read().count()) == (False, 3)

    for _ in range(2):
        table.append("second", incoming_df)
    assert table.read().count() == 4


def test_older_update_never_overwrites_newer_update(spark, tmp_path):
    store = DailyStore(spark, str(tmp_path))
    newer = make_source_df(
        spark, UPDATES, [update(1, 9, "A", 0, p95=None), update(2, 9, None, 0)]
    )
    older = make_source_df(
        spark, UPDATES, [update(7, 8, "A", 0, p95=1), update(8, 8, "A", 30, p95=2)]
    )

    store.seed(
        make_source_df(
            spark,
            DAILY,
            [
                daily("A", 0),
                daily("A", 1, p95=5),
                daily("A", 1, p95=6),
                daily("A", None),
            ],
        )
    )
    for load_id, updates in [
        ("newer", newer),
        ("older", older),
        ("newer", newer),
        ("older, resent", older),
    ]:
        store.apply(load_id, updates)

    assert collect_sorted_rows(
        store.table.read(), "event_date", "p95_latency_seconds", "update_id"
    ) == [
        (day(0), None, 1),
        (day(1), 6, None),
        (day(30), 2, 8),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "update_id", "site_id") == [
        (2, None),
        (None, "A"),
    ]


def test_rerun_overwrites_all_columns_of_failed_event(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    rerun = make_event("A", timestamp_at(40), ingested_ts_utc=timestamp_at(41))
    failure = make_event(
        "A", timestamp_at(0), "failed", retries=3, error_text="timed out"
    )

    for load_id, rows in enumerate(
        [
            [rerun],
            [failure, make_event("A", timestamp_at(0), transfer_id=None)],
            [failure],
        ]
    ):
        store.apply(load_id, make_source_df(spark, EVENTS, rows))

    assert_same_rows(store.table.read(), make_source_df(spark, EVENTS, [rerun]))
    assert store.quarantine.read().count() == 1


def test_event_load_shuffles_once_and_replay_skips_shuffle(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    events = [make_event("A", timestamp_at(0), transfer_id=n) for n in range(2_000)]

    with shuffle_writes(spark) as shuffle_metrics:
        loads = [("first", events), ("second", events[:1]), ("first", events[::-1])]
        assert [
            store.apply(load_id, make_source_df(spark, EVENTS, rows))
            for load_id, rows in loads
        ] == [True, True, False]

    assert 2_000 <= shuffle_metrics["rows"] < 2_500
    assert not store.apply("first", make_source_df(spark, EVENTS, events + events[:1]))
    with pytest.raises(LoadConflictError):
        store.apply("first", make_source_df(spark, EVENTS, events[1:]))


def test_event_load_writes_only_incoming_rows(spark, tmp_path):
    def make_events_df(ids):
        return make_source_df(
            spark,
            EVENTS,
            [make_event("A", timestamp_at(0), transfer_id=n * 10**9) for n in ids],
        )

    EventStore(spark, str(tmp_path)).apply("history", make_events_df(range(100)))
    reopened_store = EventStore(spark, str(tmp_path))
    reopened_store.apply("today", make_events_df([98, 99, 100]))

    assert sum(count_rows_per_file(tmp_path).values()) == 103
    assert reopened_store.table.read().count() == 101


@pytest.mark.parametrize("fleet_size", [40, 800])
def test_rows_written_by_updates_are_independent_of_fleet_size(
    spark, tmp_path, fleet_size
):
    store = ModelStore(spark, str(tmp_path))
    store.apply(
        "history",
        {
            DAILY: make_source_df(
                spark,
                DAILY,
                [daily(str(n // 14), n % 14) for n in range(14 * fleet_size)],
            )
        },
    )
    row_count_before = sum(count_rows_per_file(tmp_path).values())

    store.apply(
        "today",
        {
            UPDATES: make_source_df(
                spark, UPDATES, [update(n, 20, str(n), 3, p95=999) for n in range(30)]
            )
        },
    )

    # Rows written per site: 1 update, 14 core rows, 2 weekly rows, and 1 key row in each of those two tables.
    assert sum(count_rows_per_file(tmp_path).values()) - row_count_before == 30 * (
        1 + 14 + 2 + 2
    )
    assert (
        store.core.read().count(),
        store.core.read().filter("any_flag").count(),
    ) == (14 * fleet_size, 30)


def test_late_arriving_batches_update_their_day_and_replay_is_idempotent(
    spark, tmp_path
):
    store = BatchMartStore(spark, str(tmp_path))
    late_events = make_source_df(
        spark,
        EVENTS,
        [
            make_event("A", timestamp_at(0), "failed", retries=2),
            make_event("A", timestamp_at(20)),
        ],
    )

    store.apply(1, make_source_df(spark, EVENTS, [make_event("A", timestamp_at(0))]))
    store.apply(2, late_events)
    store.apply(2, late_events)

    assert collect_sorted_rows(store.table.read()) == [
        (day(0), "A", 2, 1, 1, 2, 60, 1, 2),
        (day(20), "A", 1, 0, 0, 0, 60, 2, 2),
    ]


def test_frozen_baselines_are_not_recomputed(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    original = make_health_model(
        spark, transfer_daily=[daily("A", 27, p95=100), daily("A", 28, p95=900)]
    ).extracts
    restated = make_health_model(
        spark, transfer_daily=[daily("A", 27, p95=500)]
    ).extracts

    for extracts in (original, restated):
        assert collect_sorted_values(
            load_or_compute_baselines(extracts, output), "baseline_p95_s"
        ) == [100.0]
