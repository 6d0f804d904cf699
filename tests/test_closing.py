"""Test that closing a week produces the same models as a full rebuild, even if the load is interrupted or rerun."""

import pytest

from ferrywatch import OutputFolder
from ferrywatch.plans.closing import CHECK_RESULTS, HistoryStore, close_week
from ferrywatch.plans.publish import REPORT
from ferrywatch.plans.rebuild import BATCH_MART, CORE, FLAGGED, RULE_MART, WEEKLY
from ferrywatch.sources.filesystem import Folder
from ferrywatch.sources.schemas import DAILY, LANDED_FILES
from ferrywatch.sources.stored_table import LoadConflictError
from tests.support import (
    assert_same_rows,
    timestamp_at,
    daily,
    make_event,
    make_source_df,
    landed,
    make_health_model,
    collect_sorted_rows,
    count_rows_read,
    make_rule_result,
    shuffle_writes,
    make_constant_daily_rows,
    task_metrics,
    collect_sorted_values,
)


def csv_text(records: list[dict], *more_lines: str) -> str:
    lines = [
        ",".join(
            "" if value is None else str(value).replace(" ", "T")
            for value in row.values()
        )
        for row in records
    ]
    return "\n".join([",".join(records[0]), *lines, *more_lines])


def test_close_week_upserts_site_days_and_refreshes_all_models(
    spark, tmp_path, monkeypatch
):
    unchanged = {
        "transfer_daily": [
            daily("A", 0, p95=200),
            daily("A", None),
            daily(None, 0),
            *make_constant_daily_rows("untouched", range(3)),
        ],
        "transfer_events": [make_event("A", timestamp_at(0), retries=1)],
        "quality_results": [make_rule_result("A", 0, "R-1", 20)],
    }
    replaced = {
        "transfer_daily": make_constant_daily_rows("A", [1, 1]),
        "transfer_events": [make_event("A", timestamp_at(1), "failed")],
        "quality_results": [make_rule_result("A", 1, "R-1", 99)],
    }
    incoming = {
        "transfer_daily": make_constant_daily_rows("A", [1, 7, 8, 8], p95=100),
        "transfer_events": [
            make_event("A", timestamp_at(1)),
            make_event("A", timestamp_at(7), "failed"),
        ],
        "quality_results": [make_rule_result("A", 1, "R-2", 1)],
    }
    csv_texts = [
        csv_text([*incoming["transfer_daily"], daily(None, 7)], "torn"),
        *map(csv_text, list(incoming.values())[1:]),
    ]
    files_df = make_source_df(
        spark,
        LANDED_FILES,
        map(landed, [1, 2, 3], ["daily", "events", "quality"], csv_texts),
    )
    history = HistoryStore(spark, str(tmp_path / "store"), buckets=2)
    output = OutputFolder(spark, str(tmp_path))
    history.seed(
        make_health_model(
            spark, **{name: unchanged[name] + replaced[name] for name in unchanged}
        ).extracts
    )

    def fail_on_core_commit(
        folder, name, content, original_publish=Folder.publish_note
    ):
        if folder.path.endswith(CORE) and content.get("load") == "week":
            raise OSError("the job died")
        original_publish(folder, name, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="the job died"):
        patch.setattr(Folder, "publish_note", fail_on_core_commit)
        history.load_files("week", files_df)
    result = close_week(history, "week", files_df, output)

    assert result.was_new and not history.load_files(
        "week", files_df.orderBy("csv_text")
    )
    with pytest.raises(LoadConflictError):
        history.load_files("week", files_df.limit(1))
    rebuilt = make_health_model(
        spark, **{name: unchanged[name] + incoming[name] for name in unchanged}
    )
    expected = {
        CORE: rebuilt.core,
        BATCH_MART: rebuilt.batch_mart,
        RULE_MART: rebuilt.rule_mart,
        WEEKLY: rebuilt.weekly,
    }
    for name, expected_df in (
        expected | {FLAGGED: rebuilt.core.filter("any_flag")}
    ).items():
        assert_same_rows(history.models[name].read(), expected_df)
    assert collect_sorted_rows(result.scorecard, "site_id", "status") == [
        ("A", "REVIEW (1 flagged days)")
    ]
    assert collect_sorted_values(history.quarantine[DAILY].read(), "reason") == [
        "missing_site_or_date",
        "wrong number of fields",
    ]
    assert not result.verdict.passed and output.row_count(CHECK_RESULTS) == 16
    assert "**Week of Nov 10–Nov 16, 2025**" in collect_sorted_values(
        output.read(REPORT), "line"
    )


def test_load_does_not_shuffle_stored_events_for_other_days(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    earlier_events = [
        make_event("A", timestamp_at(n % 6), transfer_id=n) for n in range(20_000)
    ]
    last_day_events = [
        make_event(site, timestamp_at(6), transfer_id=-1) for site in ("A", "B", None)
    ] + [make_event("A", None, transfer_id=-2)]
    events_csv = csv_text(
        [make_event("A", timestamp_at(offset), transfer_id=-3) for offset in (6, 7)]
    )
    history = HistoryStore(spark, str(tmp_path))

    with shuffle_writes(spark) as shuffle_metrics:
        history.seed(
            make_health_model(
                spark,
                transfer_daily=make_constant_daily_rows("A", range(7)),
                transfer_events=earlier_events + last_day_events,
            ).extracts
        )
        history.load_files(
            "week",
            make_source_df(spark, LANDED_FILES, [landed(1, "events", events_csv)]),
        )
        stored_rows = collect_sorted_rows(
            history.extracts.events, "transfer_id", "site_id"
        )

    assert stored_rows == [
        (-3, "A"),
        (-3, "A"),
        (-2, "A"),
        (-1, "B"),
        (-1, None),
        *[(n, "A") for n in range(20_000)],
    ]
    assert 0 < shuffle_metrics["rows"] < 1_000


def test_load_skips_unaffected_rule_results_and_scorecard_skips_model_scan(
    spark, tmp_path
):
    rule_results = [make_rule_result("A", n % 7, f"R-{n}", 1) for n in range(20_000)]
    files_df = make_source_df(
        spark,
        LANDED_FILES,
        [landed(1, "daily", csv_text(make_constant_daily_rows("A", [7])))],
    )
    history = HistoryStore(spark, str(tmp_path / "store"), buckets=1)
    history.seed(
        make_health_model(
            spark,
            transfer_daily=make_constant_daily_rows("A", range(7)),
            quality_results=rule_results,
        ).extracts
    )

    with task_metrics(spark) as close_week_tasks:
        result = close_week(
            history, "week", files_df, OutputFolder(spark, str(tmp_path))
        )
    with task_metrics(spark) as scorecard_tasks:
        assert collect_sorted_rows(result.scorecard, "site_id", "status") == [
            ("A", "OK")
        ]

    assert count_rows_read(close_week_tasks) < 1.1 * len(
        rule_results
    ), "only the checks need the stored rule results"
    assert count_rows_read(scorecard_tasks) <= 1


def test_core_matches_rebuild_after_single_source_empty_and_interrupted_loads(
    spark, tmp_path, monkeypatch
):
    daily_rows = [
        *make_constant_daily_rows("A", [0, 0, 1, 2]),
        daily("A", None, p95=900),
        daily(None, 1),
        daily("B", 1, received=None),
    ]
    events = [
        make_event("A", timestamp_at(0), retries=2),
        make_event("B", timestamp_at(1)),
    ]
    rule_results = [
        make_rule_result("A", 0, None, 30),
        make_rule_result("A", 3, "R-1", 40),
    ]
    history = HistoryStore(spark, str(tmp_path), buckets=1)
    history.seed(
        make_health_model(
            spark,
            transfer_daily=daily_rows,
            transfer_events=events,
            quality_results=rule_results,
        ).extracts
    )

    def apply_load(name, kind, stored_rows, new_rows):
        stored_rows += new_rows
        history.load_files(
            name,
            make_source_df(
                spark,
                LANDED_FILES,
                [landed(1, kind, csv_text(new_rows))] if new_rows else [],
            ),
        )

    def assert_matches_full_rebuild():
        rebuilt = make_health_model(
            spark,
            transfer_daily=daily_rows,
            transfer_events=events,
            quality_results=rule_results,
        )
        assert_same_rows(history.models[CORE].read(), rebuilt.core)
        assert_same_rows(
            history.models[FLAGGED].read(), rebuilt.core.filter("any_flag")
        )

    apply_load(
        "late/batch", "events", events, [make_event("A", timestamp_at(1), "failed")]
    )
    apply_load(
        "late days",
        "daily",
        daily_rows,
        make_constant_daily_rows("A", [3] * 6, p95=100),
    )
    apply_load("nothing", "daily", daily_rows, [])
    assert_matches_full_rebuild()
    assert history.models[CORE].loads() >= {"late/batch", "late days", "nothing"}

    with monkeypatch.context() as patch:
        patch.setattr(HistoryStore, "_refresh_sites", lambda *_: None)
        apply_load(
            "unfinished", "quality", rule_results, [make_rule_result("A", 2, "R-2", 50)]
        )
    apply_load("next", "daily", daily_rows, make_constant_daily_rows("A", [4]))
    assert_matches_full_rebuild()
    history.models[CORE].compact()
    assert history.models[CORE].written_by("next") is None
