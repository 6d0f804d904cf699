"""End-to-end tests for the CLI commands and their exit codes."""

import csv
from pathlib import Path

import pytest

from ferrywatch import OutputFolder
from ferrywatch.cli import EXIT_CHECKS_FAILED, EXIT_STOPPED_EARLY, EXIT_SUCCESS, main
from ferrywatch.queries import get_query_catalog
from ferrywatch.streaming import LiveFlagStream
from tests.story import SCENARIO_TABLES
from tests.support import (
    timestamp_at,
    daily,
    day,
    make_event,
    make_rule_result,
    update,
    write_extracts,
)

WEEK_RECORDS = {
    "daily": [
        daily("A", offset, p95=400 if offset == 6 else 300, region="north")
        for offset in range(7)
    ],
    "events": [
        make_event("A", timestamp_at(offset).isoformat()) for offset in range(7)
    ],
    "quality": [make_rule_result("A", offset, "R-1", 1) for offset in range(7)],
}


def write_csv(path: Path, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, list(records[0]))
        writer.writeheader()
        writer.writerows(records)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*arguments: str) -> tuple[int, str]:
        exit_code = main(
            [
                *arguments,
                "--input",
                str(tmp_path / "in"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_rebuild_and_validate_with_custom_csv_file_names(spark, run, tmp_path):
    table_args = []
    for table, name in [
        ("transfer_daily", "daily"),
        ("transfer_events", "events"),
        ("quality_results", "quality"),
    ]:
        write_csv(tmp_path / "in" / f"{name}.csv", WEEK_RECORDS[name])
        table_args += ["--table", f"{table}={name}.csv"]

    assert (
        run("rebuild", *table_args, "--stop-after-minutes", "0")[0]
        == EXIT_STOPPED_EARLY
    )
    exit_code, stdout = run(
        "rebuild", *table_args, "--resume", "--latency-ratio", "1.25"
    )
    assert (
        exit_code == EXIT_SUCCESS
        and "7 site-days (1 flagged) and 1 site-weeks" in stdout
    )
    assert (
        OutputFolder(spark, str(tmp_path / "out")).read("flagged_days").first().region
        == "north"
    )

    exit_code, stdout = run("validate", *table_args)
    assert exit_code == EXIT_SUCCESS and "0 of 16 checks failed" in stdout


def test_rebuild_from_landing_folder(run, tmp_path):
    for kind, records in WEEK_RECORDS.items():
        write_csv(tmp_path / "in" / kind / "week.csv", records)

    exit_code, stdout = run("rebuild-from-files", "--format", "parquet")

    assert exit_code == EXIT_SUCCESS and "7 site-days (0 flagged)" in stdout


def test_close_week_from_landing_folder(run, tmp_path):
    for kind, records in WEEK_RECORDS.items():
        write_csv(tmp_path / "in" / kind / "week.csv", records)

    exit_code, stdout = run(
        "close-week",
        "--load",
        "week 45",
        "--history",
        write_extracts(tmp_path / "history"),
    )

    assert (
        exit_code == EXIT_SUCCESS
        and "Applied load week 45. 0 of 16 checks failed" in stdout
    )


def test_refresh_reports_late_arriving_failure_without_rebuild(spark, run, tmp_path):
    write_csv(tmp_path / "in" / "days.csv", WEEK_RECORDS["daily"])
    write_csv(
        tmp_path / "in" / "late.csv",
        [make_event("A", timestamp_at(2).isoformat(), "failed")],
    )

    assert (
        run("refresh", "--load", "first", "--table", "transfer_daily=days.csv")[0]
        == EXIT_SUCCESS
    )
    assert (
        run("refresh", "--load", "second", "--table", "transfer_events=late.csv")[0]
        == EXIT_SUCCESS
    )
    assert (
        "Skipped load second"
        in run("refresh", "--load", "second", "--table", "transfer_events=late.csv")[1]
    )

    report_lines = [
        row.line
        for row in OutputFolder(spark, str(tmp_path / "out"))
        .read("scorecard")
        .collect()
    ]
    assert (
        report_lines[-1]
        == "- **A, Nov 5–Nov 5** (retries, 1 days): 1 failed batches. Recovered Nov 6."
    )


def test_stream_applies_stream_specific_options(spark, run, tmp_path):
    history = [daily("A", 0, p95=100), daily("A", 1), daily("A", 2)]
    write_extracts(
        tmp_path / "in", transfer_daily=history, daily_updates=[update(1, 9, "A", 3)]
    )

    assert (
        run("stream", "live-flags", "--period-end", day(1).isoformat())[0]
        == EXIT_SUCCESS
    )

    assert LiveFlagStream(spark, str(tmp_path / "out")).result().first().flag_latency


@pytest.mark.parametrize(
    ("arguments", "expected_code", "expected_text", "written"),
    [
        (
            ["validate"],
            EXIT_CHECKS_FAILED,
            "FAIL   7  events_match_daily_site_days",
            None,
        ),
        (
            ["rebuild-clean"],
            EXIT_SUCCESS,
            "transfer_daily: 112 kept, 0 quarantined, 0 copies",
            "weekly_rollup",
        ),
        (["publish"], EXIT_SUCCESS, "Wrote 10 data lines", "scorecard"),
        (["query", "site_baselines"], EXIT_SUCCESS, "site_baselines", "site_baselines"),
    ],
)
def test_command_exit_code_and_output(
    run, tmp_path, arguments, expected_code, expected_text, written
):
    write_extracts(tmp_path / "in", **SCENARIO_TABLES)

    exit_code, stdout = run(*arguments)

    assert exit_code == expected_code and expected_text in stdout
    assert (
        (tmp_path / "out" / written).is_dir()
        if written
        else not (tmp_path / "out").exists()
    )


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == EXIT_SUCCESS

    stdout = capsys.readouterr().out
    assert all(
        query.__doc__ and f"  {name}: " in stdout
        for name, query in get_query_catalog().items()
    )
