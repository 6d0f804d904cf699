"""Check that rebuilds overwrite their outputs, resume after any interruption, and account for every source row."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ferrywatch import (
    ExtractFolder,
    HealthModel,
    OutputFolder,
    Thresholds,
    publish_scorecard,
    rebuild,
)
from ferrywatch.operators.fan_out import FanOutError
from ferrywatch.plans.intake import (
    CleaningCounts,
    clean_extracts,
    quarantine_table_name,
    rebuild_from_clean_rows,
    table_name,
)
from ferrywatch.plans.publish import REPORT, publish_trends
from ferrywatch.plans.rebuild import (
    BATCH_MART,
    CORE,
    FLAGGED,
    OUTPUTS,
    RULE_MART,
    WEEKLY,
    BuildCounts,
    RebuildStopped,
)
from ferrywatch.plans.refresh import ModelStore
from ferrywatch.sources.schemas import (
    BATCH_MART_SCHEMA,
    CORE_SCHEMA,
    DAILY,
    EVENTS,
    QUALITY,
)
from tests.story import SCENARIO_TABLES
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
    make_constant_daily_rows,
    task_metrics,
    collect_sorted_values,
    write_extracts,
)


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("story"), **SCENARIO_TABLES)


@pytest.fixture(scope="module")
def undisturbed(spark, story_dir, tmp_path_factory) -> OutputFolder:
    output_dir = str(tmp_path_factory.mktemp("undisturbed"))
    assert rebuild(spark, story_dir, output_dir) == BuildCounts(
        site_days=112, flagged_days=7, site_weeks=16
    )
    return OutputFolder(spark, output_dir)


def list_part_files(output: OutputFolder, name: str) -> list[Path]:
    return sorted(Path(output.path_of(name)).glob("part-*"))


def text_of(output: OutputFolder, name: str) -> list[str]:
    return "".join(
        part.read_text(encoding="utf-8") for part in list_part_files(output, name)
    ).splitlines()


def get_completed_outputs(output: OutputFolder) -> set[str]:
    return set(filter(output.is_complete, OUTPUTS))


def interrupt_rebuild_after_marts(spark, input_dir: str, output_dir: str) -> None:
    staging = OutputFolder(spark, output_dir).drafts
    with pytest.raises(RebuildStopped):
        rebuild(
            spark,
            input_dir,
            output_dir,
            should_stop=lambda: staging.is_complete(BATCH_MART),
        )
    assert get_completed_outputs(staging) == {BATCH_MART, RULE_MART}


def test_outputs_are_csv_with_headers_and_match_lazy_models(
    spark, story_dir, undisturbed
):
    model = HealthModel.from_folder(spark, story_dir)
    expected = {
        CORE: model.core,
        BATCH_MART: model.batch_mart,
        RULE_MART: model.rule_mart,
        WEEKLY: model.weekly,
        FLAGGED: model.core.filter("any_flag"),
    }

    assert text_of(undisturbed, CORE)[0] == ",".join(CORE_SCHEMA.fieldNames())
    for name, expected_df in expected.items():
        assert_same_rows(undisturbed.read(name), expected_df)


def test_report_sections_are_written_in_order(undisturbed):
    lines = text_of(undisturbed, REPORT)

    assert lines[:3] == ["# Transfer scorecard", "", "**Week of Nov 24–Nov 30, 2025**"]
    assert lines[11] == (
        "| slow | 70,000 | +0.0% | 99.0% (99.0%) | 100.0% (100.0%) | 1200s (300s) | 0 / 2 | REVIEW (2 flagged days) |"
    )
    assert (
        lines[13]
        == "Fleet this week: 280,000 records received, 99.0% delivered, 100.0% of deliveries valid."
    )
    assert [line.split(",")[0] for line in lines[-4:]] == [
        "- **blip",
        "- **outage",
        "- **bad-data",
        "- **slow",
    ]


def test_multi_part_report_preserves_order_and_numbering(
    spark, settings, story_dir, undisturbed, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    output = OutputFolder(spark, str(tmp_path))
    output.write(REPORT, spark.range(3).selectExpr("'an older report' AS line"), "text")

    numbered_lines = collect_sorted_rows(
        publish_scorecard(spark, story_dir, str(tmp_path))
    )

    assert len(list_part_files(output, REPORT)) > 3
    assert text_of(output, REPORT) == text_of(undisturbed, REPORT)
    assert [row[:2] for row in numbered_lines] == list(
        enumerate(["week", *["site"] * 4, "fleet", *["incident"] * 4], 1)
    )


def test_resume_skips_completed_outputs(
    spark, story_dir, undisturbed, tmp_path, monkeypatch
):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(RebuildStopped, match="before the core"):
        rebuild(
            spark,
            story_dir,
            str(tmp_path),
            should_stop=lambda: output.drafts.is_complete(BATCH_MART),
        )
    assert get_completed_outputs(output.drafts) == {BATCH_MART, RULE_MART}
    original_parts = [part.name for part in list_part_files(output.drafts, BATCH_MART)]

    # The second attempt fails mid-write and leaves a partially written file.
    def write_or_fail(folder, name, *args, original_write=OutputFolder.write):
        if name != WEEKLY:
            return original_write(folder, name, *args)
        Path(folder.path_of(WEEKLY)).mkdir()
        Path(folder.path_of(WEEKLY), "part-00000.csv").write_text(
            "site_id,week_start\nhalf a ro"
        )
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the connection"
    ):
        patch.setattr(OutputFolder, "write", write_or_fail)
        rebuild(spark, story_dir, str(tmp_path), resume=True)
    assert (get_completed_outputs(output), get_completed_outputs(output.drafts)) == (
        set(),
        set(OUTPUTS) - {WEEKLY},
    )

    assert rebuild(spark, story_dir, str(tmp_path), resume=True) == BuildCounts(
        112, 7, 16
    )
    assert [part.name for part in list_part_files(output, BATCH_MART)] == original_parts
    for name in OUTPUTS:
        assert_same_rows(output.read(name), undisturbed.read(name))


def test_rebuild_stopped_after_marts_does_not_compute_core(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "in", transfer_daily=make_constant_daily_rows("A", range(1_000))
    )

    with task_metrics(spark) as tasks:
        interrupt_rebuild_after_marts(spark, input_dir, str(tmp_path / "out"))

    assert count_rows_read(tasks) < 1_000


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_resume_matches_lazy_models_on_edge_case_and_empty_input(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    output = OutputFolder(spark, str(tmp_path))
    interrupt_rebuild_after_marts(spark, input_dir, str(tmp_path))

    counts = rebuild(spark, input_dir, str(tmp_path), resume=True)

    model = HealthModel.from_folder(spark, input_dir)
    assert counts.site_days == model.extracts.daily.count()
    for name, expected_df in {
        CORE: model.core,
        WEEKLY: model.weekly,
        FLAGGED: model.core.filter("any_flag"),
    }.items():
        assert_same_rows(output.read(name), expected_df)


def test_rebuild_scans_core_at_most_five_times(spark, tmp_path):
    daily_rows = [
        *make_constant_daily_rows("A", range(999)),
        daily("A", 999, p95=900),
        daily("A", None),
        daily(None, 1_010),
    ]
    input_dir = write_extracts(tmp_path / "in", transfer_daily=daily_rows)
    output = OutputFolder(spark, str(tmp_path / "out"))

    with task_metrics(spark) as tasks:
        rebuild(spark, input_dir, str(tmp_path / "out"))

    extract_scans, core_scans = 3, 5
    assert count_rows_read(tasks) < (extract_scans + core_scans + 0.5) * len(daily_rows)
    # The latest row has a null site, so it starts no new reporting week, but it shows that data continues past the incident.
    lines = text_of(output, REPORT)
    assert (
        lines[2] == "**Week of Jul 24–Jul 30, 2028**"
        and "Recovered Jul 30" in lines[-1]
    )


def test_previous_outputs_stay_readable_until_rebuild_completes(
    spark, story_dir, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    lenient_thresholds = Thresholds(retry_alert=3)
    rebuild(spark, story_dir, str(tmp_path))
    stop_signals = iter([False, True])

    with pytest.raises(RebuildStopped):
        rebuild(
            spark,
            story_dir,
            str(tmp_path),
            lenient_thresholds,
            resume=True,
            should_stop=lambda: next(stop_signals),
        )
    assert (
        get_completed_outputs(output) == set(OUTPUTS)
        and output.read(FLAGGED).count() == 7
    )

    rebuild(spark, story_dir, str(tmp_path), lenient_thresholds, resume=True)
    assert (output.read(CORE).count(), output.read(FLAGGED).count()) == (112, 6)


def test_rebuild_failure_or_row_count_mismatch_preserves_previous_outputs(
    spark, story_dir, undisturbed, tmp_path, monkeypatch
):
    output_dir = shutil.copytree(undisturbed.path_of(""), str(tmp_path / "out"))
    malformed_extracts = ExtractFolder(
        spark,
        write_extracts(tmp_path / "in", **SCENARIO_TABLES),
        {DAILY.name: "days.csv"},
    )
    (tmp_path / "in" / "days.csv").write_text(",".join(DAILY.needed) + "\n,A,many,,,\n")

    with pytest.raises(Exception, match="cannot read 'many'"):
        rebuild(spark, malformed_extracts, output_dir)
    monkeypatch.setattr(
        HealthModel, "core", property(lambda _: undisturbed.read(CORE).limit(111))
    )
    with pytest.raises(FanOutError, match="111 rows for 112 daily rows"):
        rebuild(spark, story_dir, output_dir)

    for name in OUTPUTS:
        assert text_of(OutputFolder(spark, output_dir), name) == text_of(
            undisturbed, name
        )
    assert get_completed_outputs(OutputFolder(spark, output_dir)) == set(OUTPUTS)


def test_extra_daily_and_rule_columns_propagate_to_outputs_and_model_store(
    spark, story_dir, tmp_path
):
    extra_columns = ["region.name `é`", "week_start"]
    for source in (DAILY, EVENTS, QUALITY):
        df = (
            ExtractFolder(spark, story_dir)
            .table(source)
            .select("*", *(F.lit("").alias(name) for name in extra_columns))
        )
        df.write.parquet(str(tmp_path / "in" / f"{source.name}.parquet"))
    extracts = ExtractFolder(spark, str(tmp_path / "in"))
    output = OutputFolder(spark, str(tmp_path / "out"))
    store = ModelStore(spark, str(tmp_path / "store"), buckets=1)

    rebuild(spark, extracts, str(tmp_path / "out"))
    store.apply("narrow", {DAILY: make_source_df(spark, DAILY, [daily("other", 0)])})
    store.apply("wide", {DAILY: extracts.whole_table(DAILY)})

    assert (
        output.read(CORE).columns[8:10]
        == output.read(FLAGGED).columns[8:10]
        == extra_columns
    )
    assert output.read(RULE_MART).columns[5:7] == extra_columns
    assert output.read(BATCH_MART).columns == BATCH_MART_SCHEMA.names
    assert set(collect_sorted_rows(output.read(CORE), *extra_columns)) == {("", "")}
    assert set(collect_sorted_rows(store.core.read(), *extra_columns)) == {
        ("", ""),
        (None, None),
    }


def test_publish_trends_overwrites_previous_series(spark, story_dir, tmp_path):
    publish_trends(spark, story_dir, str(tmp_path / "out"))

    series = publish_trends(
        spark,
        write_extracts(tmp_path / "in", transfer_daily=[daily("A", 0)]),
        str(tmp_path / "out"),
    )

    assert collect_sorted_values(series, "site_id") == ["A"] * 3


def test_cleaning_accounts_for_every_row(spark, tmp_path):
    extracts = make_health_model(
        spark,
        transfer_daily=[
            *[daily("copied", 0)] * 3,
            *[daily("faulty", 0, p95=None)] * 2,
            daily("faulty", 0),
            *[daily("contested", 0, p95=p95) for p95 in (1, 1, 2)],
            daily(None, 0),
        ],
        transfer_events=[
            make_event("A", timestamp_at(0)),
            make_event("A", timestamp_at(0)),
            make_event("A", None, "Failed"),
        ],
        quality_results=[
            make_rule_result("A", 0, "R-1", 1),
            make_rule_result("A", 0, "R-1", 2),
        ],
    ).extracts
    output = OutputFolder(spark, str(tmp_path))

    assert clean_extracts(extracts, output) == [
        CleaningCounts("transfer_daily", kept=2, quarantined=5, dropped_copies=3),
        CleaningCounts("transfer_events", kept=1, quarantined=1, dropped_copies=1),
        CleaningCounts("quality_results", kept=2, quarantined=0, dropped_copies=0),
    ]
    assert collect_sorted_values(output.read(table_name(DAILY)), "site_id") == [
        "copied",
        "faulty",
    ]
    assert set(
        collect_sorted_rows(
            output.read(quarantine_table_name(DAILY)), "site_id", "reason"
        )
    ) == {
        ("contested", "conflicting_versions"),
        ("faulty", "daily_kpis_present,daily_latency_positive"),
        (None, "missing_site_or_date"),
    }
    assert output.read(quarantine_table_name(EVENTS)).columns == [
        *EVENTS.columns,
        "reason",
        "source_table",
    ]


def test_cleaning_never_overwrites_its_own_input(spark, tmp_path):
    input_dir = write_extracts(tmp_path / "cleaned", **SCENARIO_TABLES)

    with pytest.raises(ValueError, match="would replace the input"):
        rebuild_from_clean_rows(spark, input_dir, f"file://{tmp_path}/.")
