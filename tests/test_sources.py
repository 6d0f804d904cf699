"""Tests for reading extracts, parsing landed files, and round-tripping outputs."""

from datetime import date, datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ferrywatch import ExtractFolder, OutputFolder
from ferrywatch.plans.intake import load_landed_files, quarantine_table_name, table_name
from ferrywatch.queries import get_query_catalog
from ferrywatch.sources import workspace
from ferrywatch.sources.extracts import MissingColumns
from ferrywatch.sources.landed import (
    CHANGE_FILES,
    EVENT_FILES,
    QUALITY_FILES,
    audit_files,
    parse_lines,
    scan_landing_folder,
)
from ferrywatch.sources.outputs import TABLE_FORMATS
from ferrywatch.sources.schemas import DAILY, EVENTS, LANDED_FILES, QUALITY
from tests.odd_fleet import SITES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    daily,
    make_event,
    make_source_df,
    landed,
    collect_single_row,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.mark.parametrize("file_format", TABLE_FORMATS)
def test_outputs_round_trip_unchanged(spark, tmp_path, file_format):
    texts = [*SITES, None, "null", "\\N", '""', "\r", "\t", "nul\0byte", "x" * 50_000]
    df = make_source_df(
        spark,
        EVENTS,
        [
            make_event(text, timestamp_at(0, micros=123_456), error_text=text)
            for text in texts
        ],
    )
    df = df.select(
        "site_id", "event_ts_utc", (df.record_count / 3).alias("third"), "error_text"
    )
    output = OutputFolder(spark, str(tmp_path))

    output.write("rows", df.limit(1), file_format)
    output.write("rows", df, file_format)

    assert collect_sorted_rows(output.read("rows")) == collect_sorted_rows(df)


def test_output_is_unavailable_after_failed_write(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.write("rows", spark.range(3))

    with pytest.raises(Exception, match="disk full"):
        output.write(
            "rows",
            spark.range(8).selectExpr("if(id < 7, id, raise_error('disk full')) AS id"),
        )

    assert output.find("rows") is None
    with pytest.raises(FileNotFoundError, match="no finished rows"):
        output.read("rows")


@pytest.mark.parametrize("file_format", TABLE_FORMATS)
def test_extracts_are_discovered_in_every_supported_format(
    spark, tmp_path, file_format
):
    events = make_source_df(
        spark,
        EVENTS,
        [
            make_event('A, "B"', timestamp_at(0, 23.5, micros=7), "failed"),
            make_event(None, None),
        ],
    )
    OutputFolder(spark, str(tmp_path)).write(
        f"transfer_events.{file_format}", events, file_format
    )

    assert_same_rows(ExtractFolder(spark, str(tmp_path)).events, events)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "batches.csv").write_text(
        "site_id,a.note,retry_count,event_ts_utc,Status,duration_seconds,transfer_id\n"
        "A,x,2.0,2025-11-03T23:30:00-01:00,failed,,\n"
        "B,,,2025-11-04 00:30:00,,,\n"
        "C,,1,2025-11-04 00:30:00+00:00,,,\n"
    )
    events = ExtractFolder(spark, str(tmp_path), {EVENTS.name: "batches.csv"}).events

    assert events.columns == EVENTS.needed
    assert collect_sorted_rows(
        events, "site_id", "event_ts_utc", "retry_count", "status"
    ) == [
        ("A", timestamp_at(1, 0.5), 2, "failed"),
        ("B", timestamp_at(1, 0.5), None, None),
        ("C", timestamp_at(1, 0.5), 1, None),
    ]


@pytest.mark.parametrize("file_format", TABLE_FORMATS)
def test_missing_column_is_rejected_but_all_null_column_is_accepted(
    spark, tmp_path, file_format
):
    events = make_source_df(spark, EVENTS, [make_event("A", timestamp_at(0), None)])
    output = OutputFolder(spark, str(tmp_path))
    output.write(
        f"renamed.{file_format}",
        events.withColumnRenamed("status", "state").drop("transfer_id"),
        file_format,
    )
    output.write(
        f"transfer_events.{file_format}", events.select(*EVENTS.needed), file_format
    )
    renamed_extracts = ExtractFolder(
        spark, str(tmp_path), {EVENTS.name: f"renamed.{file_format}"}
    )

    for read in (
        [renamed_extracts.table]
        if file_format == "csv"
        else [renamed_extracts.table, renamed_extracts.stream]
    ):
        with pytest.raises(
            MissingColumns, match="transfer_events.transfer_id, transfer_events.status"
        ):
            read(EVENTS)
    assert collect_sorted_values(
        get_query_catalog()["batch_reliability"](spark, str(tmp_path)), "batches_total"
    ) == [1]
    with pytest.raises(AnalysisException, match="latency_seconds"):
        get_query_catalog()["true_weekly_p95"](spark, str(tmp_path))


@pytest.mark.parametrize("file_format", TABLE_FORMATS)
def test_extra_columns_are_preserved_regardless_of_name(spark, tmp_path, file_format):
    extra_columns = [
        F.lit(name).alias(name) for name in ("a.b c", "Any_Flag", "source_any_flag")
    ]
    daily_df = make_source_df(spark, DAILY, [daily("A", 0)]).select(*extra_columns, "*")
    OutputFolder(spark, str(tmp_path)).write(
        f"transfer_daily.{file_format}", daily_df, file_format
    )

    row = collect_single_row(ExtractFolder(spark, str(tmp_path)).whole_table(DAILY))

    assert list(row)[:-3] == DAILY.columns
    assert [row[name] for name in ("a.b c", "source_source_Any_Flag")] == [
        "a.b c",
        "Any_Flag",
    ]


def test_csv_without_multiline_values_is_splittable(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    output = OutputFolder(spark, str(tmp_path))

    output.write(
        "rows",
        spark.range(2_000, numPartitions=1).selectExpr("concat('row, ', id) AS text"),
    )

    assert output.read("rows").select(F.spark_partition_id()).distinct().count() > 10
    assert output.row_count("rows") == output.read("rows").distinct().count() == 2_000


def test_csv_options_are_forwarded_to_reader(spark, tmp_path):
    (tmp_path / "change_log.csv").write_text(
        'scope;description;change_id;change_ts_utc\nA;"two\nlines";;\n'
    )

    extracts = ExtractFolder(
        spark, str(tmp_path), csv_options={"sep": ";", "multiLine": "true"}
    )

    assert collect_sorted_rows(extracts.changes, "scope", "description") == [
        ("A", "two\nlines")
    ]


def test_malformed_or_missing_extract_raises(spark, tmp_path):
    (tmp_path / "transfer_daily.csv").write_text(
        ",".join(DAILY.needed) + "\n,A,many,,,\n"
    )
    extracts = ExtractFolder(spark, str(tmp_path))

    with pytest.raises(
        Exception, match="cannot read 'many' in column records_received"
    ):
        extracts.daily.collect()
    with pytest.raises(FileNotFoundError, match="no quality_results table"):
        extracts.table(QUALITY)
    with pytest.raises(FileNotFoundError, match="misspelt.csv was named"):
        ExtractFolder(spark, str(tmp_path), {QUALITY.name: "misspelt.csv"}).holds(
            QUALITY
        )
    with pytest.raises(MissingColumns, match="transfer_daily.event_date"):
        ExtractFolder(spark, str(tmp_path), csv_options={"sep": ";"}).table(DAILY)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    daily_df = make_source_df(spark, DAILY, [daily("A", 0)])
    daily_df.write.parquet(str(tmp_path / "transfer_daily.parquet"))
    extracts = ExtractFolder(spark, str(tmp_path))
    original_fingerprint = extracts.fingerprint([DAILY])

    assert extracts.fingerprint([DAILY]) == original_fingerprint
    daily_df.write.parquet(str(tmp_path / "transfer_daily.parquet"), mode="append")
    assert extracts.fingerprint([DAILY]) != original_fingerprint


def parse_extract_text(spark, kind, text):
    return parse_lines(
        make_source_df(spark, LANDED_FILES, [landed(1, kind.name, text)]), kind
    )


def test_malformed_lines_are_rejected_with_specific_reasons(spark):
    # The malformed lines are synthetic test data.
    expected_reasons = {
        "-007,2024-02-29,x": None,
        '"",,"x"': None,
        '1,2024-02-29,x"y': "stray or unclosed quote",
        '1,2024-02-29,"x': "stray or unclosed quote",
        '1,2024-02-29,"x" ': "stray or unclosed quote",
        "1,2024-02-29": "wrong number of fields",
        "1,2024-02-29,x,": "wrong number of fields",
        "1,2025-02-29,x": "unreadable event_date",
        "1,2025-2-28,x": "unreadable event_date",
        **{
            f"{number},,x": "unreadable records_failed"
            for number in ("+1", " 1", "1.0", "٣", "9" * 19)
        },
    }
    lines = parse_extract_text(
        spark,
        QUALITY_FILES,
        "\n".join(["records_failed,event_date,ignored", *expected_reasons]),
    )

    assert collect_sorted_rows(lines, "line_no", "reason") == list(
        enumerate(expected_reasons.values(), start=1)
    )
    assert collect_sorted_rows(
        lines.filter("reason IS NULL"), "records_failed", "event_date", "site_id"
    ) == [
        (-7, date(2024, 2, 29), None),
        (None, None, None),
    ]


def test_timestamps_require_valid_utc_offset(spark):
    expected_timestamps = {
        "2026-01-05T23:30:00Z": datetime(2026, 1, 5, 23, 30, tzinfo=timezone.utc),
        "2026-01-05T23:30:00-18:00": datetime(2026, 1, 6, 17, 30, tzinfo=timezone.utc),
        "2026-01-05T23:30:00+18:01": None,
        "2026-01-05T23:30:00": None,
        "2026-01-05T24:00:00Z": None,
    }
    lines = parse_extract_text(
        spark, EVENT_FILES, "\n".join(["event_ts_utc", *expected_timestamps])
    )

    assert collect_sorted_rows(lines, "line_no", "event_ts_utc") == list(
        enumerate(expected_timestamps.values(), start=1)
    )


def test_long_free_text_is_parsed_intact_with_bom_and_crlf(spark):
    description = ' a, "b" \\ größe 検査 \U0001f6a2 ' * 5_000
    escaped = description.replace('"', '""')
    text = f'\ufeff\r\n"description",scope,scope\r\n\r\n"{escaped}",first,second\r\n'

    assert collect_sorted_rows(
        parse_extract_text(spark, CHANGE_FILES, text), "description", "scope"
    ) == [(description, "first")]


def test_only_latest_version_of_each_file_is_loaded(spark, tmp_path):
    files = make_source_df(
        spark,
        LANDED_FILES,
        [
            landed(9, "quality", "rule_id\nearlier", "a.csv", offset=0),
            landed(1, "quality", "rule_id\nsame time", "a.csv", offset=1),
            landed(2, "quality", 'rule_id\nlatest\n"', "a.csv", offset=1),
            landed(3, "other", "rule_id\nother kind", "a.csv", offset=2),
            landed(4, "quality", None, "b.csv"),
        ],
    )
    output = OutputFolder(spark, str(tmp_path))

    load_landed_files(files, output, [QUALITY_FILES])

    assert collect_sorted_values(output.read(table_name(QUALITY)), "rule_id") == [
        "latest"
    ]
    assert collect_sorted_rows(output.read(quarantine_table_name(QUALITY))) == [
        (2, "a.csv", 2, '"', "stray or unclosed quote")
    ]
    assert collect_sorted_rows(
        audit_files(files), "file_id", "superseded", "accepted_lines", "rejected_lines"
    ) == [
        (1, True, 1, 0),
        (2, False, 1, 1),
        (3, False, 0, 1),
        (4, False, 0, 0),
        (9, True, 1, 0),
    ]


def test_scan_landing_folder_returns_landed_files_table(spark, tmp_path):
    root = tmp_path / "daily" / "landing"
    for name in (
        "events/2026/a.csv",
        "daily/b.csv",
        "daily/notes.txt",
        "unknown/c.csv",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("site_id\nÄ", encoding="utf-8")

    files = scan_landing_folder(spark, str(root))

    assert files.columns == LANDED_FILES.columns
    assert collect_sorted_rows(files, "extract_kind", "file_name", "csv_text") == [
        ("daily", "daily/b.csv", "site_id\nÄ"),
        ("events", "events/2026/a.csv", "site_id\nÄ"),
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_CONFIG_KEY)

    assert workspace.make_unique_path(spark, "trial").startswith(
        f"{checkpoint_dir}/trial-"
    )
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
