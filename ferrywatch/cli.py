"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ferrywatch import queries
from ferrywatch.config import Thresholds
from ferrywatch.plans.closing import HistoryStore, close_week
from ferrywatch.plans.intake import rebuild_from_clean_rows, rebuild_from_files
from ferrywatch.plans.publish import (
    REPORT,
    publish_scorecard,
    build_report,
    write_report,
)
from ferrywatch.plans.rebuild import BuildCounts, RebuildStopped, rebuild
from ferrywatch.plans.refresh import FEEDS, ModelStore
from ferrywatch.plans.validate import validate
from ferrywatch.session import session_builder
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.landed import scan_landing_folder
from ferrywatch.sources.outputs import TABLE_FORMATS, OutputFolder
from ferrywatch.sources.schemas import LANDED_FILES, SOURCES
from ferrywatch.streaming import STREAM_JOBS

EXIT_SUCCESS = 0
EXIT_CHECKS_FAILED = 1
EXIT_STOPPED_EARLY = 3

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ferrywatch").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    return options.command(session_builder().getOrCreate(), options)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the five models, the report and the trend series from the raw extracts."""
    deadline = time.monotonic() + options.stop_after_minutes * 60
    try:
        counts = rebuild(
            spark,
            _get_extract_folder(spark, options),
            options.output,
            _build_thresholds(options),
            file_format=options.format,
            resume=options.resume,
            should_stop=lambda: time.monotonic() >= deadline,
        )
    except RebuildStopped as exc:
        print(f"Out of time and {exc}; run again with --resume")
        return EXIT_STOPPED_EARLY
    return _report_build_counts(counts, options)


def _rebuild_clean(spark: SparkSession, options: argparse.Namespace) -> int:
    """Quarantine invalid rows, drop duplicates, and rebuild all outputs from the remaining rows."""
    cleansing_stats, counts = rebuild_from_clean_rows(
        spark,
        _get_extract_folder(spark, options),
        options.output,
        _build_thresholds(options),
        options.format,
    )
    for stats in cleansing_stats:
        print(
            f"{stats.source}: {stats.kept} kept, {stats.quarantined} quarantined, {stats.dropped_copies} copies"
        )
    return _report_build_counts(counts, options)


def _rebuild_from_files(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild all outputs from landed CSV files, read from the landed-files table or one subfolder per file type."""
    files = _load_landed_files(spark, options)
    return _report_build_counts(
        rebuild_from_files(
            files, options.output, _build_thresholds(options), options.format
        ),
        options,
    )


def _refresh_incremental(spark: SparkSession, options: argparse.Namespace) -> int:
    """Incrementally merge a folder of new rows into the stored models and update the report."""
    extracts = _get_extract_folder(spark, options)
    store = ModelStore(spark, f"{options.output}/store", _build_thresholds(options))
    is_new = store.apply(
        options.load,
        {feed: extracts.whole_table(feed) for feed in FEEDS if extracts.holds(feed)},
    )
    core = store.core.read()
    output = OutputFolder(spark, options.output)
    write_report(build_report(core, store.weekly.read()), output)
    outcome = (
        f"Applied load {options.load}"
        if is_new
        else f"Skipped load {options.load}, which was applied before,"
    )
    print(f"{outcome} and wrote {output.path_of(REPORT)}")
    return EXIT_SUCCESS


def _run_weekly_close(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load landed files into the stored history, refresh and validate the models, and publish the report."""
    history = HistoryStore(
        spark, f"{options.output}/history", _build_thresholds(options)
    )
    if options.history:
        history.seed(ExtractFolder(spark, options.history))
    result = close_week(
        history,
        options.load,
        _load_landed_files(spark, options),
        OutputFolder(spark, options.output),
    )
    print(
        f"{'Applied' if result.was_new else 'Skipped'} load {options.load}. {result.verdict.summary()}"
    )
    return EXIT_SUCCESS


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check the extracts and any written models; exit with 1 if a check fails."""
    result = validate(spark, _get_extract_folder(spark, options), options.output)
    for check in result.checks:
        print(f"{check.status}  {check.check_id:>2}  {check.check_name}")
    print(result.summary())
    return EXIT_SUCCESS if result.passed else EXIT_CHECKS_FAILED


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write only the stakeholder report."""
    lines = publish_scorecard(
        spark,
        _get_extract_folder(spark, options),
        options.output,
        _build_thresholds(options),
    )
    print(
        f"Wrote {lines.count()} data lines to {OutputFolder(spark, options.output).path_of(REPORT)}"
    )
    return EXIT_SUCCESS


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Start or resume a streaming job."""
    job_class = STREAM_JOBS[options.name]
    job_kwargs = {
        field.name: getattr(options, field.name)
        for field in fields(job_class)
        if field.name in options
    }
    job = job_class(spark, options.output, _build_thresholds(options), **job_kwargs)
    if options.every:
        job.keep_up(_get_extract_folder(spark, options), options.every)
    else:
        job.catch_up(_get_extract_folder(spark, options))
    return EXIT_SUCCESS


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a predefined query and write its result to <output>/<name>."""
    output = OutputFolder(spark, options.output)
    output.write(
        options.name,
        queries.get_query_catalog()[options.name](spark, options.input),
        options.format,
    )
    print(f"Wrote {output.path_of(options.name)}")
    return EXIT_SUCCESS


def _list_queries() -> int:
    for topic in queries.TOPICS:
        print(inspect.getdoc(topic))
        for name, query in queries.get_topic_queries(topic).items():
            print(f"  {name}: {inspect.getdoc(query)}")
    return EXIT_SUCCESS


def _report_build_counts(counts: BuildCounts, options: argparse.Namespace) -> int:
    print(
        f"Wrote {counts.site_days} site-days ({counts.flagged_days} flagged) "
        f"and {counts.site_weeks} site-weeks to {options.output}"
    )
    return EXIT_SUCCESS


def _get_extract_folder(
    spark: SparkSession, options: argparse.Namespace
) -> ExtractFolder:
    return ExtractFolder(
        spark, options.input, dict(options.table), dict(options.csv_option)
    )


def _load_landed_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    extracts = _get_extract_folder(spark, options)
    return (
        extracts.landed_files
        if extracts.holds(LANDED_FILES)
        else scan_landing_folder(spark, options.input)
    )


def _build_thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(options, field.name) for field in fields(Thresholds)}
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parse_table_file(text: str) -> tuple[str, str]:
    table, file_name = _parse_key_value(text)
    known_tables = [source.name for source in SOURCES]
    if table not in known_tables:
        raise argparse.ArgumentTypeError(
            f"{table} is not one of {', '.join(known_tables)}"
        )
    return table, file_name


def _build_parser() -> argparse.ArgumentParser:
    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "--table",
        type=_parse_table_file,
        action="append",
        default=[],
        metavar="TABLE=FILE",
        help="another file name",
    )
    table_parser.add_argument(
        "--csv-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as sep=;",
    )
    threshold_parser = argparse.ArgumentParser(add_help=False)
    for field in fields(Thresholds):
        option = f"--{field.name.replace('_', '-')}"
        threshold_parser.add_argument(
            option, type=field.type, default=field.default, help="default %(default)s"
        )
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--format", choices=TABLE_FORMATS, default="csv", help="default %(default)s"
    )

    parser = argparse.ArgumentParser(
        prog="ferrywatch", description="Health analytics for data transfers."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subcommand = subcommands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subcommand.add_argument(
            "--input", required=True, help="folder that holds the extracts"
        )
        subcommand.add_argument(
            "--output", required=True, help="folder that holds the outputs"
        )
        subcommand.add_argument(
            "--verbose", action="store_true", help="log the job's progress"
        )
        subcommand.set_defaults(command=command)
        return subcommand

    rebuild_parser = add_command(
        "rebuild", _rebuild, table_parser, threshold_parser, format_parser
    )
    rebuild_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep what a stopped run of the same build finished",
    )
    rebuild_parser.add_argument(
        "--stop-after-minutes",
        type=float,
        default=float("inf"),
        help="begin no stage after this",
    )
    add_command(
        "rebuild-clean", _rebuild_clean, table_parser, threshold_parser, format_parser
    )
    add_command(
        "rebuild-from-files",
        _rebuild_from_files,
        table_parser,
        threshold_parser,
        format_parser,
    )
    refresh_parser = add_command(
        "refresh", _refresh_incremental, table_parser, threshold_parser
    )
    refresh_parser.add_argument(
        "--load",
        required=True,
        help="a name for this load, such as its date; a repeat is skipped",
    )
    close_parser = add_command(
        "close-week", _run_weekly_close, table_parser, threshold_parser
    )
    close_parser.add_argument(
        "--load",
        required=True,
        help="a name for these files, such as their week; a repeat is skipped",
    )
    close_parser.add_argument(
        "--history",
        help="on the first run, a folder with the extracts of all earlier weeks",
    )
    add_command("validate", _validate, table_parser)
    add_command("publish", _publish, table_parser, threshold_parser)
    stream_parser = add_command("stream", _run_stream, table_parser, threshold_parser)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop once caught up",
    )
    stream_parser.add_argument(
        "--period-end",
        type=date.fromisoformat,
        default=argparse.SUPPRESS,
        help="live-flags: baselines end before this",
    )
    stream_parser.add_argument(
        "--grace-days",
        type=int,
        default=argparse.SUPPRESS,
        help="settled-days: wait for late batches",
    )
    add_command("query", _run_query, format_parser).add_argument(
        "name", choices=queries.get_query_catalog(), metavar="NAME"
    )
    subcommands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
