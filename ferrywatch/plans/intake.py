"""Stage a folder of extracts by ingesting landed CSV files or by quarantining invalid rows.

Both jobs write ``<table>.parquet`` tables to a folder that any other job can use as input, and write
rejected records under ``quarantine/<table>``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from ferrywatch.concurrency import run_concurrently
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.operators.checks import with_event_date
from ferrywatch.operators.cleansing import split_valid_and_quarantined
from ferrywatch.plans.rebuild import BuildCounts, rebuild
from ferrywatch.sources.extracts import (
    ExtractFolder,
    Extracts,
    InputFolder,
    open_folder,
)
from ferrywatch.sources.landed import (
    EXTRACT_KINDS,
    ExtractKind,
    get_accepted_rows,
    get_current_files,
    parse_lines,
    rejected_lines,
)
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.schemas import DAILY, EVENTS, QUALITY, SourceTable
from ferrywatch.sources.workspace import cached

log = logging.getLogger(__name__)

# Subdirectories of the output folder, used when a rebuild stages its own extracts.
LOADED = "loaded"
CLEANED = "cleaned"


@dataclass(frozen=True)
class CleaningCounts:
    """Counts of valid, quarantined and dropped duplicate rows for one source."""

    source: str
    kept: int
    quarantined: int
    dropped_copies: int


class _LoadedTables(ExtractFolder):
    """Tables loaded from landed files, excluding the ``file_id`` lineage column, which is not part of the extract."""

    whole_table = ExtractFolder.table


def table_name(source: SourceTable) -> str:
    """Return the output name for a source's valid rows."""
    return f"{source.name}.parquet"


def quarantine_table_name(source: SourceTable) -> str:
    """Return the output name for a source's rejected rows or lines."""
    return f"quarantine/{source.name}"


def load_landed_files(
    files: DataFrame, output: OutputFolder, kinds: Sequence[ExtractKind] = EXTRACT_KINDS
) -> None:
    """Parse the current files of each kind once, into a typed table and a table of rejected lines."""
    current_files_df = get_current_files(files)

    def load_extract(kind: ExtractKind) -> None:
        with cached(parse_lines(current_files_df, kind)) as parsed_df:
            valid_df = with_event_date(kind.source, get_accepted_rows(parsed_df, kind))
            _write_valid_and_quarantined(
                output, kind.source, valid_df, rejected_lines(parsed_df)
            )

    run_concurrently(output.spark, *[partial(load_extract, kind) for kind in kinds])


def clean_extracts(extracts: Extracts, output: OutputFolder) -> list[CleaningCounts]:
    """Split the three model sources into valid and quarantined rows, returning counts that reconcile to the input."""

    def clean_source(source: SourceTable) -> CleaningCounts:
        source_df = extracts.whole_table(source)
        observation = Observation()
        _write_valid_and_quarantined(
            output, source, *split_valid_and_quarantined(source, source_df, observation)
        )
        valid_count = output.row_count(table_name(source))
        quarantined_count = output.row_count(quarantine_table_name(source))
        counts = CleaningCounts(
            source.name,
            valid_count,
            quarantined_count,
            dropped_copies=observation.get["rows"] - valid_count - quarantined_count,
        )
        log.info("%s", counts)
        return counts

    return run_concurrently(
        output.spark,
        *[partial(clean_source, source) for source in (DAILY, EVENTS, QUALITY)],
    )


def rebuild_from_files(
    files: DataFrame,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    file_format: str = "csv",
) -> BuildCounts:
    """Load the landed files into ``<output_dir>/loaded`` and rebuild using only those tables."""
    spark = files.sparkSession
    staging_dir = f"{output_dir}/{LOADED}"
    load_landed_files(files, OutputFolder(spark, staging_dir))
    return rebuild(
        spark,
        _LoadedTables(spark, staging_dir),
        output_dir,
        thresholds,
        file_format=file_format,
    )


def rebuild_from_clean_rows(
    spark: SparkSession,
    input_dir: InputFolder,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    file_format: str = "csv",
) -> tuple[list[CleaningCounts], BuildCounts]:
    """Clean the extracts into ``<output_dir>/cleaned`` and rebuild the models and baselines from the valid rows."""
    extracts = open_folder(spark, input_dir)
    staging_dir = f"{output_dir}/{CLEANED}"
    if extracts.folder.is_at(staging_dir):
        raise ValueError(
            f"the cleaned tables would replace the input in {staging_dir}; choose another output folder"
        )
    cleaning_counts = clean_extracts(extracts, OutputFolder(spark, staging_dir))
    return cleaning_counts, rebuild(
        spark, staging_dir, output_dir, thresholds, file_format=file_format
    )


def _write_valid_and_quarantined(
    output: OutputFolder,
    source: SourceTable,
    valid_rows: DataFrame,
    rejected_rows: DataFrame,
) -> None:
    run_concurrently(
        output.spark,
        lambda: output.write(table_name(source), valid_rows, "parquet"),
        lambda: output.write(quarantine_table_name(source), rejected_rows, "parquet"),
    )
