"""Queries that load and audit landed CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.plans.intake import load_landed_files, table_name
from ferrywatch.sources import landed
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.workspace import make_unique_path


def _load(spark: SparkSession, data_dir: str, kind: landed.ExtractKind) -> DataFrame:
    output = OutputFolder(spark, make_unique_path(spark, f"load-{kind.name}"))
    load_landed_files(ExtractFolder(spark, data_dir).landed_files, output, [kind])
    return output.read(table_name(kind.source))


def load_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current daily files by header name, quarantine malformed lines, and return the typed table."""
    return _load(spark, data_dir, landed.DAILY_FILES)


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current event files; timestamps require a time zone and are converted to a UTC timestamp and date."""
    return _load(spark, data_dir, landed.EVENT_FILES)


def load_quality_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current rule-result files, regardless of column order."""
    return _load(spark, data_dir, landed.QUALITY_FILES)


def load_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current change-log files, preserving free text verbatim."""
    return _load(spark, data_dir, landed.CHANGE_FILES)


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's accepted and rejected line counts, missing columns and whether it was superseded."""
    return landed.audit_files(ExtractFolder(spark, data_dir).landed_files)
