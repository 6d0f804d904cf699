"""Full rebuild queries."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.plans.intake import rebuild_from_clean_rows, rebuild_from_files
from ferrywatch.plans.rebuild import (
    BATCH_MART,
    CORE,
    WEEKLY,
    RebuildStopped,
    describe_models,
    rebuild,
)
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.workspace import make_unique_path


def rebuild_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five models, the report and the trends; return each model's counts and control total."""
    output_dir = make_unique_path(spark, "rebuild")
    rebuild(spark, data_dir, output_dir)
    return describe_models(OutputFolder(spark, output_dir))


def rebuild_model_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all outputs using only the landed CSV files; return the written core."""
    output_dir = make_unique_path(spark, "rebuild-from-files")
    rebuild_from_files(ExtractFolder(spark, data_dir).landed_files, output_dir)
    return OutputFolder(spark, output_dir).read(CORE)


def rebuild_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid and conflicting rows and build from the rest; return the written weekly model."""
    output_dir = make_unique_path(spark, "rebuild-clean")
    rebuild_from_clean_rows(spark, data_dir, output_dir)
    return OutputFolder(spark, output_dir).read(WEEKLY)


def rebuild_model_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery: stop a rebuild once its marts are written, resume it, and return the weekly model."""
    output_dir = make_unique_path(spark, "rebuild-resumed")
    output = OutputFolder(spark, output_dir)
    with suppress(RebuildStopped):
        rebuild(
            spark,
            data_dir,
            output_dir,
            should_stop=lambda: output.drafts.is_complete(BATCH_MART),
        )
    rebuild(spark, data_dir, output_dir, resume=True)
    return output.read(WEEKLY)
