"""Run the data-quality checks on the extracts and on any models that have been written."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from ferrywatch.concurrency import run_concurrently
from ferrywatch.operators.checks import check_models, check_sources
from ferrywatch.operators.weekly import weekly_rollup
from ferrywatch.plans.model import HealthModel
from ferrywatch.plans.rebuild import CORE, WEEKLY
from ferrywatch.sources.extracts import (
    ExtractFolder,
    Extracts,
    InputFolder,
    open_folder,
)
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.schemas import DAILY, EVENTS, QUALITY
from ferrywatch.sources.workspace import checkpoint

log = logging.getLogger(__name__)


class ValidationFailed(Exception):
    """Raised when at least one data-quality check fails."""


@dataclass(frozen=True)
class ValidationResult:
    """The result of a validation run: the ``report`` DataFrame and its sixteen collected rows in ``checks``."""

    report: DataFrame
    checks: list[Row]

    @property
    def failures(self) -> list[Row]:
        """The checks that ran and found violations."""
        return [check for check in self.checks if check.status == "FAIL"]

    @property
    def passed(self) -> bool:
        """True if no check failed. Skipped checks are ignored."""
        return not self.failures

    def summary(self) -> str:
        """Return the check counts, followed by each failed check and the conclusion it puts at risk."""
        skipped_count = sum(check.status == "SKIP" for check in self.checks)
        lines = [
            f"{len(self.failures)} of {len(self.checks) - skipped_count} checks failed, {skipped_count} skipped"
        ]
        lines += [
            f"  {check.check_id:>2} {check.check_name}: {check.violations:,} violations. {check.protects}"
            for check in self.failures
        ]
        return "\n".join(lines)

    def raise_on_failure(self) -> None:
        """Raise ``ValidationFailed`` if any check failed."""
        if not self.passed:
            raise ValidationFailed(self.summary())


def validate(
    spark: SparkSession, input_dir: InputFolder, output_dir: str
) -> ValidationResult:
    """Run all sixteen checks, skipping those whose model is missing or incomplete. No data is modified."""
    extracts = open_folder(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    extracts.require([DAILY, EVENTS, QUALITY])
    return run_checks(extracts, output.find(CORE), output.find(WEEKLY))


def run_checks(
    extracts: Extracts, core_df: DataFrame | None, weekly_df: DataFrame | None
) -> ValidationResult:
    """Run the sixteen checks on the given sources and the models built from them."""
    source_checks_df = check_sources(extracts.daily, extracts.events, extracts.quality)
    return _build_validation_result(
        source_checks_df, check_models(extracts.daily, core_df, weekly_df)
    )


def build_and_validate(
    extracts: ExtractFolder, output: OutputFolder
) -> ValidationResult:
    """Write the core and weekly models and run all sixteen checks. Source checks run concurrently with the build."""

    def build_and_check_models() -> DataFrame:
        write_checked_models(HealthModel(extracts), output)
        return check_models(extracts.daily, output.read(CORE), output.read(WEEKLY))

    def run_source_checks() -> DataFrame:
        return checkpoint(
            check_sources(extracts.daily, extracts.events, extracts.quality)
        )

    extracts.require([DAILY, EVENTS, QUALITY])
    return _build_validation_result(
        *run_concurrently(extracts.spark, run_source_checks, build_and_check_models)
    )


def _build_validation_result(
    source_checks_df: DataFrame, model_checks_df: DataFrame
) -> ValidationResult:
    report_df = checkpoint(source_checks_df.unionByName(model_checks_df))
    result = ValidationResult(report_df, sorted(report_df.collect()))
    log.info("%s", result.summary())
    return result


def write_checked_models(
    model: HealthModel, output: OutputFolder, file_format: str = "parquet"
) -> None:
    """Write only the two models that the checks need, building the weekly model from the written core."""
    output.withdraw(WEEKLY)
    output.write(CORE, model.core, file_format)
    output.write(
        WEEKLY, weekly_rollup(output.read(CORE), model.thresholds), file_format
    )
