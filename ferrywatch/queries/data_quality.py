"""Data-quality queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.operators import checks, coverage, reconciliation
from ferrywatch.operators.core import build_core_with_fan_out_check
from ferrywatch.operators.fan_out import FanOutError, build_fan_out_report
from ferrywatch.operators.upserts import apply_updates
from ferrywatch.operators.weekly import aggregate_weekly_volumes
from ferrywatch.plans.model import HealthModel
from ferrywatch.plans.rebuild import CORE, WEEKLY
from ferrywatch.plans.validate import build_and_validate, validate, write_checked_models
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.schemas import DAILY, EVENTS, QUALITY, SourceTable
from ferrywatch.sources.workspace import checkpoint, make_unique_path

log = logging.getLogger(__name__)


def _load_model_sources(
    spark: SparkSession, data_dir: str
) -> dict[SourceTable, DataFrame]:
    extracts = ExtractFolder(spark, data_dir)
    return {source: extracts.table(source) for source in (DAILY, EVENTS, QUALITY)}


def validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core and weekly models and run all sixteen source and model checks."""
    output = OutputFolder(spark, make_unique_path(spark, "validate"))
    return build_and_validate(ExtractFolder(spark, data_dir), output).report


def validate_before_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen checks before any build, skipping the five that require a model."""
    return validate(spark, data_dir, make_unique_path(spark, "validate")).report


def check_daily_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checks 1 to 6 on the daily extract: grain, site-day coverage, weeks, funnel order, nulls and latency."""
    return checks.check_daily_source(ExtractFolder(spark, data_dir).daily)


def check_event_and_rule_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checks 7 to 11: events and rule results have valid values and cover the daily site-days."""
    extracts = ExtractFolder(spark, data_dir)
    return checks.check_event_and_rule_sources(
        extracts.daily, extracts.events, extracts.quality
    )


def check_built_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core and weekly models, read them back and run checks 12 to 16."""
    model = HealthModel.from_folder(spark, data_dir)
    output = OutputFolder(spark, make_unique_path(spark, "check-models"))
    write_checked_models(model, output)
    return checks.check_models(
        model.extracts.daily, output.read(CORE), output.read(WEEKLY)
    )


def source_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source rows that fail a row-level check so that the data owner can fix them."""
    return checks.find_row_violations(_load_model_sources(spark, data_dir))


def guard_join_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each mart joins to the daily rows without fan-out; the core build rejects any that fan out."""
    model = HealthModel.from_folder(spark, data_dir)
    marts = {
        "batch_reliability": model.batch_mart,
        "quality_day_summary": model.rule_days,
        "rule_quality": model.rule_mart,
    }
    report_df = checkpoint(build_fan_out_report(model.extracts.daily, marts))
    fan_out_results = report_df.collect()
    for rule_mart_name in ("quality_day_summary", "rule_quality"):
        try:
            build_core_with_fan_out_check(
                model.extracts.daily,
                {name: marts[name] for name in ("batch_reliability", rule_mart_name)},
                fan_out_results,
            )
        except FanOutError as exc:
            log.warning("Refused to build the core: %s", exc)
    return report_df


def grid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's date range and its row, site, date, week and site-day counts."""
    return coverage.grid_profile(_load_model_sources(spark, data_dir))


def duplicate_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-days with multiple daily rows and classify them as exact duplicates or conflicts."""
    return coverage.duplicate_site_days(ExtractFolder(spark, data_dir).daily)


def missing_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a site has no daily row, including dates missing for all sites."""
    return coverage.missing_site_days(ExtractFolder(spark, data_dir).daily)


def source_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-days present in some but not all of the three sources."""
    return coverage.source_coverage_gaps(_load_model_sources(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days each site's three feeds lag behind the latest data."""
    return coverage.source_freshness(_load_model_sources(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of batches, reporting sites and failing sites by day, week and overall."""
    return coverage.approx_coverage_counts(ExtractFolder(spark, data_dir).events)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of batch record counts and rule populations to daily volume for each site."""
    extracts = ExtractFolder(spark, data_dir)
    return reconciliation.source_reconciliation(
        extracts.daily, extracts.events, extracts.quality
    )


def reconciliation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-days where the ratio of batch records to daily volume deviates from the site's typical ratio."""
    extracts = ExtractFolder(spark, data_dir)
    return reconciliation.reconciliation_monitor(extracts.daily, extracts.events)


def stale_weekly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-weeks whose published volumes would change if the pending updates were applied."""
    extracts = ExtractFolder(spark, data_dir)
    return reconciliation.find_stale_weeks(
        aggregate_weekly_volumes(extracts.daily),
        apply_updates(extracts.daily, extracts.updates),
    )
