"""Queries for the health model's tables."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.learning import peer_groups
from ferrywatch.operators import core, marts, weekly
from ferrywatch.plans.model import HealthModel
from ferrywatch.sources.extracts import ExtractFolder


def batch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch, failure and retry counts and maximum values per site and UTC day."""
    return HealthModel.from_folder(spark, data_dir).batch_mart


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule result with its failure rate over the records that rule checked."""
    return HealthModel.from_folder(spark, data_dir).whole_rule_mart


def breaching_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule results above the breach threshold, for rule owners to review."""
    return marts.filter_breaching_rules(
        HealthModel.from_folder(spark, data_dir).rule_mart
    )


def quality_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst rule and the breaching rules per site-day."""
    return HealthModel.from_folder(spark, data_dir).rule_days


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily row with its funnel rates: delivered / received and valid / delivered."""
    return HealthModel.from_folder(spark, data_dir).rated


def site_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's baselines: the medians of its rates and p95 latency."""
    return HealthModel.from_folder(spark, data_dir).baselines


def site_day_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily row with its rates, diagnostics, baselines and flags; fail on join fan-out."""
    return HealthModel.from_folder(spark, data_dir).core


def flagged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core model rows that deviate materially from their site's baselines."""
    return core.flagged_days(HealthModel.from_folder(spark, data_dir).core)


def workflow_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flags using a separate baseline per site and workflow."""
    model = HealthModel.from_folder(spark, data_dir)
    return core.flag_entity_days(
        model.extracts.daily, model.troubled_days, entity=["site_id", "workflow"]
    )


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volumes, pooled rates, latency, flagged days and volume change per site-week."""
    return HealthModel.from_folder(spark, data_dir).weekly


def retry_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch retry and failure rates per site-week; retries are a leading indicator of failures."""
    return weekly.retry_failure_rates(ExtractFolder(spark, data_dir).events)


def rate_method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the mean daily rate against the pooled rate (ratio of sums) per site-week."""
    return weekly.rate_method_gap(HealthModel.from_folder(spark, data_dir).rated)


def site_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four peer groups by their baselines, for a fairer comparison than the whole fleet."""
    return peer_groups.assign_peer_groups(
        HealthModel.from_folder(spark, data_dir).baselines
    )
