"""Change and deployment queries."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.learning.release_effects import estimate_release_effects
from ferrywatch.operators import attribution, chains, live_periods
from ferrywatch.plans.model import HealthModel
from ferrywatch.sources.extracts import ExtractFolder


def change_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes logged on each incident's days, with their timing relative to its first failed batch."""
    model = HealthModel.from_folder(spark, data_dir)
    return attribution.change_correlation(model.incident_days, model.extracts.changes)


def deployment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest deployment to the site before each incident started."""
    model = HealthModel.from_folder(spark, data_dir)
    return attribution.deployment_attribution(
        model.incident_days, model.extracts.deployments
    )


def rollback_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rollback, if any, that coincided with each recovery, and the deployment it reverted."""
    model = HealthModel.from_folder(spark, data_dir)
    return attribution.rollback_recovery(
        model.incident_days, model.extracts.deployments, model.last_date
    )


def rollback_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each deployment's rollback chain to its root rollout, unless the chain is broken or cyclic."""
    return chains.resolve_rollback_chains(ExtractFolder(spark, data_dir).deployments)


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flagged sites per fleet release: the three days before each site's rollout day vs. the three from it."""
    model = HealthModel.from_folder(spark, data_dir)
    releases_df = attribution.get_fleet_releases(model.extracts.changes)
    return attribution.release_impact(
        model.site_days, releases_df, model.extracts.deployments
    )


def change_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet release's KPI effects with confidence intervals, using sites not yet on it as controls."""
    model = HealthModel.from_folder(spark, data_dir)
    releases_df = attribution.get_fleet_releases(model.extracts.changes)
    return estimate_release_effects(
        model.site_days, releases_df, model.extracts.deployments
    )


def enriched_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with its live periods per site and the rollbacks that ended them."""
    extracts = ExtractFolder(spark, data_dir)
    return live_periods.enriched_change_log(extracts.changes, extracts.deployments)
