"""Scorecard and stakeholder report queries."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.operators import scorecard, weekly
from ferrywatch.operators.upserts import apply_updates
from ferrywatch.plans import publish
from ferrywatch.plans.model import HealthModel
from ferrywatch.sources.extracts import ExtractFolder, Extracts
from ferrywatch.sources.workspace import materialize, make_unique_path


def publish_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown report for the latest week and all incidents, and return its numbered data lines."""
    return publish.publish_scorecard(
        spark, data_dir, make_unique_path(spark, "scorecard")
    )


def kpi_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily KPIs per site for charting, with incident days marked for shading."""
    return publish.publish_trends(spark, data_dir, make_unique_path(spark, "trends"))


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's metrics for the latest week, with its baselines and a status of OK or REVIEW."""
    return HealthModel.from_folder(spark, data_dir).scorecard


def site_scorecard_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site scorecard formatted as display strings for the report."""
    return scorecard.format_scorecard(
        HealthModel.from_folder(spark, data_dir).scorecard
    )


def complete_week_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard for the latest complete week, with all updates applied."""
    extracts = ExtractFolder(spark, data_dir)
    updated_daily = materialize(apply_updates(extracts.daily, extracts.updates))
    model = HealthModel(
        Extracts.of(transfer_daily=updated_daily, transfer_events=extracts.events)
    )
    return model.scorecard_of(scorecard.get_latest_complete_week(updated_daily))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide volumes and pooled rates for the latest week."""
    return HealthModel.from_folder(spark, data_dir).fleet


def fleet_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide volumes, pooled rates and sites in review per week."""
    return weekly.fleet_weekly_trend(HealthModel.from_folder(spark, data_dir).weekly)
