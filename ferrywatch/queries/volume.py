"""Volume queries."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.learning.forecast import backtest_volume
from ferrywatch.operators import volume
from ferrywatch.plans.model import HealthModel
from ferrywatch.sources.extracts import ExtractFolder


def site_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's share of total volume, to show which sites dominate the fleet-wide rates."""
    return volume.site_volume_share(ExtractFolder(spark, data_dir).daily)


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume by weekday relative to Monday; this seasonality is why volume is compared weekly, not daily."""
    return volume.weekday_seasonality(ExtractFolder(spark, data_dir).daily)


def steady_state_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the records lost in delivery and validation on normal days, per site and fleet-wide."""
    return volume.steady_state_loss(
        HealthModel.from_folder(spark, data_dir).judged_rows
    )


def volume_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incident's record shortfall against the site's mean volume on the same weekdays."""
    return volume.compute_volume_shortfall(
        HealthModel.from_folder(spark, data_dir).site_days
    )


def volume_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each large shortfall was recovered in the seven days after the incident."""
    return volume.compute_volume_catch_up(
        HealthModel.from_folder(spark, data_dir).site_days
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's volume for the last seven days from earlier data, and return it with the actuals."""
    return backtest_volume(ExtractFolder(spark, data_dir).daily)
