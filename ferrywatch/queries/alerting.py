"""Alerting and threshold calibration queries."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.learning import flag_risk
from ferrywatch.learning.level_shifts import detect_level_shifts
from ferrywatch.operators import alerts, baselines, calibration
from ferrywatch.operators.core import FLAG_EVALUATION_COLUMNS
from ferrywatch.operators.marts import troubled_days
from ferrywatch.plans.incremental import load_or_compute_baselines
from ferrywatch.plans.model import HealthModel
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.workspace import checkpoint, make_unique_path


def _checkpoint_evaluated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the evaluated daily rows for two-pass analyses that compute per-site statistics before scoring."""
    return checkpoint(
        HealthModel.from_folder(spark, data_dir).judged_rows.select(
            *SITE_DAY_KEY, *FLAG_EVALUATION_COLUMNS
        )
    )


def noise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each KPI's variability on unflagged days and the distance to its threshold in sigmas."""
    return calibration.noise_profile(
        HealthModel.from_folder(spark, data_dir).judged_rows
    )


def flag_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional days and sites that would be flagged if a rule breach alone raised a flag."""
    model = HealthModel.from_folder(spark, data_dir)
    return calibration.flag_sensitivity(model.judged_rows, model.rule_mart)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged days, sites and incidents for each of 36 candidate threshold combinations."""
    model = HealthModel.from_folder(spark, data_dir)
    retry_days_df = troubled_days(
        model.extracts.events, min(calibration.CANDIDATE_RETRY_ALERTS)
    )
    return calibration.threshold_sweep(model.site_days_with(retry_days_df))


def sigma_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily deviations in units of each site's sigma, marking anomalies that were not flagged."""
    return alerts.sigma_deviation(_checkpoint_evaluated_rows(spark, data_dir))


def dispersion_scaled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more days on which a KPI was degraded by six times its site's sigma."""
    return alerts.dispersion_scaled_alerts(_checkpoint_evaluated_rows(spark, data_dir))


def persistent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents lasting at least two days, with the count of one-day incidents suppressed before each."""
    return alerts.find_persistent_alerts(
        HealthModel.from_folder(spark, data_dir).incidents
    )


def reference_period_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the reference-period baselines and flag subsequent days against them."""
    model = HealthModel.from_folder(spark, data_dir)
    baselines_df = load_or_compute_baselines(
        model.extracts, OutputFolder(spark, make_unique_path(spark, "baselines"))
    )
    return baselines.flag_after_reference_period(
        model.rated, model.troubled_days, baselines_df
    )


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's last two weeks with its reference period to detect gradual degradation that flags miss."""
    return baselines.baseline_drift(HealthModel.from_folder(spark, data_dir).rated)


def kpi_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of sustained level shifts in a site's KPIs that are too small to be flagged."""
    return detect_level_shifts(HealthModel.from_folder(spark, data_dir).site_days)


def baseline_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively refit the baselines, excluding flagged days until none remain."""
    model = HealthModel.from_folder(spark, data_dir)
    return baselines.refit_baselines(model.rated, model.troubled_days)


def next_day_flag_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-day flag for each healthy site-day after the training period."""
    model = HealthModel.from_folder(spark, data_dir)
    return flag_risk.predict_next_day_flag_risk(model.site_days_with(model.batch_mart))
