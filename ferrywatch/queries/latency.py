"""Latency queries."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.learning import day_effects
from ferrywatch.operators import latency
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.workspace import make_unique_path


def true_weekly_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact weekly p95 batch latency, per site and fleet-wide."""
    return latency.true_weekly_p95(ExtractFolder(spark, data_dir).events)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly median, p95 and p99 batch latency from sketches, per site and fleet-wide."""
    return latency.approx_latency_percentiles(ExtractFolder(spark, data_dir).events)


def approx_trailing_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a latency sketch per site-day and estimate the trailing seven-day p95 from the sketches alone."""
    output = OutputFolder(spark, make_unique_path(spark, "latency"))
    output.write(
        "sketches",
        latency.build_latency_sketches(ExtractFolder(spark, data_dir).events),
        "parquet",
    )
    return latency.estimate_trailing_p95(output.read("sketches"))


def site_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily latency into multiplicative site and day effects, to separate slow sites from slow days."""
    return day_effects.fit_site_and_day_effects(ExtractFolder(spark, data_dir).daily)


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event ingestion lag, per site and fleet-wide, to help choose the grace period for late data."""
    return latency.ingestion_lag_profile(ExtractFolder(spark, data_dir).events)
