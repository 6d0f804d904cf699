"""Streaming queries, each run until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch import streaming
from ferrywatch.sources.workspace import make_unique_path


def _run_until_caught_up(
    job: type[streaming.StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Process the backlog and stop, then resume from the checkpoint for files that landed in the meantime."""
    job_path = make_unique_path(spark, "stream")
    job(spark, job_path).catch_up(data_dir)
    return job(spark, job_path).catch_up(data_dir)


def stream_batch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event stream into the batch mart and return the mart."""
    return _run_until_caught_up(streaming.BatchMartStream, spark, data_dir)


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store streamed batch events, route late ones separately, and return counts per site-day."""
    return _run_until_caught_up(streaming.EventRoutingStream, spark, data_dir)


def stream_retry_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive days with failed batches or high retry counts, before the daily extract arrives."""
    return _run_until_caught_up(streaming.RetryIncidentStream, spark, data_dir)


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of over 24 hours in which a site sent no batches, including ongoing gaps."""
    return _run_until_caught_up(streaming.FeedSilenceStream, spark, data_dir)


def stream_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into the daily table and return the weekly volumes kept in sync with it."""
    return _run_until_caught_up(streaming.DailyUpsertStream, spark, data_dir)


def stream_live_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each streamed update that deviates from its site's frozen baselines."""
    return _run_until_caught_up(streaming.LiveFlagStream, spark, data_dir)


def stream_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed rule results into fleet-wide failure rates and breaching sites per rule and day."""
    return _run_until_caught_up(streaming.RuleBreachStream, spark, data_dir)


def stream_failures_after_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed deployments followed by a failed batch at the same site within 24 hours."""
    return _run_until_caught_up(streaming.DeploymentFailureStream, spark, data_dir)


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the batch mart from new and redelivered event files, and return it."""
    return _run_until_caught_up(streaming.ExtractIngestStream, spark, data_dir)


def stream_settled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site-day's batch metrics, appended once after its grace period expires."""
    return _run_until_caught_up(streaming.FinalizedDayStream, spark, data_dir)
