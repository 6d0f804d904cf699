"""Detect feed outages, runs of troubled days, and late or duplicate deliveries from batch events alone.

Each has a compact summary and an associative merge, so it can be updated incrementally from any
partitioning of the events, in any order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import INCIDENT_KEY, SITE_KEY, SITE_DAY_KEY
from ferrywatch.functions.dates import days_between, more_than_hours_apart
from ferrywatch.operators.marts import get_dated_events, troubled_days
from ferrywatch.operators.runs import merge_spans

SILENCE_HOURS = 24
LATE_HOURS = 24

# Deduplication key: deliveries that match on these columns are the same batch.
BATCH_KEY = ["transfer_id", "site_id", "event_ts_utc"]


def get_daily_activity_spans(events: DataFrame) -> DataFrame:
    """Return the first and last event time per site-day. Such a span cannot contain a gap of a day or more."""
    return (
        get_dated_events(events)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.min("event_ts_utc").alias("first_seen_ts"),
            F.max("event_ts_utc").alias("last_seen_ts"),
        )
        .drop("event_date")
    )


def merge_active_spans(spans: DataFrame) -> DataFrame:
    """Merge each site's activity spans that are at most ``SILENCE_HOURS`` apart."""
    return merge_spans(
        spans, SITE_KEY, "first_seen_ts", "last_seen_ts", _exceeds_silence_threshold
    )


def get_activity_gaps(spans: DataFrame) -> DataFrame:
    """Return the end of each merged span with the start of the site's next span, if any."""
    resumed_ts = F.lead("first_seen_ts").over(
        Window.partitionBy(*SITE_KEY).orderBy("first_seen_ts")
    )
    return spans.select(*SITE_KEY, "last_seen_ts", resumed_ts.alias("resumed_ts"))


def find_feed_outages(activity_gaps: DataFrame) -> DataFrame:
    """Return the gaps longer than ``SILENCE_HOURS``. Open gaps are measured up to the fleet's latest event."""
    fleet_last_seen = activity_gaps.agg(F.max("last_seen_ts")).scalar()
    return activity_gaps.filter(
        _exceeds_silence_threshold(
            F.col("last_seen_ts"), F.coalesce("resumed_ts", fleet_last_seen)
        )
    )


def _exceeds_silence_threshold(last_seen: Column, next_seen: Column) -> Column:
    return more_than_hours_apart(last_seen, next_seen, SILENCE_HOURS)


def build_single_day_runs(events: DataFrame, min_retries: int) -> DataFrame:
    """Build a one-day run for each site-day returned by ``troubled_days``."""
    return troubled_days(events, min_retries).select(
        *SITE_KEY,
        F.col("event_date").alias("start_date"),
        F.col("event_date").alias("end_date"),
        F.lit(1).cast("long").alias("days"),
        F.col("first_troubled_ts").alias("first_ts"),
        "troubled_batches",
        "batches_failed",
    )


def merge_retry_runs(runs: DataFrame) -> DataFrame:
    """Merge each site's overlapping or adjacent runs of troubled days."""
    aggs = {
        "first_ts": F.min("first_ts"),
        "troubled_batches": F.sum("troubled_batches"),
        "batches_failed": F.sum("batches_failed"),
    }
    merged = merge_spans(
        runs,
        SITE_KEY,
        "start_date",
        "end_date",
        lambda end, start: F.datediff(start, end) > 1,
        *[agg.alias(name) for name, agg in aggs.items()],
    )
    return merged.select(
        *INCIDENT_KEY,
        "end_date",
        (days_between("start_date", "end_date") + 1).alias("days"),
        *aggs,
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest ingested delivery for each batch."""
    payload_columns = [
        name
        for name in deliveries.columns
        if name not in (*BATCH_KEY, "ingested_ts_utc")
    ]
    earliest = F.min(F.struct("ingested_ts_utc", *payload_columns)).alias("first")
    return deliveries.groupBy(*BATCH_KEY).agg(earliest).select(*BATCH_KEY, "first.*")


def is_late_arrival() -> Column:
    """Return whether a delivery was ingested more than ``LATE_HOURS`` after its event time."""
    return more_than_hours_apart("event_ts_utc", "ingested_ts_utc", LATE_HOURS)
