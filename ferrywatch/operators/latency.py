"""Batch-level latency percentiles, which cannot be derived by aggregating daily p95 values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import ALL_SITES, SITE_DAY_KEY, SITE_WEEK_KEY
from ferrywatch.functions.arithmetic import sum_or_zero
from ferrywatch.functions.dates import site_date_window
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.activity import LATE_HOURS
from ferrywatch.operators.marts import get_dated_events
from ferrywatch.operators.quantiles import nearest_rank, with_ranks
from ferrywatch.operators.relational import aggregate_by_site_and_fleet
from ferrywatch.operators.weekly import with_week_start

# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size is exact up to that many batches. Above that,
# it stays under 40 kB and has a rank error within 0.2% at 99% confidence.
SKETCH_SIZE = 1_600
TRAILING_DAYS = 7


def filter_valid_latency_events(events: DataFrame) -> DataFrame:
    """Return the dated events with a positive latency."""
    return get_dated_events(events.filter("latency_seconds > 0"))


def true_weekly_p95(events: DataFrame) -> DataFrame:
    """Compute the exact weekly p95 batch latency for each site and for the fleet.

    Batches are pre-aggregated into a histogram by whole second before ranking, so the fleet's window
    partition is bounded by the number of distinct latencies, regardless of the batch count.
    """
    group_keys = ["level", *SITE_WEEK_KEY]
    histogram = aggregate_by_site_and_fleet(
        with_week_start(filter_valid_latency_events(events)),
        ["week_start", "latency_seconds"],
        F.count("*").alias("weight"),
    )
    return (
        with_ranks(histogram, group_keys, "latency_seconds")
        .groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("batches"),
            nearest_rank("latency_seconds", 95).alias("p95_seconds"),
        )
    )


def build_latency_sketches(
    events: DataFrame,
    keys: Sequence[str] = SITE_DAY_KEY,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Count ``batches`` and build a mergeable latency ``sketch`` per site-day or site-week."""
    sketch = F.kll_sketch_agg_bigint("latency_seconds", sketch_size).alias("sketch")
    return (
        with_week_start(filter_valid_latency_events(events))
        .groupBy(*keys)
        .agg(F.count("*").alias("batches"), sketch)
    )


def approx_latency_percentiles(
    events: DataFrame, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Estimate the weekly median, p95 and p99 from each site's sketch, merging the sketches for the fleet."""
    site_sketches = build_latency_sketches(
        events, SITE_WEEK_KEY, sketch_size
    ).withColumn("level", F.lit("site"))
    fleet_sketches = site_sketches.groupBy("week_start").agg(
        F.lit("fleet").alias("level"),
        F.lit(ALL_SITES).alias("site_id"),
        F.sum("batches").alias("batches"),
        F.kll_merge_agg_bigint("sketch").alias("sketch"),
    )
    return site_sketches.unionByName(fleet_sketches).select(
        "level", *SITE_WEEK_KEY, "batches", *map(_percentile_from_sketch, (50, 95, 99))
    )


def estimate_trailing_p95(
    daily_sketches: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate the p95 over the ``days`` calendar days ending on each site-day, without rescanning batches."""
    trailing_window = site_date_window().rangeBetween(1 - days, 0)
    merged_sketches = daily_sketches.withColumns(
        {
            "batches": F.sum("batches").over(trailing_window),
            "sketch": F.kll_merge_agg_bigint("sketch").over(trailing_window),
        }
    )
    return merged_sketches.select(*SITE_DAY_KEY, "batches", _percentile_from_sketch(95))


def _percentile_from_sketch(percentile: int) -> Column:
    estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
    return estimate.cast("double").alias(f"p{percentile}_seconds")


def ingestion_lag_profile(events: DataFrame) -> DataFrame:
    """Profile event ingestion lag, rounded up to whole minutes, per site and for the fleet.

    The lag shows how long to wait for late-arriving data before a day's metrics are reliable. A negative lag
    indicates clock skew; it is also rounded away from zero, so that even a microsecond counts as early.
    """
    lag_micros = F.unix_micros("ingested_ts_utc") - F.unix_micros("event_ts_utc")
    valid_events = events.filter(
        all_not_null("site_id", "event_ts_utc", "ingested_ts_utc")
    )
    lag_minutes = F.when(lag_micros < 0, F.floor(lag_micros / 60e6)).otherwise(
        F.ceil(lag_micros / 60e6)
    )
    histogram = aggregate_by_site_and_fleet(
        valid_events.withColumn("lag", lag_minutes),
        ["lag"],
        F.count("*").alias("weight"),
    )
    lag = F.col("lag")
    weight = F.col("weight")
    group_keys = ["level", "site_id"]
    return (
        with_ranks(histogram, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            F.sum(weight).alias("row_count"),
            sum_or_zero(F.when(lag < 0, weight)).alias("early_rows"),
            sum_or_zero(F.when(lag > LATE_HOURS * 60, weight)).alias("late_rows"),
            *[
                nearest_rank("lag", percentile).alias(f"p{percentile}_minutes")
                for percentile in (50, 95, 99)
            ],
            F.max(lag).alias("max_minutes"),
        )
    )
