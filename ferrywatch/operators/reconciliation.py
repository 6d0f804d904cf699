"""Reconcile the source tables and the published weekly model against the daily volumes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_KEY, SITE_DAY_KEY, SITE_WEEK_KEY, VOLUME_COLUMNS
from ferrywatch.functions.logic import all_of, holds, all_not_null
from ferrywatch.operators.marts import get_dated_events
from ferrywatch.operators.quantiles import compute_median_by_bins
from ferrywatch.operators.relational import skew_aware_join, join_copartitioned
from ferrywatch.operators.volume import site_day_volumes
from ferrywatch.operators.weekly import aggregate_weekly_volumes


def _get_positive_volumes(daily: DataFrame) -> DataFrame:
    return site_day_volumes(daily).filter("records_received > 0")


def compute_event_volume_ratios(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the ratio of batch-reported records to received volume for each site-day."""
    event_totals = (
        get_dated_events(events.filter(all_not_null("record_count")))
        .groupBy(*SITE_DAY_KEY)
        .agg(F.sum("record_count").alias("event_records"))
    )
    joined = join_copartitioned(
        event_totals, _get_positive_volumes(daily), SITE_DAY_KEY
    )
    return joined.withColumn("ratio", F.try_divide("event_records", "records_received"))


def source_reconciliation(
    daily: DataFrame, events: DataFrame, quality: DataFrame
) -> DataFrame:
    """Compute each site's min, median and max ratios of batch records and rule-evaluated records to daily volume.

    Neither source reconciles with the funnel, so neither is ever used as a volume. Rules overlap, so
    each rule result is compared separately.
    """
    event_stats = (
        compute_event_volume_ratios(daily, events)
        .groupBy(*SITE_KEY)
        .agg(
            F.lit("events").alias("population"),
            F.count("*").alias("ratios"),
            F.min("ratio").alias("min_ratio"),
            F.median("ratio").alias("median_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )

    # Events yield one ratio per site-day, but rule results per site are unbounded, so their median uses bins.
    rule_results = quality.filter(all_not_null(*SITE_DAY_KEY, "records_evaluated"))
    histogram = skew_aware_join(
        rule_results, _get_positive_volumes(daily), SITE_DAY_KEY, "inner"
    ).select(
        *SITE_KEY,
        F.try_divide("records_evaluated", "records_received").alias("value"),
        F.lit(1).alias("weight"),
    )
    rule_stats = compute_median_by_bins(histogram, SITE_KEY).withColumnsRenamed(
        {
            "group_size": "ratios",
            "lowest": "min_ratio",
            "median": "median_ratio",
            "highest": "max_ratio",
        }
    )
    return event_stats.unionByName(rule_stats.withColumn("population", F.lit("rules")))


def reconciliation_monitor(
    daily: DataFrame, events: DataFrame, tolerance: float = 1.5
) -> DataFrame:
    """Find site-days whose event-to-volume ratio differs from the site median by a factor above ``tolerance``.

    Each site has its own systematic bias, so only deviations from that bias are anomalies.
    """
    ratio = F.col("ratio")
    median_ratio = F.col("median_ratio")
    direction = F.when(ratio > median_ratio * tolerance, "high").when(
        ratio * tolerance < median_ratio, "low"
    )
    return (
        compute_event_volume_ratios(daily, events)
        .withColumn(
            "median_ratio", F.median("ratio").over(Window.partitionBy(*SITE_KEY))
        )
        .withColumn("direction", direction)
        .filter(all_not_null("direction"))
    )


def find_stale_weeks(
    published_weekly: DataFrame, current_daily: DataFrame
) -> DataFrame:
    """Find site-weeks whose published volumes no longer match the totals from the current daily table."""
    stages = [name.removeprefix("records_") for name in VOLUME_COLUMNS]

    def prefix_volume_columns(weekly: DataFrame, prefix: str) -> DataFrame:
        return weekly.withColumnsRenamed(
            {f"records_{stage}": f"{prefix}_{stage}" for stage in stages}
        )

    published = prefix_volume_columns(
        published_weekly.select(*SITE_WEEK_KEY, *VOLUME_COLUMNS), "published"
    )
    weekly_totals = aggregate_weekly_volumes(current_daily).withColumnRenamed(
        "days_reported", "current_days"
    )
    current = prefix_volume_columns(
        weekly_totals.select(*SITE_WEEK_KEY, *VOLUME_COLUMNS, "current_days"), "current"
    )
    joined = published.join(current, SITE_WEEK_KEY, "full")

    volumes_match = all_of(
        F.col(f"published_{stage}") == F.col(f"current_{stage}") for stage in stages
    )
    side = (
        F.when(F.isnull("current_days"), "published_only")
        .when(F.isnull("published_received"), "current_only")
        .otherwise("both")
    )
    metric_columns = [name for name in joined.columns if name not in SITE_WEEK_KEY]
    return joined.filter(~holds(volumes_match)).select(
        *SITE_WEEK_KEY, side.alias("side"), *metric_columns
    )
