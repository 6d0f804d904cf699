"""Monday-to-Sunday rollups. A rolled-up rate is always a ratio of sums, never a mean of rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import (
    DELIVERY,
    RATE_COLUMNS,
    SITE_KEY,
    SITE_DAY_KEY,
    SITE_WEEK_KEY,
    VALID,
    VOLUME_COLUMNS,
)
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.arithmetic import (
    percent,
    percent_change,
    round_half_even,
    sum_columns,
)
from ferrywatch.functions.dates import week_start
from ferrywatch.functions.logic import holds, explode_records, all_not_null
from ferrywatch.operators.core import with_funnel_rates
from ferrywatch.operators.marts import batch_count_aggs, get_dated_events
from ferrywatch.operators.relational import join_copartitioned

# Weekly rates are rounded to two decimal places, so ignore differences within the rounding error.
_ROUNDING_TOLERANCE_PP = 0.005


def with_week_start(df: DataFrame) -> DataFrame:
    """Drop rows with a null site or date and add ``week_start``."""
    return df.filter(all_not_null(*SITE_DAY_KEY)).withColumn(
        "week_start", week_start("event_date")
    )


def aggregate_weekly_volumes(daily: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, the three volume totals, any ``extra_aggs`` and pooled rates per site-week."""
    row_count = F.count("*").alias("days_reported")
    return with_funnel_rates(
        with_week_start(daily)
        .groupBy(*SITE_WEEK_KEY)
        .agg(row_count, *sum_columns(*VOLUME_COLUMNS), *extra_aggs)
    )


def weekly_rollup(
    core: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the weekly model: volumes, rates, latency, failed and retried batches, and flagged days per site-week.

    The latency columns are the maximum and median of the daily p95s; neither is a true weekly p95.
    Volume is compared with the site's previous reported week, skipping any missing weeks.
    """
    weekly_df = aggregate_weekly_volumes(
        core,
        F.max("p95_latency_seconds").alias("worst_daily_p95_seconds"),
        F.median("p95_latency_seconds").alias("median_daily_p95_seconds"),
        *sum_columns("batches_failed", "batches_retried"),
        F.count_if("any_flag").alias("flagged_days"),
    )
    previous_received = F.lag("records_received").over(
        Window.partitionBy("site_id").orderBy("week_start")
    )
    return weekly_df.withColumn(
        "wow_received_pct", percent_change("records_received", previous_received)
    ).select(
        *SITE_WEEK_KEY,
        *VOLUME_COLUMNS,
        "wow_received_pct",
        holds(F.abs("wow_received_pct") > thresholds.volume_swing_pct).alias(
            "flag_volume_swing"
        ),
        *RATE_COLUMNS,
        "worst_daily_p95_seconds",
        "median_daily_p95_seconds",
        "batches_failed",
        "batches_retried",
        "flagged_days",
    )


def with_weekly_volume_change(
    week_rollup: DataFrame, daily: DataFrame, week: date | None
) -> DataFrame:
    """Add ``wow_received_pct`` to a single week's rollup, relative to each site's previous reported week."""
    prior_weeks_df = aggregate_weekly_volumes(
        daily.filter(F.col("event_date") < F.lit(week))
    )
    previous_week_df = prior_weeks_df.groupBy(*SITE_KEY).agg(
        F.max_by("records_received", "week_start").alias("previous")
    )
    joined_df = join_copartitioned(
        week_rollup.drop("flag_volume_swing"), previous_week_df, SITE_KEY, "left"
    )
    return joined_df.withColumn(
        "wow_received_pct", percent_change("records_received", "previous")
    ).drop("previous")


def fleet_weekly_trend(weekly: DataFrame) -> DataFrame:
    """Compute weekly fleet volumes, pooled rates, and counts of sites in review or with a volume swing."""
    fleet_weekly_df = with_funnel_rates(
        weekly.groupBy("week_start").agg(
            F.count("*").alias("sites"),
            F.count_if(F.col("flagged_days") > 0).alias("sites_in_review"),
            F.count_if("flag_volume_swing").alias("sites_with_swing"),
            *sum_columns(*VOLUME_COLUMNS),
        )
    )
    # One element per calendar week, so the whole series fits in a single row.
    series_df = fleet_weekly_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("series")
    )
    previous_received = F.get("series", F.col("position") - 1)["records_received"]
    return series_df.select(
        "series", F.posexplode("series").alias("position", "week")
    ).select(
        "week.*",
        percent_change("week.records_received", previous_received).alias(
            "wow_received_pct"
        ),
    )


def retry_failure_rates(events: DataFrame) -> DataFrame:
    """Compute retry and failure rates per site-week, as percentages of batches rather than records."""
    weekly_df = (
        with_week_start(get_dated_events(events))
        .groupBy(*SITE_WEEK_KEY)
        .agg(*batch_count_aggs())
    )
    return weekly_df.withColumns(
        {
            "retry_rate_pct": percent("batches_retried", "batches_total", 2),
            "failure_rate_pct": percent("batches_failed", "batches_total", 2),
        }
    )


def rate_method_gap(daily_rates: DataFrame) -> DataFrame:
    """Compute the difference between the mean daily rate and the pooled rate, per site-week and metric."""
    rate_kpis = [DELIVERY, VALID]
    weekly_df = aggregate_weekly_volumes(
        daily_rates, *[F.avg(kpi.column).alias(f"mean_{kpi.name}") for kpi in rate_kpis]
    )
    unpivoted_rates = explode_records(
        {
            "metric": F.lit(kpi.name),
            "pooled_pct": kpi.column,
            "mean_daily_pct": f"mean_{kpi.name}",
        }
        for kpi in rate_kpis
    )
    return (
        weekly_df.select(*SITE_WEEK_KEY, unpivoted_rates)
        .withColumn(
            "gap_pp", round_half_even(F.col("mean_daily_pct") - F.col("pooled_pct"), 6)
        )
        .withColumn("differs", holds(F.abs("gap_pp") > _ROUNDING_TOLERANCE_PP))
    )
