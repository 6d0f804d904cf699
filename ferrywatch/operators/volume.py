"""Volume analyses: share by site, weekday seasonality, and record loss during and outside incidents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import INCIDENT_KEY, SITE_KEY, SITE_DAY_KEY, VOLUME_COLUMNS
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.arithmetic import (
    percent,
    round_half_even,
    sum_or_zero,
    sum_columns,
)
from ferrywatch.functions.dates import site_date_window
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.core import with_funnel_rates
from ferrywatch.operators.incidents import incident_days, aggregate_by_incident
from ferrywatch.operators.relational import aggregate_by_site_and_fleet

MONDAY = 0
FOLLOW_UP_DAYS = 7


def site_day_volumes(daily: DataFrame) -> DataFrame:
    """Sum ``records_received`` per site-day, ignoring rows with a null key or volume."""
    non_null_df = daily.filter(all_not_null(*SITE_DAY_KEY, "records_received"))
    return non_null_df.groupBy(*SITE_DAY_KEY).agg(
        F.sum("records_received").alias("records_received")
    )


def site_volume_share(daily: DataFrame) -> DataFrame:
    """Compute volumes, share of all received records and pooled rates per site, plus a fleet total row."""
    non_null_df = daily.filter(all_not_null(*SITE_KEY))
    fleet_received = non_null_df.agg(sum_or_zero("records_received")).scalar()
    volumes_df = aggregate_by_site_and_fleet(
        non_null_df, [], *sum_columns(*VOLUME_COLUMNS)
    )
    return with_funnel_rates(
        volumes_df.withColumn("share_pct", percent("records_received", fleet_received))
    )


def weekday_seasonality(daily: DataFrame) -> DataFrame:
    """Compute mean received volume by weekday (0 is Monday) and its ratio to Monday's, per site and fleet-wide."""
    non_null_df = daily.filter(
        all_not_null(*SITE_DAY_KEY, "records_received")
    ).withColumn("weekday", F.weekday("event_date"))
    weekday_means_df = aggregate_by_site_and_fleet(
        non_null_df,
        ["weekday"],
        F.count("*").alias("observations"),
        F.avg("records_received").alias("mean_received"),
    )
    monday_agg = F.max(F.when(F.col("weekday") == MONDAY, F.col("mean_received")))
    monday_mean = monday_agg.over(Window.partitionBy("level", "site_id"))
    return weekday_means_df.withColumn(
        "ratio_to_monday", F.try_divide("mean_received", monday_mean)
    )


def steady_state_loss(core: DataFrame) -> DataFrame:
    """Compute the records lost at each funnel stage on unflagged days, i.e. outside incidents."""
    received, delivered, valid = map(F.col, VOLUME_COLUMNS)
    losses_df = aggregate_by_site_and_fleet(
        core.filter(~F.col("any_flag") & all_not_null(*SITE_KEY, *VOLUME_COLUMNS)),
        [],
        F.count("*").alias("observations"),
        F.sum(received).alias("records_received"),
        F.sum(received - delivered).alias("lost_in_delivery"),
        F.sum(delivered - valid).alias("lost_in_validation"),
        F.sum(received - valid).alias("lost_total"),
    )
    return losses_df.withColumns(
        {
            "delivery_loss_pct": percent("lost_in_delivery", received),
            "validation_loss_pct": percent("lost_in_validation", received),
            "total_loss_pct": percent("lost_total", received),
        }
    )


def with_expected_volume(site_days: DataFrame) -> DataFrame:
    """Add ``expected_received``: the site's mean volume for that weekday, excluding incident days."""
    weekday = F.weekday("event_date")
    site_window = Window.partitionBy(*SITE_KEY)
    unflagged_volume = F.when(~F.col("any_flag"), F.col("records_received"))
    # Compute seven means partitioned by site, not one by site and weekday, to share a shuffle with incident grouping.
    weekday_means = [
        F.avg(F.when(weekday == day, unflagged_volume)).over(site_window)
        for day in range(7)
    ]
    return site_days.withColumn("expected_received", F.array(*weekday_means)[weekday])


def _aggregate_shortfalls(
    expected_volumes: DataFrame, *extra_aggs: Column
) -> DataFrame:
    is_comparable = all_not_null("records_received", "expected_received")
    incidents_df = aggregate_by_incident(
        incident_days(expected_volumes),
        F.count_if(is_comparable).alias("days_compared"),
        sum_or_zero(F.when(is_comparable, F.col("records_received"))).alias(
            "records_received"
        ),
        sum_or_zero(F.when(is_comparable, F.col("expected_received"))).alias(
            "expected_received"
        ),
        *extra_aggs,
    )
    shortfall = round_half_even(
        F.col("expected_received") - F.col("records_received"), 4
    )
    return incidents_df.withColumn("shortfall", shortfall).withColumn(
        "shortfall_pct", percent("shortfall", "expected_received")
    )


def compute_volume_shortfall(site_days: DataFrame) -> DataFrame:
    """Compute each incident's record shortfall against the site's expected volume for the same weekdays."""
    return _aggregate_shortfalls(with_expected_volume(site_days)).drop(
        "end_date", "days"
    )


def compute_volume_catch_up(
    site_days: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the surplus volume in the week after each incident whose shortfall exceeds ``volume_swing_pct``."""
    follow_up_window = site_date_window().rangeBetween(1, FOLLOW_UP_DAYS)
    surplus = F.col("records_received") - F.col("expected_received")
    follow_up_df = with_expected_volume(site_days).withColumns(
        {
            "days_ahead": F.count(surplus).over(follow_up_window),
            "surplus_ahead": F.sum(surplus).over(follow_up_window),
        }
    )
    incidents_df = _aggregate_shortfalls(
        follow_up_df,
        F.max_by("days_ahead", "event_date").alias("days_observed"),
        round_half_even(F.max_by("surplus_ahead", "event_date"), 4).alias("surplus"),
    )
    return incidents_df.filter(
        F.col("shortfall_pct") > thresholds.volume_swing_pct
    ).select(
        *INCIDENT_KEY,
        "shortfall",
        "days_observed",
        "surplus",
        percent("surplus", "shortfall").alias("caught_up_pct"),
    )
