"""Build the weekly scorecard: per-site metrics with their baselines, and fleet totals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import (
    BASELINE_COLUMNS,
    DELIVERY,
    LATENCY,
    RATE_COLUMNS,
    SITE_KEY,
    SITE_WEEK_KEY,
    VALID,
    VOLUME_COLUMNS,
    Kpi,
)
from ferrywatch.functions.arithmetic import percent, sum_columns
from ferrywatch.functions.display import (
    format_count,
    format_template,
    format_percent,
    format_seconds,
    format_week,
)
from ferrywatch.operators.relational import join_copartitioned
from ferrywatch.operators.weekly import with_week_start


def get_latest_week(daily: DataFrame) -> date | None:
    """Return the Monday of the latest week with data from any site, even if the week is incomplete."""
    return with_week_start(daily).agg(F.max("week_start")).collect()[0][0]


def get_latest_complete_week(daily: DataFrame) -> date | None:
    """Return the Monday of the latest week in which all seven days have data from at least one site."""
    weekday_bitmask = F.bit_or(F.expr("shiftleft(1, weekday(event_date))")).alias(
        "weekdays_seen"
    )
    weekly_df = with_week_start(daily).groupBy("week_start").agg(weekday_bitmask)
    return (
        weekly_df.filter(F.bit_count("weekdays_seen") == 7)
        .agg(F.max("week_start"))
        .collect()[0][0]
    )


def site_scorecard(
    weekly: DataFrame, baselines: DataFrame, week: date | None
) -> DataFrame:
    """Return each site's metrics for the week, with a status based on daily flags rather than volume."""
    review_status = format_template("REVIEW ({} flagged days)", "flagged_days")
    return join_copartitioned(
        weekly.filter(F.col("week_start") == F.lit(week)), baselines, SITE_KEY
    ).select(
        *SITE_WEEK_KEY,
        "records_received",
        "wow_received_pct",
        *RATE_COLUMNS,
        "worst_daily_p95_seconds",
        "batches_failed",
        "batches_retried",
        "flagged_days",
        *BASELINE_COLUMNS,
        F.when(F.col("flagged_days") == 0, "OK")
        .otherwise(review_status)
        .alias("status"),
    )


def format_scorecard(scorecard: DataFrame) -> DataFrame:
    """Format the scorecard's cells as text, with each baseline in parentheses after its metric."""

    def format_rate_cell(kpi: Kpi) -> Column:
        return format_template(
            "{} ({})", format_percent(kpi.column), format_percent(kpi.baseline)
        )

    latency_cell = format_template(
        "{} ({})",
        format_seconds("worst_daily_p95_seconds"),
        format_seconds(LATENCY.baseline),
    )
    return scorecard.select(
        "site_id",
        format_count("records_received").alias("received_text"),
        format_percent("wow_received_pct", signed=True).alias("wow_text"),
        format_rate_cell(DELIVERY).alias("delivery_text"),
        format_rate_cell(VALID).alias("valid_text"),
        latency_cell.alias("p95_text"),
        format_template("{} / {}", "batches_failed", "batches_retried").alias(
            "batches_text"
        ),
        "status",
    )


def fleet_summary(weekly: DataFrame, week: date | None) -> DataFrame:
    """Aggregate fleet-wide volumes and pooled rates for the week and add a one-line text summary."""
    summary_line = format_template(
        "Fleet this week: {} records received, {} delivered, {} of deliveries valid.",
        format_count("records_received"),
        format_percent(DELIVERY.column),
        format_percent(VALID.column),
    )
    return (
        weekly.filter(F.col("week_start") == F.lit(week))
        .groupBy("week_start")
        .agg(F.count("*").alias("sites"), *sum_columns(*VOLUME_COLUMNS))
        .select(
            "week_start",
            format_week("week_start").alias("week_label"),
            "sites",
            *VOLUME_COLUMNS,
            percent("records_delivered", "records_received").alias(DELIVERY.column),
            percent("records_valid", "records_delivered").alias(VALID.column),
        )
        .withColumn("fleet_line", summary_line)
    )
