"""Aggregate batch events and rule results to the site-day grain before any joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.dates import utc_date
from ferrywatch.functions.kpis import (
    batch_failed,
    batch_failed_or_retried,
    rule_fail_rate,
)
from ferrywatch.functions.logic import holds, all_not_null

BATCH_COUNT_COLUMNS = ["batches_total", "batches_failed", "batches_retried"]
BATCH_MAX_COLUMNS = ["max_retry_count", "max_batch_duration_s"]


def get_dated_events(events: DataFrame) -> DataFrame:
    """Filter to events with a site and a timestamp, and add their UTC ``event_date``."""
    return events.filter(all_not_null("site_id", "event_ts_utc")).withColumn(
        "event_date", utc_date("event_ts_utc")
    )


def batch_count_aggs() -> list[Column]:
    """Return aggregates that count batches with a transfer ID, failed batches and retried batches."""
    return [
        F.count("transfer_id").alias("batches_total"),
        F.count_if(batch_failed()).alias("batches_failed"),
        F.count_if(F.col("retry_count") > 0).alias("batches_retried"),
    ]


def batch_metric_aggs() -> list[Column]:
    """Return aggregates for the batch counts, maximum retry count and maximum duration."""
    return [
        *batch_count_aggs(),
        F.max("retry_count").alias("max_retry_count"),
        F.max("duration_seconds").alias("max_batch_duration_s"),
    ]


def batch_reliability(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Build the batch mart: batch, failure and retry counts and maxima per site and UTC day.

    ``extra_keys`` adds grouping columns, producing partial aggregates that ``combine_batch_marts`` can merge.
    """
    return (
        get_dated_events(events)
        .groupBy(*SITE_DAY_KEY, *extra_keys)
        .agg(*batch_metric_aggs())
    )


def combine_batch_marts(parts: DataFrame, *measures: Column) -> DataFrame:
    """Merge partial batch marts built from disjoint sets of events."""
    return parts.groupBy(*SITE_DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in BATCH_COUNT_COLUMNS],
        *[F.max(name).alias(name) for name in BATCH_MAX_COLUMNS],
        *measures,
    )


def troubled_days(
    events: DataFrame, min_retries: int = DEFAULT_THRESHOLDS.retry_alert
) -> DataFrame:
    """Return site-days where a batch failed or had at least ``min_retries`` retries, with onset timestamps.

    This is all the retry flag needs from the largest table. Healthy batches are filtered out during
    the scan, so this is much cheaper than building the full batch mart.
    """
    return (
        get_dated_events(events.filter(batch_failed_or_retried(min_retries)))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.count("*").alias("troubled_batches"),
            F.count_if(batch_failed()).alias("batches_failed"),
            F.max("retry_count").alias("max_retry_count"),
            F.min("event_ts_utc").alias("first_troubled_ts"),
            F.min(F.when(batch_failed(), F.col("event_ts_utc"))).alias(
                "first_failed_ts"
            ),
        )
    )


def build_rule_mart(quality: DataFrame) -> DataFrame:
    """Build the rule mart by adding ``rule_fail_pct`` to every rule result."""
    return quality.withColumn("rule_fail_pct", rule_fail_rate())


def rule_in_breach(thresholds: Thresholds) -> Column:
    """Return whether a rule result's failure rate exceeds the breach threshold."""
    return F.col("rule_fail_pct") > thresholds.rule_breach_pct


def filter_breaching_rules(
    rule_mart: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the rule results that exceed the breach threshold."""
    return rule_mart.filter(rule_in_breach(thresholds))


def summarize_daily_quality(
    rule_mart: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the worst rule, its failure rate and the breaching rules for each site-day."""
    return with_concatenated_rule_ids(
        combine_rule_summaries(build_single_rule_summaries(rule_mart, thresholds))
    )


def build_single_rule_summaries(
    rule_mart: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Convert each rule result with a site and a date into a mergeable partial summary."""
    is_breach = holds(rule_in_breach(thresholds))
    return rule_mart.filter(all_not_null(*SITE_DAY_KEY)).select(
        *SITE_DAY_KEY,
        F.col("rule_fail_pct").alias("dq_worst_rule_fail_pct"),
        is_breach.cast("long").alias("dq_rules_breaching"),
        F.col("rule_id").alias("dq_worst_rule_id"),
        F.when(is_breach & all_not_null("rule_id"), F.array("rule_id")).alias(
            "dq_breaching_rule_ids"
        ),
    )


def combine_rule_summaries(parts: DataFrame) -> DataFrame:
    """Merge partial summaries into one per site-day, breaking ties for the worst rule by smallest ID."""
    fail_rate = F.col("dq_worst_rule_fail_pct")
    rule_id = F.col("dq_worst_rule_id")
    sort_key = F.struct(
        (-fail_rate).alias("rate"),
        rule_id.isNull().alias("unnamed"),
        rule_id.alias("rule_id"),
    )
    breaching_ids = F.array_distinct(F.flatten(F.collect_set("dq_breaching_rule_ids")))
    return parts.groupBy(*SITE_DAY_KEY).agg(
        F.max(fail_rate).alias("dq_worst_rule_fail_pct"),
        F.sum("dq_rules_breaching").alias("dq_rules_breaching"),
        F.min(F.when(fail_rate.isNotNull(), sort_key))["rule_id"].alias(
            "dq_worst_rule_id"
        ),
        F.sort_array(breaching_ids).alias("dq_breaching_rule_ids"),
    )


def with_concatenated_rule_ids(summaries: DataFrame) -> DataFrame:
    """Convert the array of breaching rule IDs to the comma-separated string used in the core table."""
    return summaries.withColumn(
        "dq_breaching_rule_ids", F.array_join("dq_breaching_rule_ids", ",")
    )
