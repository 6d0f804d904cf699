"""Incident drill-downs: degraded rules, batch failures by hour, and retry reasons."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import INCIDENT_KEY, SITE_KEY, SITE_DAY_KEY
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.arithmetic import percent
from ferrywatch.functions.dates import utc_hour
from ferrywatch.functions.kpis import batch_failed
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.marts import get_dated_events, rule_in_breach
from ferrywatch.operators.relational import skew_aware_join


def _with_incident(df: DataFrame, incident_days: DataFrame) -> DataFrame:
    """Filter to sites that had an incident and add the ``start_date`` of each row's incident, if any.

    Each site's incident days are collected into one map with at most one entry per date. The join output
    is then grouped by site, so partial aggregation over a site's days reduces it before the next shuffle.
    """
    start_date_map = F.map_from_entries(
        F.collect_list(F.struct("event_date", "start_date"))
    ).alias("calendar")
    joined = skew_aware_join(
        df, incident_days.groupBy(*SITE_KEY).agg(start_date_map), SITE_KEY, "inner"
    )
    return joined.withColumn(
        "start_date", F.try_element_at("calendar", "event_date")
    ).drop("calendar")


def profile_incident_rules(
    incident_days: DataFrame,
    rule_mart: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare the peak failure rate per incident and rule with the site's median on non-incident days."""
    rule_results = rule_mart.filter(
        all_not_null(*SITE_DAY_KEY, "rule_id", "rule_fail_pct")
    )
    fail_rate = F.col("rule_fail_pct")
    in_incident = all_not_null("start_date")
    peak_sort_key = F.when(
        in_incident, F.struct((-fail_rate).alias("rate"), "event_date")
    )
    breach_dates = F.collect_set(
        F.when(in_incident & rule_in_breach(thresholds), F.col("event_date"))
    )
    # Non-incident days form one group with a null start date. Rates are in thousandths of a point, so
    # the median's memory use stays bounded even for a site with very many results.
    period_stats = (
        _with_incident(rule_results, incident_days)
        .groupBy(*INCIDENT_KEY, "rule_id")
        .agg(
            F.max(fail_rate).alias("peak_fail_pct"),
            F.min(peak_sort_key)["event_date"].alias("peak_date"),
            F.size(breach_dates).cast("long").alias("breach_days"),
            F.median(F.when(~in_incident, fail_rate)).alias("normal_fail_pct"),
        )
    )
    return (
        period_stats.withColumn(
            "normal_fail_pct",
            F.max("normal_fail_pct").over(Window.partitionBy(*SITE_KEY, "rule_id")),
        )
        .filter(in_incident)
        .withColumn("peak_ratio", F.try_divide("peak_fail_pct", "normal_fail_pct"))
    )


def incident_failure_hours(incident_days: DataFrame, events: DataFrame) -> DataFrame:
    """Return the UTC hours in which each incident's batches failed.

    An hour is ``recurring`` if it had failures on every day of a multi-day incident, which suggests a
    problem with one scheduled batch rather than with the whole site.
    """
    duration_days = F.count("*").over(Window.partitionBy(*INCIDENT_KEY)).alias("days")
    hourly_counts = (
        get_dated_events(events)
        .groupBy(*SITE_DAY_KEY, utc_hour("event_ts_utc").alias("hour_utc"))
        .agg(
            F.count("*").alias("batches"),
            F.count_if(batch_failed()).alias("batches_failed"),
        )
    )
    return (
        hourly_counts.join(
            incident_days.select(*SITE_DAY_KEY, "start_date", duration_days),
            SITE_DAY_KEY,
        )
        .groupBy(*INCIDENT_KEY, "days", "hour_utc")
        .agg(
            F.sum("batches").alias("batches"),
            F.sum("batches_failed").alias("batches_failed"),
            F.count_if(F.col("batches_failed") > 0).alias("days_failed"),
        )
        .filter("batches_failed > 0")
        .withColumn(
            "recurring", (F.col("days") >= 2) & (F.col("days_failed") == F.col("days"))
        )
        .drop("days")
    )


def incident_retry_reasons(incident_days: DataFrame, events: DataFrame) -> DataFrame:
    """Count each incident's retried batches by reason. Reasons are trimmed and lowercased (ASCII only)."""
    normalized_reason = F.translate(
        F.trim("retry_reason"), string.ascii_uppercase, string.ascii_lowercase
    )
    reason = F.when(normalized_reason != "", normalized_reason).otherwise("unknown")
    daily_counts = (
        get_dated_events(events.filter("retry_count > 0"))
        .groupBy(*SITE_DAY_KEY, reason.alias("reason"))
        .agg(
            F.count("*").alias("batches_retried"),
            F.sum("retry_count").alias("retries"),
            F.count_if(batch_failed()).alias("batches_failed"),
        )
    )
    incident_total = F.sum("batches_retried").over(Window.partitionBy(*INCIDENT_KEY))
    return (
        daily_counts.join(
            incident_days.select(*SITE_DAY_KEY, "start_date"), SITE_DAY_KEY
        )
        .groupBy(*INCIDENT_KEY, "reason")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("batches_retried", "retries", "batches_failed")
            ]
        )
        .withColumn("share_pct", percent("batches_retried", incident_total))
    )
