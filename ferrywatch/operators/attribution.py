"""Correlate incidents with changes and deployments. Correlation in time gives context but does not imply causation.

Time ranges are matched with an equi-join on the UTC date, which avoids a per-site cross join of
incidents and changes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import FLEET_SCOPE, INCIDENT_KEY, SITE_KEY, SITE_DAY_KEY
from ferrywatch.functions.dates import (
    add_hours,
    seconds_between,
    utc_date,
    utc_midnight,
)
from ferrywatch.functions.kpis import batch_failed
from ferrywatch.functions.logic import holds, explode_records, all_not_null
from ferrywatch.operators.incidents import aggregate_by_incident, recovered_date
from ferrywatch.operators.relational import skew_aware_join, union_all

IMPACT_WINDOW_DAYS = 3
FAILURE_WINDOW_HOURS = 24

_TIME_BUCKET_SECONDS = 600


def get_dated_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes with a non-null timestamp and scope, adding the UTC date as ``event_date``."""
    valid_changes = changes.filter(all_not_null("change_ts_utc", "scope")).select(
        "change_id", "change_ts_utc", "scope"
    )
    return valid_changes.distinct().withColumn("event_date", utc_date("change_ts_utc"))


def change_correlation(
    incident_days: DataFrame, changes: DataFrame, fleet_scope: str = FLEET_SCOPE
) -> DataFrame:
    """Join each incident to the site or fleet changes made on its days, with their offset from its first failure.

    An incident with no matching change keeps one row with null change columns.
    """
    dated_changes = get_dated_changes(changes)
    join_key = ["scope", "event_date"]
    change_keys = (
        dated_changes.select(*join_key).distinct().withColumn("busy", F.lit(True))
    )

    # First collect each incident's join keys that match a change: at most two per incident day.
    scopes = F.array_distinct(F.array("site_id", F.lit(fleet_scope)))
    scoped_days = skew_aware_join(
        incident_days.withColumn("scope", F.explode(scopes)), change_keys, join_key
    )
    incidents = aggregate_by_incident(
        scoped_days,
        F.min("first_failed_ts").alias("first_failed_ts"),
        F.collect_list(F.when(F.col("busy"), F.struct(*join_key))).alias("slots"),
    )
    return skew_aware_join(
        incidents.select("*", F.inline_outer("slots")), dated_changes, join_key
    ).select(
        *INCIDENT_KEY,
        "end_date",
        "change_id",
        "change_ts_utc",
        "scope",
        "first_failed_ts",
        seconds_between("first_failed_ts", "change_ts_utc").alias("offset_seconds"),
    )


def get_incident_onsets(incident_days: DataFrame) -> DataFrame:
    """Return each incident's ``onset_ts``: ``first_troubled_ts`` on its first day, or the end of that day if null."""
    onset_ts = F.coalesce(
        "first_troubled_ts", utc_midnight(F.date_add("start_date", 1))
    )
    return incident_days.filter("event_date = start_date").select(
        *INCIDENT_KEY, onset_ts.alias("onset_ts")
    )


def deployment_attribution(
    incident_days: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Match each incident to the latest deployment to its site at or before the onset, with no lookback limit.

    This as-of join runs over one candidate per site and day, regardless of the number of deployments.
    """
    onsets = get_incident_onsets(incident_days).withColumnRenamed(
        "start_date", "event_date"
    )

    # An onset can be as late as the following midnight, so assign deployments at midnight to the previous day.
    adjusted_ts = F.timestamp_micros(F.unix_micros("deployed_ts_utc") - 1)
    dated_deployments = deployments.filter(
        all_not_null("site_id", "deployed_ts_utc")
    ).withColumn("event_date", utc_date(adjusted_ts))
    precedes_onset = holds(F.col("deployed_ts_utc") <= F.col("onset_ts"))
    effective_date = F.when(precedes_onset, F.col("event_date")).otherwise(
        F.date_add("event_date", 1)
    )
    candidates = skew_aware_join(dated_deployments, onsets, SITE_DAY_KEY).select(
        *SITE_KEY,
        effective_date.alias("event_date"),
        F.struct("deployed_ts_utc", "deployment_id", "change_id", "deploy_kind").alias(
            "deployment"
        ),
    )

    timeline = (
        union_all([onsets, candidates])
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.max("onset_ts").alias("onset_ts"), F.max("deployment").alias("deployment")
        )
    )
    latest_deployment = F.max("deployment").over(
        Window.partitionBy(*SITE_KEY).orderBy("event_date")
    )
    return (
        timeline.withColumn("latest", latest_deployment)
        .filter(all_not_null("onset_ts"))
        .select(
            *SITE_KEY,
            F.col("event_date").alias("start_date"),
            "onset_ts",
            "latest.deployment_id",
            "latest.change_id",
            "latest.deploy_kind",
            "latest.deployed_ts_utc",
            seconds_between("latest.deployed_ts_utc", "onset_ts").alias("lead_seconds"),
        )
    )


def rollback_recovery(
    incident_days: DataFrame, deployments: DataFrame, last_date: Column
) -> DataFrame:
    """Find the first rollback on each recovered incident's last day or the next, and the deployment it reverted.

    ``brackets_incident`` is the strongest evidence that timing can provide: the reverted deployment was
    applied as the incident began and rolled back as it ended.
    """
    rollbacks = deployments.filter(
        (F.col("deploy_kind") == "rollback")
        & all_not_null("site_id", "deployed_ts_utc")
    )
    rollback_date = utc_date("deployed_ts_utc")
    first_rollbacks = (
        rollbacks.withColumn(
            "end_date", F.explode(F.array(rollback_date, F.date_sub(rollback_date, 1)))
        )
        .groupBy(*SITE_KEY, "end_date")
        .agg(
            F.min(
                F.struct("deployed_ts_utc", "deployment_id", "follows_deployment_id")
            ).alias("rollback")
        )
        .withColumn("undone_id", F.col("rollback.follows_deployment_id"))
    )
    deployment_lookup = deployments.select(
        F.col("deployment_id").alias("undone_id"),
        F.col("change_id").alias("undone_change_id"),
        F.col("deployed_ts_utc").alias("undone_ts"),
    )
    deployed_at_start = F.datediff("start_date", utc_date("undone_ts")).between(0, 1)
    return (
        aggregate_by_incident(incident_days)
        .withColumn("recovered_date", recovered_date(last_date))
        .filter(all_not_null("recovered_date"))
        .join(
            skew_aware_join(first_rollbacks, deployment_lookup, ["undone_id"]),
            [*SITE_KEY, "end_date"],
            "left",
        )
        .select(
            *INCIDENT_KEY,
            "recovered_date",
            F.col("rollback.deployment_id").alias("rollback_id"),
            F.col("rollback.deployed_ts_utc").alias("rollback_ts"),
            "undone_change_id",
            "undone_ts",
            holds(deployed_at_start).alias("brackets_incident"),
        )
    )


def get_fleet_releases(changes: DataFrame, fleet_scope: str = FLEET_SCOPE) -> DataFrame:
    """Return the ``change_id`` of every fleet-wide release."""
    return (
        changes.filter((F.col("scope") == fleet_scope) & all_not_null("change_id"))
        .select("change_id")
        .distinct()
    )


def get_rollout_dates(releases: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return the first ``rollout_date`` of each release at each site it was deployed to."""
    rollouts = deployments.filter(
        (F.col("deploy_kind") == "rollout") & all_not_null("site_id", "deployed_ts_utc")
    )
    return (
        skew_aware_join(rollouts, releases, ["change_id"], "left_semi")
        .groupBy("change_id", *SITE_KEY)
        .agg(utc_date(F.min("deployed_ts_utc")).alias("rollout_date"))
    )


def release_impact(
    site_days: DataFrame,
    releases: DataFrame,
    deployments: DataFrame,
    window_days: int = IMPACT_WINDOW_DAYS,
) -> DataFrame:
    """Count, per release, the sites flagged in the ``window_days`` before their rollout date and from that date on."""
    flagged_dates = (
        site_days.filter("any_flag")
        .groupBy(*SITE_KEY)
        .agg(F.collect_list("event_date").alias("dates"))
    )

    def is_flagged_within(start_offset: int, end_offset: int) -> Column:
        return holds(
            F.exists(
                "dates",
                lambda day: F.datediff(day, "rollout_date").between(
                    start_offset, end_offset
                ),
            )
        )

    flagged_before = is_flagged_within(-window_days, -1)
    flagged_after = is_flagged_within(0, window_days - 1)
    site_counts = (
        skew_aware_join(
            get_rollout_dates(releases, deployments), flagged_dates, SITE_KEY
        )
        .groupBy("change_id")
        .agg(
            F.count("*").alias("sites_reached"),
            F.count_if(flagged_before).alias("sites_flagged_before"),
            F.count_if(flagged_after).alias("sites_flagged_after"),
            F.count_if(flagged_after & ~flagged_before).alias("sites_newly_flagged"),
        )
    )
    return releases.join(site_counts, "change_id", "left").fillna(0)


def count_failures_by_timestamp(events: DataFrame) -> DataFrame:
    """Count failed batches per site and timestamp."""
    failed_events = events.filter(
        batch_failed() & all_not_null("site_id", "event_ts_utc")
    )
    return failed_events.groupBy(*SITE_KEY, "event_ts_utc").agg(
        F.count("*").alias("batches_failed")
    )


def find_failures_after_deployments(
    deployments: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return deployments whose site had failures in the next ``FAILURE_WINDOW_HOURS``, with the count and first timestamp.

    ``failures`` comes from ``count_failures_by_timestamp``. The count is the difference between reverse running
    totals at the window's start and end, which avoids joining each deployment to each of its failures.
    """
    window_key = [*SITE_KEY, "deployed_ts_utc"]
    is_start = F.col("opens")
    failures_ahead = F.col("failures_ahead")
    boundary_records = explode_records(
        [
            {"opens": F.lit(True), "instant": "deployed_ts_utc"},
            {
                "opens": F.lit(False),
                "instant": add_hours("deployed_ts_utc", FAILURE_WINDOW_HOURS),
            },
        ]
    )
    boundaries = (
        deployments.filter(all_not_null(*window_key))
        .select(*window_key)
        .distinct()
        .select(*window_key, boundary_records)
    )
    failure_windows = (
        _with_subsequent_failures(boundaries, failures)
        .groupBy(*window_key)
        .agg(
            F.sum(F.when(is_start, failures_ahead).otherwise(-failures_ahead)).alias(
                "batches_failed"
            ),
            F.min("next_failed_ts").alias("first_failed_ts"),
        )
        .filter("batches_failed > 0")
    )
    return skew_aware_join(
        deployments.select("deployment_id", *SITE_KEY, "change_id", "deployed_ts_utc"),
        failure_windows,
        window_key,
        "inner",
    )


def _with_subsequent_failures(boundaries: DataFrame, failures: DataFrame) -> DataFrame:
    """Add the count and first timestamp of the site's failures at or after each boundary's ``instant``.

    Running totals are computed in two stages, within short time buckets and then across a site's
    buckets, so that no single task has to sort all the failures of a heavily skewed site.
    """
    bucket_key = [*SITE_KEY, "slot"]
    failure_count = F.sum("batches_failed")
    first_failed_ts = F.min("event_ts_utc")
    timeline = union_all(
        [boundaries, failures.withColumn("instant", F.col("event_ts_utc"))]
    )
    timeline = timeline.withColumn(
        "slot", F.floor(F.unix_seconds("instant") / _TIME_BUCKET_SECONDS)
    )

    # Latest first. The default range frame includes ties, so a failure at a boundary's own timestamp is counted.
    bucket_window = Window.partitionBy(*bucket_key).orderBy(F.desc("instant"))
    in_bucket_totals = timeline.withColumns(
        {
            "near": failure_count.over(bucket_window),
            "near_ts": first_failed_ts.over(bucket_window),
        }
    )

    later_buckets_window = (
        Window.partitionBy(*SITE_KEY)
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_bucket_totals = (
        timeline.groupBy(*bucket_key)
        .agg(
            failure_count.alias("batches_failed"), first_failed_ts.alias("event_ts_utc")
        )
        .select(
            *bucket_key,
            failure_count.over(later_buckets_window).alias("far"),
            first_failed_ts.over(later_buckets_window).alias("far_ts"),
        )
    )
    return skew_aware_join(
        in_bucket_totals.filter(~all_not_null("event_ts_utc")),
        later_bucket_totals,
        bucket_key,
    ).select(
        *boundaries.columns,
        (F.zeroifnull("near") + F.zeroifnull("far")).alias("failures_ahead"),
        F.coalesce("near_ts", "far_ts").alias("next_failed_ts"),
    )
