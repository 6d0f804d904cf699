"""Derive the periods during which each change was live on each site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.functions.logic import holds, all_not_null
from ferrywatch.operators.relational import skew_aware_join, union_all

_TIME_BUCKET_SECONDS = 600
_SITE_CHANGE_KEY = ["site_id", "change_id"]
_CHANGE_LOG_COLUMNS = ["change_ts_utc", "scope", "change_type"]


def build_live_periods(deployments: DataFrame) -> DataFrame:
    """Return one row per period from the rollout or redeployment that activated a change to the next rollback, if any.

    Deployment steps are ordered by timestamp, then by ID. They are sorted within short time buckets, and
    per-bucket summaries supply the previous state and next rollback across bucket boundaries. This spreads
    the work over many tasks even when a change flaps continuously on one site.
    """
    deploy_kind = F.col("deploy_kind")
    steps = deployments.filter(
        all_not_null(*_SITE_CHANGE_KEY, "deployed_ts_utc")
        & deploy_kind.isin("rollout", "redeploy", "rollback")
    ).select(
        *_SITE_CHANGE_KEY,
        F.floor(F.unix_seconds("deployed_ts_utc") / _TIME_BUCKET_SECONDS).alias("slot"),
        F.struct(
            "deployed_ts_utc",
            "deployment_id",
            (deploy_kind != "rollback").alias("leaves_live"),
        ).alias("step"),
    )
    rollback = F.when(~F.col("step.leaves_live"), F.col("step"))
    site_change_window = Window.partitionBy(*_SITE_CHANGE_KEY)
    bucket_window = Window.partitionBy(*_SITE_CHANGE_KEY, "slot")
    later_buckets_window = site_change_window.orderBy(F.desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_summaries = steps.groupBy(*_SITE_CHANGE_KEY, "slot").agg(
        F.max("step").alias("last"), F.min(rollback).alias("first_rollback")
    )
    boundary_states = bucket_summaries.select(
        *_SITE_CHANGE_KEY,
        "slot",
        F.lead("last.leaves_live")
        .over(site_change_window.orderBy(F.desc("slot")))
        .alias("live_before"),
        F.min("first_rollback").over(later_buckets_window).alias("rollback_after"),
    )
    was_live = F.coalesce(
        F.lead("step.leaves_live").over(bucket_window.orderBy(F.desc("step"))),
        "live_before",
    )
    next_rollback = F.coalesce(
        F.min(rollback).over(bucket_window.orderBy(F.desc("step"))), "rollback_after"
    )
    return (
        skew_aware_join(steps, boundary_states, [*_SITE_CHANGE_KEY, "slot"])
        .withColumns({"was_live": was_live, "closing": next_rollback})
        .filter(F.col("step.leaves_live") & ~holds("was_live"))
        .select(
            *_SITE_CHANGE_KEY,
            "step.deployment_id",
            F.col("step.deployed_ts_utc").alias("live_from_ts"),
            F.col("closing.deployment_id").alias("rollback_id"),
            F.col("closing.deployed_ts_utc").alias("live_until_ts"),
        )
    )


def enriched_change_log(changes: DataFrame, deployments: DataFrame) -> DataFrame:
    """Join live periods to their change log entries, adding one row per logged change that was never live.

    Entries are deduplicated per change by keeping the first by timestamp, scope and type (ascending, nulls last).
    """
    nulls_last_order = [
        expr
        for name in _CHANGE_LOG_COLUMNS
        for expr in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    entries = (
        changes.filter(all_not_null("change_id"))
        .groupBy("change_id")
        .agg(F.min(F.struct(*nulls_last_order)).alias("entry"))
    )
    # A change has a live period if and only if it has a valid rollout or redeployment.
    activations = deployments.filter(
        all_not_null(*_SITE_CHANGE_KEY, "deployed_ts_utc")
        & F.col("deploy_kind").isin("rollout", "redeploy")
    )
    never_live = entries.join(
        activations.select("change_id").distinct(), "change_id", "left_anti"
    )
    periods = build_live_periods(deployments)
    combined = union_all([skew_aware_join(periods, entries, ["change_id"]), never_live])
    return combined.select(
        "change_id",
        *(f"entry.{name}" for name in _CHANGE_LOG_COLUMNS),
        *periods.drop("change_id").columns,
    )
