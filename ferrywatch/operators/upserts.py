"""Upsert operators that resolve the current version of each site-day or batch.

The current version is the maximum under a total ordering, so the result is the same regardless of
arrival order, how rows are split into loads, or how often they are replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_KEY, SITE_DAY_KEY, VOLUME_COLUMNS
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.logic import holds, all_not_null
from ferrywatch.operators.core import with_funnel_rates, flag_daily_rows, site_baselines
from ferrywatch.operators.relational import (
    skew_aware_join,
    deduplicate_by_max,
    union_all,
)

# The latest load takes precedence. The value columns only break ties between rows of the original extract.
_DAILY_PRECEDENCE = [
    "loaded_ts_utc",
    "update_id",
    *VOLUME_COLUMNS,
    "p95_latency_seconds",
    "bytes_per_record",
    "workflow",
]
_EVENT_PRECEDENCE = ["ingested_ts_utc", "retry_count"]


def with_null_version_columns(daily: DataFrame) -> DataFrame:
    """Add null version columns to the daily extract so that any update takes precedence over its rows."""
    return daily.withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "loaded_ts_utc": F.lit(None).cast("timestamp"),
        }
    )


def current_site_days(versions: DataFrame) -> DataFrame:
    """Return the latest version of each site-day as a whole row, including its null values."""
    return deduplicate_by_max(
        versions.filter(all_not_null(*SITE_DAY_KEY)), SITE_DAY_KEY, _DAILY_PRECEDENCE
    )


def apply_updates(daily: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates into the daily table, returning one row per site-day."""
    return current_site_days(union_all([with_null_version_columns(daily), updates]))


def current_events(events: DataFrame) -> DataFrame:
    """Return the latest ingested row per non-null ``transfer_id``, so a rerun replaces the failed attempt."""
    return deduplicate_by_max(
        events.filter(all_not_null("transfer_id")), ["transfer_id"], _EVENT_PRECEDENCE
    )


def find_flag_changes(
    daily: DataFrame,
    updates: DataFrame,
    batch_days: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the site-days whose flag is raised or cleared by the updates, with the cause.

    A flag can change because the day is new, because it was restated, or because other days shifted
    the site's baselines. The before and after states are evaluated together, each as a separate
    entity with its own baselines.
    """
    affected_daily_df = skew_aware_join(
        daily, updates.select(*SITE_KEY).distinct(), SITE_KEY, "left_semi"
    )
    before_after_df = with_null_version_columns(affected_daily_df).withColumn(
        "is_after", F.explode(F.lit([False, True]))
    )
    versions_df = union_all(
        [before_after_df, updates.withColumn("is_after", F.lit(True))]
    ).filter(all_not_null(*SITE_DAY_KEY))
    rates_df = with_funnel_rates(
        deduplicate_by_max(versions_df, [*SITE_DAY_KEY, "is_after"], _DAILY_PRECEDENCE)
    )

    entity_keys = [*SITE_KEY, "is_after"]
    comparison_df = (
        flag_daily_rows(
            rates_df,
            batch_days,
            site_baselines(rates_df, entity_keys),
            thresholds,
            entity_keys,
        )
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.max(F.when(~F.col("is_after"), F.col("any_flag"))).alias("before"),
            F.max(F.when(F.col("is_after"), F.col("any_flag"))).alias("after"),
            F.count("update_id").alias("updates"),
        )
    )
    cause = F.when(F.isnull("before"), "new_day").when(F.col("updates") > 0, "restated")
    return comparison_df.filter(holds("before") != F.col("after")).select(
        *SITE_DAY_KEY,
        F.when(F.col("after"), "raised").otherwise("cleared").alias("flag_change"),
        cause.otherwise("baseline_moved").alias("cause"),
    )
