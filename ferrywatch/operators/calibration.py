"""Threshold calibration: noise on normal days and sensitivity of the flags to other settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import DELIVERY, KPIS, LATENCY, SITE_KEY, SITE_DAY_KEY, VALID
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.arithmetic import stddev_or_null, sum_or_zero
from ferrywatch.functions.kpis import deviates_from_baseline, has_retry_anomaly
from ferrywatch.functions.logic import any_of, holds, explode_records, all_not_null
from ferrywatch.operators.marts import filter_breaching_rules
from ferrywatch.operators.relational import join_copartitioned

CANDIDATE_DROPS_PP = (0.5, 1.0, 2.0, 3.0)
CANDIDATE_LATENCY_RATIOS = (1.25, 1.5, 2.0)
CANDIDATE_RETRY_ALERTS = (1, 2, 3)


def noise_profile(
    core: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each KPI's spread around the baseline on unflagged days, and its threshold in standard deviations.

    Deviation is a percentage-point difference for rates and a ratio for latency, matching their thresholds.
    """
    tolerances = {
        DELIVERY: thresholds.delivery_drop_pp,
        VALID: thresholds.valid_drop_pp,
        LATENCY: thresholds.latency_ratio - 1,
    }
    profiles = []
    for kpi in KPIS:
        value = F.col(kpi.column)
        baseline = F.col(kpi.baseline)
        deviation = (
            F.try_divide(value, baseline) if kpi is LATENCY else value - baseline
        )
        profiles.append(
            {
                "metric": F.lit(kpi.name),
                "observations": F.count(deviation),
                "sigma": stddev_or_null(deviation),
                "worst_deviation": F.max(
                    deviation if kpi is LATENCY else F.abs(deviation)
                ),
                "threshold_sigmas": F.try_divide(
                    F.lit(tolerances[kpi]), stddev_or_null(deviation)
                ),
            }
        )
    return core.filter(~F.col("any_flag")).agg(explode_records(profiles))


def flag_sensitivity(
    core: DataFrame, rule_mart: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return a one-row summary of what would be flagged if rule breaches also flagged a day.

    ``stray_breaches`` counts breaches on days with no valid-rate flag. A high count means that the
    breach threshold is within normal noise.
    """
    site_days = (
        core.filter(all_not_null(*SITE_DAY_KEY))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.count("*").alias("reported"),
            F.count_if("any_flag").alias("flagged"),
            F.bool_or("flag_valid").alias("flag_valid"),
        )
    )
    breaches = (
        filter_breaching_rules(rule_mart, thresholds)
        .groupBy(*SITE_DAY_KEY)
        .agg(F.count("*").alias("breaches"), F.max("rule_fail_pct").alias("worst_pct"))
    )
    flagged_with_rules = F.when(all_not_null("breaches"), F.col("reported")).otherwise(
        F.col("flagged")
    )
    valid_rate_ok = ~F.col("flag_valid")
    return join_copartitioned(site_days, breaches, SITE_DAY_KEY, "left").agg(
        sum_or_zero("flagged").alias("flagged_days"),
        sum_or_zero(flagged_with_rules).alias("flagged_with_rules"),
        F.count_distinct(
            F.when(flagged_with_rules > F.col("flagged"), F.col("site_id"))
        ).alias("sites_gaining"),
        sum_or_zero(F.when(valid_rate_ok, F.col("breaches"))).alias("stray_breaches"),
        F.max(F.when(valid_rate_ok, F.col("worst_pct"))).alias("max_stray_pct"),
    )


def threshold_sweep(
    site_days: DataFrame,
    drops_pp: Sequence[float] = CANDIDATE_DROPS_PP,
    latency_ratios: Sequence[float] = CANDIDATE_LATENCY_RATIOS,
    retry_alerts: Sequence[int] = CANDIDATE_RETRY_ALERTS,
) -> DataFrame:
    """Count the flagged days, sites and incidents for each combination of thresholds.

    ``site_days`` must cover every batch retried at least ``min(retry_alerts)`` times. Each day is tested
    against every candidate threshold, and the results for adjacent days are added in one shuffle. Rows are
    exploded into combinations only afterwards, so testing more combinations shuffles no more data.
    """
    candidates = {
        "drop_pp": drops_pp,
        "latency_ratio": latency_ratios,
        "retry_alert": retry_alerts,
    }
    drop_settings = [
        Thresholds(delivery_drop_pp=drop, valid_drop_pp=drop) for drop in drops_pp
    ]
    flag_conditions = {
        "drop_pp": [
            deviates_from_baseline(DELIVERY, setting)
            | deviates_from_baseline(VALID, setting)
            for setting in drop_settings
        ],
        "latency_ratio": [
            deviates_from_baseline(LATENCY, Thresholds(latency_ratio=ratio))
            for ratio in latency_ratios
        ],
        "retry_alert": [
            has_retry_anomaly(Thresholds(retry_alert=alert)) for alert in retry_alerts
        ],
    }

    def explode_combinations(df: DataFrame) -> DataFrame:
        for name, values in candidates.items():
            df = df.select(
                "*", F.posexplode(F.lit(list(values))).alias(f"{name}_index", name)
            )
        return df

    def get_adjacent_day_flags(offset: int) -> Column:
        site_window = Window.partitionBy(*SITE_KEY).orderBy("event_date")
        is_adjacent = F.lead("event_date", offset).over(site_window) == F.date_add(
            "event_date", offset
        )
        return F.when(is_adjacent, F.lead("today", offset).over(site_window))

    def is_flagged(day_column: str) -> Column:
        return holds(
            any_of(
                F.col(f"{day_column}.{name}")[F.col(f"{name}_index")]
                for name in candidates
            )
        )

    candidate_days = (
        site_days.withColumn(
            "today",
            F.struct(
                *[
                    F.array(*conditions).alias(name)
                    for name, conditions in flag_conditions.items()
                ]
            ),
        )
        .filter(
            any_of(
                condition
                for conditions in flag_conditions.values()
                for condition in conditions
            )
        )
        .select(
            *SITE_KEY,
            "today",
            get_adjacent_day_flags(-1).alias("yesterday"),
            get_adjacent_day_flags(1).alias("tomorrow"),
        )
    )
    counts = (
        explode_combinations(candidate_days)
        .filter(is_flagged("today"))
        .groupBy(*candidates)
        .agg(
            F.count("*").alias("flagged_site_days"),
            F.count_distinct("site_id").alias("flagged_sites"),
            F.count_if(~is_flagged("yesterday")).alias("incidents"),
            F.count_if(~is_flagged("yesterday") & is_flagged("tomorrow")).alias(
                "persistent_incidents"
            ),
        )
    )
    combinations = explode_combinations(
        site_days.sparkSession.range(1, numPartitions=1)
    ).select(*candidates)
    return combinations.join(counts, list(candidates), "left").fillna(0)
