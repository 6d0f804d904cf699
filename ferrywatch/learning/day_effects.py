"""Decompose latency into site effects and day effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_KEY, SITE_DAY_KEY
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.quantiles import compute_median_by_bins
from ferrywatch.operators.relational import skew_aware_join
from ferrywatch.sources.workspace import checkpoint

MEDIAN_POLISH_ITERATIONS = 5

_DATE_KEY = ["event_date"]


def fit_site_and_day_effects(
    daily: DataFrame, iterations: int = MEDIAN_POLISH_ITERATIONS
) -> DataFrame:
    """Fit daily p95 latency as the product of a site effect and a day effect, using median polish (Tukey, 1977).

    Each iteration estimates the site effects with the day effects fixed, then the reverse. A date group
    contains every site, so medians are computed without holding a whole group in memory.
    """
    if iterations < 1:
        raise ValueError("at least one sweep is needed")
    latency = F.col("p95_latency_seconds")
    observations = checkpoint(
        daily.filter(all_not_null(*SITE_DAY_KEY) & (latency > 0))
        .groupBy(*SITE_DAY_KEY, latency)
        .agg(F.count("*").alias("weight"))
    )

    def remove_effects(effects: DataFrame, join_keys: list[str]) -> DataFrame:
        return (
            skew_aware_join(observations, effects, join_keys)
            .withColumn("value", latency / F.col("median"))
            .drop("median")
        )

    day_adjusted = observations.withColumn("value", latency.cast("double"))
    for _ in range(iterations):
        site_effects = checkpoint(
            compute_median_by_bins(day_adjusted, SITE_KEY).select(*SITE_KEY, "median")
        )
        day_effects = checkpoint(
            compute_median_by_bins(
                remove_effects(site_effects, SITE_KEY), _DATE_KEY
            ).select(*_DATE_KEY, "median")
        )
        # One row per calendar day, so it is safe to broadcast at any scale.
        day_adjusted = remove_effects(F.broadcast(day_effects), _DATE_KEY)

    def to_long_format(effects: DataFrame, effect_type: str, key_col: str) -> DataFrame:
        return effects.select(
            F.lit(effect_type).alias("effect"),
            F.col(key_col).cast("string").alias("member"),
            F.col("median").alias("value"),
        )

    return to_long_format(site_effects, "site", "site_id").unionByName(
        to_long_format(day_effects, "day", "event_date")
    )
