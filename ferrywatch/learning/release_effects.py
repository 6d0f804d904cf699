"""Estimate the causal effect of each release from its staggered rollout across sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import DELIVERY, LATENCY, SITE_KEY, SITE_DAY_KEY, VALID, Kpi
from ferrywatch.functions.dates import site_date_window
from ferrywatch.functions.logic import holds, explode_records, all_not_null
from ferrywatch.operators.attribution import get_rollout_dates
from ferrywatch.operators.relational import skew_aware_join
from ferrywatch.sources.workspace import checkpoint

# Outcome metrics and their units. A log difference times 100 approximates a percentage change.
UNITS = {
    "delivery": "percentage points",
    "valid": "percentage points",
    "latency": "log percent",
    "retries": "percentage points of site-days",
}
_Z_SCORE_95 = 1.96

_ESTIMATE_KEY = ["change_id", "metric"]
_COHORT_KEY = [*_ESTIMATE_KEY, "event_date"]


def estimate_release_effects(
    site_days: DataFrame,
    releases: DataFrame,
    deployments: DataFrame,
    days_before: int = 3,
    days_after: int = 2,
) -> DataFrame:
    """Estimate the average effect on treated sites per release and outcome, with a 95% confidence interval.

    Uses difference-in-differences with not-yet-treated controls (Callaway and Sant'Anna, 2021).
    Sites that receive a release on the same day form a cohort. The cohort's shift from the preceding
    ``days_before`` days to the first ``days_after`` days is compared with the same shift at sites treated
    later, which removes both site fixed effects and fleet-wide time effects. Cohorts are weighted by size
    and standard errors are clustered by site.

    Both groups include only sites with no flags in the pre-period. Rollout order tends to be stable, so a
    site's recovery from one bad release would otherwise be attributed to the next.
    The last cohorts have no controls, and a release deployed to all sites at once has no estimate.
    """
    rollouts = checkpoint(get_rollout_dates(releases, deployments))
    shifts = checkpoint(
        _compute_cohort_shifts(site_days, rollouts, days_before, days_after)
    )

    treated, shift = F.col("treated"), F.col("shift")
    cohort_stats = (
        shifts.groupBy(*_COHORT_KEY)
        .agg(
            F.count_if(treated).alias("treated_count"),
            F.count_if(~treated).alias("control_count"),
            F.avg(F.when(~treated, shift)).alias("control_mean"),
        )
        .filter("treated_count > 0 AND control_count > 0")
    )
    # Controls get a negative weight, scaled so that they balance the cohort's treated sites.
    weight = F.when(treated, 1.0).otherwise(
        -F.col("treated_count") / F.col("control_count")
    )
    site_contributions = (
        skew_aware_join(shifts, cohort_stats, _COHORT_KEY, "inner")
        .groupBy(*_ESTIMATE_KEY, *SITE_KEY)
        .agg(
            F.bool_or(treated).alias("treated"),
            F.bool_or(~treated).alias("control"),
            F.sum(weight * (shift - F.col("control_mean"))).alias("contribution"),
        )
    )

    # A site's influence is its contribution, minus the estimated effect if the site was treated.
    n_treated = F.count_if(treated)
    contribution = F.col("contribution")
    effect = F.sum(contribution) / n_treated
    sum_sq = (
        F.sum(contribution**2)
        - 2 * effect * F.sum(F.when(treated, contribution))
        + n_treated * effect**2
    )
    estimates = site_contributions.groupBy(*_ESTIMATE_KEY).agg(
        n_treated.alias("sites_treated"),
        F.count_if("control").alias("sites_compared"),
        effect.alias("effect"),
        F.when(
            n_treated > 1,
            F.sqrt(F.greatest(sum_sq, F.lit(0.0)) / (n_treated * (n_treated - 1))),
        ).alias("std_error"),
    )

    margin = F.col("std_error") * _Z_SCORE_95
    outcomes = explode_records(
        {"metric": F.lit(name), "unit": F.lit(unit)} for name, unit in UNITS.items()
    )
    return (
        releases.select("change_id", outcomes)
        .join(estimates, _ESTIMATE_KEY, "left")
        .fillna({"sites_treated": 0, "sites_compared": 0})
        .withColumns(
            {"ci_low": F.col("effect") - margin, "ci_high": F.col("effect") + margin}
        )
        .withColumn(
            "significant", holds((F.col("ci_low") > 0) | (F.col("ci_high") < 0))
        )
    )


def _outcome_columns() -> dict[str, Column]:
    """Return a column expression for each site-day outcome, with out-of-range values set to null."""

    def rate_or_null(kpi: Kpi) -> Column:
        return F.when(F.col(kpi.column).between(0, 100), F.col(kpi.column))

    return {
        "delivery": rate_or_null(DELIVERY),
        "valid": rate_or_null(VALID),
        "latency": F.log(LATENCY.column) * 100,
        "retries": F.col("flag_retry").cast("double") * 100,
    }


def _compute_cohort_shifts(
    site_days: DataFrame, rollouts: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Compute the pre-to-post shift in each outcome for every cohort's treated and control sites."""
    by_date = site_date_window()
    pre = by_date.rangeBetween(-days_before, -1)
    post = by_date.rangeBetween(0, days_after - 1)
    site_shifts = site_days.select(
        *SITE_DAY_KEY,
        F.bool_or("any_flag").over(pre).alias("was_flagged"),
        *[
            (F.avg(value).over(post) - F.avg(value).over(pre)).alias(name)
            for name, value in _outcome_columns().items()
        ],
    ).filter(~F.col("was_flagged"))
    # Join each rollout to its release's few cohort dates to avoid a cross join of sites and releases.
    cohort_dates = rollouts.groupBy("change_id").agg(
        F.collect_set("rollout_date").alias("cohort_dates")
    )
    days_until_rollout = F.datediff("rollout_date", "event_date")
    cohort_assignments = (
        skew_aware_join(rollouts, cohort_dates, ["change_id"])
        .select(*rollouts.columns, F.explode("cohort_dates").alias("event_date"))
        .filter((days_until_rollout == 0) | (days_until_rollout >= days_after))
    )
    return (
        skew_aware_join(cohort_assignments, site_shifts, SITE_DAY_KEY, "inner")
        .select(
            "change_id",
            *SITE_DAY_KEY,
            holds(days_until_rollout == 0).alias("treated"),
            explode_records({"metric": F.lit(name), "shift": name} for name in UNITS),
        )
        .filter(all_not_null("shift"))
    )
