"""Baselines that are robust to long incidents and gradual drift."""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import (
    BASELINE_COLUMNS,
    KPI_COLUMNS,
    KPIS,
    SITE_KEY,
    SITE_DAY_KEY,
)
from ferrywatch.config import DEFAULT_THRESHOLDS, REFERENCE_PERIOD_END, Thresholds
from ferrywatch.functions.kpis import (
    median_baseline,
    deviates_from_baseline,
    has_retry_anomaly,
    worst_kpi_value,
)
from ferrywatch.functions.logic import any_of, explode_records, all_not_null
from ferrywatch.operators.core import (
    FLAG_EVALUATION_COLUMNS,
    baseline_aggs,
    flag_daily_rows,
    site_baselines,
)
from ferrywatch.operators.incidents import latest_reported_date
from ferrywatch.operators.relational import skew_aware_join, union_all
from ferrywatch.sources.workspace import checkpoint, checkpoint_iteration

RECENT_DAYS = 14


def compute_frozen_baselines(
    daily_kpis: DataFrame, period_end: date = REFERENCE_PERIOD_END
) -> DataFrame:
    """Compute each site's baselines over the reference period (the dates before ``period_end``)."""
    return site_baselines(daily_kpis.filter(F.col("event_date") < period_end))


def flag_after_reference_period(
    daily_kpis: DataFrame,
    batch_days: DataFrame,
    baselines: DataFrame,
    period_end: date = REFERENCE_PERIOD_END,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Flag the rows on or after ``period_end`` against baselines that were fitted without them."""
    evaluation_rows = daily_kpis.filter(
        all_not_null(*SITE_KEY) & (F.col("event_date") >= period_end)
    )
    return flag_daily_rows(evaluation_rows, batch_days, baselines, thresholds).select(
        *SITE_DAY_KEY, *FLAG_EVALUATION_COLUMNS
    )


def baseline_drift(
    daily_kpis: DataFrame,
    period_end: date = REFERENCE_PERIOD_END,
    recent_days: int = RECENT_DAYS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Check, per site and KPI, whether the recent median would be flagged against the reference period's median."""
    period_filters = {
        "early": F.col("event_date") < period_end,
        "recent": F.col("event_date")
        > F.date_sub(latest_reported_date(daily_kpis), recent_days),
    }
    medians = [
        median_baseline(F.when(F.col(period), F.col(kpi.column))).alias(
            f"{period}_{kpi.name}"
        )
        for period in period_filters
        for kpi in KPIS
    ]
    comparisons = explode_records(
        {
            "metric": F.lit(kpi.name),
            "reference_median": f"early_{kpi.name}",
            "recent_median": f"recent_{kpi.name}",
            "drifted": deviates_from_baseline(
                kpi, thresholds, f"recent_{kpi.name}", f"early_{kpi.name}"
            ),
        }
        for kpi in KPIS
    )
    return (
        daily_kpis.filter(all_not_null(*SITE_KEY))
        .withColumns(period_filters)
        .groupBy(*SITE_KEY)
        .agg(*medians)
        .select(*SITE_KEY, comparisons)
    )


def refit_baselines(
    daily_kpis: DataFrame,
    batch_days: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Iteratively fit each site's baselines and drop the flagged rows until no row is flagged.

    Each fit also computes the site's worst KPI values, which determine whether any row will be dropped.
    Sites with nothing to drop have converged, so each iteration reads only the remaining sites.
    """
    is_flagged = any_of(
        ["flag_retry", *[deviates_from_baseline(kpi, thresholds) for kpi in KPIS]]
    )
    columns = [*SITE_KEY, *KPI_COLUMNS, "flag_retry"]
    with_batches = skew_aware_join(
        daily_kpis.filter(all_not_null(*SITE_KEY)), batch_days, SITE_DAY_KEY
    )
    remaining_rows = checkpoint(
        with_batches.withColumn("flag_retry", has_retry_anomaly(thresholds)).select(
            *columns
        )
    )

    fits = []
    for iteration in count(1):
        fit = remaining_rows.groupBy(*SITE_KEY).agg(
            *baseline_aggs(),
            *[worst_kpi_value(kpi).alias(kpi.column) for kpi in KPIS],
            F.bool_or("flag_retry").alias("flag_retry"),
            F.count("*").alias("fitted_rows"),
        )
        fits.append(
            checkpoint(
                fit.select(
                    *SITE_KEY,
                    *BASELINE_COLUMNS,
                    "fitted_rows",
                    is_flagged.alias("drops_rows"),
                )
            )
        )
        unflagged_rows = skew_aware_join(
            remaining_rows, fits[-1].filter("drops_rows"), SITE_KEY, "inner"
        ).filter(~is_flagged)
        remaining_rows = checkpoint_iteration(
            unflagged_rows.select(*columns), iteration
        )
        if remaining_rows.isEmpty():
            break

    # Each site has exactly one converged fit, its last, unless all of its rows were dropped.
    is_converged = ~F.col("drops_rows")
    rows_kept = F.max(F.when(is_converged, F.col("fitted_rows")).otherwise(0))
    return (
        union_all(fits)
        .groupBy(*SITE_KEY)
        .agg(
            *[
                F.max(F.when(is_converged, F.col(name))).alias(name)
                for name in BASELINE_COLUMNS
            ],
            F.count_if("drops_rows").cast("int").alias("rounds"),
            rows_kept.alias("rows_kept"),
            (F.max("fitted_rows") - rows_kept).alias("rows_dropped"),
        )
    )
