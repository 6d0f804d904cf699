"""KPI formulas and baseline deviation checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrywatch.columns import DELIVERY, LATENCY, VALID, Kpi
from ferrywatch.config import Thresholds
from ferrywatch.functions.arithmetic import percent, round_half_even
from ferrywatch.functions.logic import ColumnOrName, holds


def funnel_rate_columns() -> dict[str, Column]:
    """Compute the delivery and valid rates from the three volume columns, whether daily or aggregated.

    The valid rate divides by delivered records, so an outage is not also reported as a data-quality issue.
    """
    return {
        DELIVERY.column: percent("records_delivered", "records_received", 2),
        VALID.column: percent("records_valid", "records_delivered", 2),
    }


def rule_fail_rate() -> Column:
    """Return failed records as a percentage of the records the rule evaluated."""
    return percent("records_failed", "records_evaluated", 3)


def batch_failed() -> Column:
    """Check whether a batch event failed. Any other spelling of the status is a data-quality issue."""
    return F.col("status") == "failed"


def batch_failed_or_retried(min_retries: int) -> Column:
    """Check whether a batch event failed or was retried at least ``min_retries`` times."""
    return batch_failed() | (F.col("retry_count") >= min_retries)


def median_baseline(value: ColumnOrName) -> Column:
    """Compute a KPI's baseline as the exact median, rounded to two decimals.

    Spark's median counts each distinct value and merges those counts before the shuffle. KPIs are
    rates with two decimals or whole seconds, so the aggregation buffer is bounded by the KPI's
    value range, regardless of the number of rows per site.
    """
    return round_half_even(F.median(value), 2)


def worst_kpi_value(kpi: Kpi) -> Column:
    """Aggregate a KPI into its worst value: the lowest rate or the highest latency."""
    return F.max(kpi.column) if kpi.higher_is_worse else F.min(kpi.column)


def deviates_from_baseline(
    kpi: Kpi,
    thresholds: Thresholds,
    value_col: str | None = None,
    baseline_col: str | None = None,
) -> Column:
    """Check whether a KPI is worse than its baseline by more than the threshold; false if either is null.

    ``value_col`` and ``baseline_col`` override the KPI's default columns.
    """
    observed = F.col(value_col or kpi.column)
    baseline = F.col(baseline_col or kpi.baseline)
    if kpi is LATENCY:
        return holds(observed > baseline * thresholds.latency_ratio)
    allowed_drop = (
        thresholds.delivery_drop_pp if kpi is DELIVERY else thresholds.valid_drop_pp
    )
    return holds(observed < baseline - allowed_drop)


def has_retry_anomaly(thresholds: Thresholds) -> Column:
    """Check whether any batch in a site-day failed or reached the retry threshold; false if it has no batches."""
    return holds(
        (F.col("batches_failed") > 0)
        | (F.col("max_retry_count") >= thresholds.retry_alert)
    )
