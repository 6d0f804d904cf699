"""The core model: daily metrics evaluated against each site's own baselines."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ferrywatch.columns import (
    BASELINE_COLUMNS,
    FLAG_COLUMNS,
    KPI_COLUMNS,
    KPIS,
    SITE_KEY,
    SITE_DAY_KEY,
)
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.kpis import (
    median_baseline,
    deviates_from_baseline,
    funnel_rate_columns,
    has_retry_anomaly,
    worst_kpi_value,
)
from ferrywatch.functions.logic import any_of, all_not_null
from ferrywatch.operators.fan_out import join_marts, raise_on_fan_out
from ferrywatch.operators.relational import (
    skew_aware_join,
    join_copartitioned,
    union_all,
)

FLAG_EVALUATION_COLUMNS = [*KPI_COLUMNS, *BASELINE_COLUMNS, *FLAG_COLUMNS, "any_flag"]


def with_funnel_rates(daily: DataFrame) -> DataFrame:
    """Add the delivery rate and the valid rate, computed from the three volume columns."""
    return daily.withColumns(funnel_rate_columns())


def baseline_aggs() -> list[Column]:
    """Return the aggregate expressions that compute the three baselines from daily KPIs."""
    return [median_baseline(kpi.column).alias(kpi.baseline) for kpi in KPIS]


def site_baselines(
    daily_kpis: DataFrame, entity: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Compute each entity's baseline rates and latency as medians over all its rows, including incident days.

    Sites differ too much for one fleet-wide baseline, and the median is robust to short incidents.
    """
    return (
        daily_kpis.filter(all_not_null(*entity)).groupBy(*entity).agg(*baseline_aggs())
    )


def extract_baselines(core: DataFrame) -> DataFrame:
    """Return the baselines stored in an existing core model, one row per site."""
    return (
        core.filter(all_not_null(*SITE_KEY))
        .select(*SITE_KEY, *BASELINE_COLUMNS)
        .distinct()
    )


def extract_baselines_and_last_dates(core: DataFrame) -> DataFrame:
    """Return each site's baselines and latest ``event_date`` in the core. Rows with a null site form their own group."""
    return core.groupBy(*SITE_KEY, *BASELINE_COLUMNS).agg(
        F.max("event_date").alias("event_date")
    )


def with_kpi_flags(
    df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the delivery, valid and latency flags, computed from the KPI and baseline columns."""
    return df.withColumns(
        {kpi.flag: deviates_from_baseline(kpi, thresholds) for kpi in KPIS}
    )


def with_flags(df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add the four flags and ``any_flag``. Flags are never null; volume and rule breaches do not set them."""
    return (
        with_kpi_flags(df, thresholds)
        .withColumn("flag_retry", has_retry_anomaly(thresholds))
        .withColumn("any_flag", any_of(FLAG_COLUMNS))
    )


def site_day_core(
    daily: DataFrame,
    batch_mart: DataFrame,
    rule_days: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    entity: Sequence[str] = SITE_KEY,
    *,
    vetted: bool = False,
    unchanged: DataFrame | None = None,
) -> DataFrame:
    """Enrich every daily row with its rates, batch and rule diagnostics, baselines and flags.

    The daily extract determines which rows exist, and join fan-out from a mart fails the job. Set ``vetted``
    to skip that check when the marts are known to have one row per site-day.

    ``unchanged`` holds rows of a previous core for site-days absent from ``daily``. They keep their rates
    and diagnostics, contribute to the baselines, and have their flags recomputed.
    """
    daily_kpis = with_funnel_rates(daily)
    enriched = join_marts(
        daily_kpis, {"batch mart": batch_mart, "rule summary": rule_days}, vetted
    )
    if unchanged is not None:
        existing_rows = unchanged.drop(*BASELINE_COLUMNS, *FLAG_COLUMNS, "any_flag")
        daily_kpis = union_all([daily_kpis, existing_rows])
        enriched = union_all([enriched, existing_rows])
    return with_flags(
        skew_aware_join(enriched, site_baselines(daily_kpis, entity), entity),
        thresholds,
    )


def build_core_with_fan_out_check(
    daily: DataFrame,
    marts: Mapping[str, DataFrame],
    report_rows: Iterable[Row],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the core from a named batch mart and rule summary, given their ``build_fan_out_report`` rows.

    Raises ``FanOutError`` before doing any work if a mart would multiply daily rows.
    """
    raise_on_fan_out(row for row in report_rows if row.mart in marts)
    return site_day_core(daily, *marts.values(), thresholds, vetted=True)


def flagged_days(core: DataFrame) -> DataFrame:
    """Return the rows with at least one flag set."""
    return core.filter("any_flag")


def flag_daily_rows(
    daily_kpis: DataFrame,
    batch_days: DataFrame,
    baselines: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    entity: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Flag daily KPI rows against the given baselines, producing the core without its rule diagnostics.

    ``batch_days`` is the batch mart or any subset of it that covers the anomalous batches.
    """
    return with_flags(
        skew_aware_join(
            skew_aware_join(daily_kpis, batch_days, SITE_DAY_KEY), baselines, entity
        ),
        thresholds,
    )


def flag_site_days(
    daily_kpis: DataFrame,
    batch_days: DataFrame,
    baselines: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per reported site-day, with its volume, worst KPI values and the flags of any of its rows.

    A day has a deviating row if and only if its worst value deviates, so duplicate site-days are aggregated
    first. Each site then has at most one row per calendar day, so the joins cannot be skewed.
    """
    worst_kpis = (
        daily_kpis.filter(all_not_null(*SITE_DAY_KEY))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.sum("records_received").alias("records_received"),
            *[worst_kpi_value(kpi).alias(kpi.column) for kpi in KPIS],
        )
    )
    with_batches = join_copartitioned(worst_kpis, batch_days, SITE_DAY_KEY, "left")
    # There is only one baseline row per site, so a shuffle hash join is cheaper than sorting the site-days.
    return with_flags(
        with_batches.join(baselines.hint("shuffle_hash"), SITE_KEY, "left"), thresholds
    )


def flag_entity_days(
    daily: DataFrame,
    batch_days: DataFrame,
    entity: Sequence[str],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Flag dated rows against baselines computed per ``entity``, such as site and workflow.

    Batches identify only a site, so all entities of a site share its retry flag.
    """
    daily_kpis = with_funnel_rates(daily.filter(all_not_null("event_date", *entity)))
    evaluated = flag_daily_rows(
        daily_kpis, batch_days, site_baselines(daily_kpis, entity), thresholds, entity
    )
    return evaluated.select("event_date", *entity, *FLAG_EVALUATION_COLUMNS)
