"""Alerts that supplement fixed thresholds, based on per-site standard deviations and incident duration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import KPI_FLAG_COLUMNS, KPIS, SITE_KEY, SITE_DAY_KEY, Kpi
from ferrywatch.functions.arithmetic import stddev_or_null
from ferrywatch.functions.logic import any_of, holds, explode_records, all_not_null
from ferrywatch.operators.relational import skew_aware_join
from ferrywatch.operators.runs import with_run_start

ALERT_SIGMAS = 6.0
MIN_ALERT_DAYS = 2


def score_name(kpi: Kpi) -> str:
    """Return the name of the column that holds a KPI's sigma score."""
    return f"{kpi.name}_sigmas"


def severity_score(kpi: Kpi) -> Column:
    """Return a KPI's sigma score, signed so that positive means worse."""
    return F.col(score_name(kpi)) if kpi.higher_is_worse else -F.col(score_name(kpi))


def with_sigma_scores(core: DataFrame) -> DataFrame:
    """Score each dated row as its deviation from baseline divided by the site's standard deviation on unflagged days."""
    dated_rows = core.filter(all_not_null(*SITE_DAY_KEY))
    stddevs = F.struct(*[stddev_or_null(kpi.column).alias(kpi.name) for kpi in KPIS])
    site_stddevs = (
        dated_rows.filter(~F.col("any_flag"))
        .groupBy(*SITE_KEY)
        .agg(stddevs.alias("sigma"))
    )
    scores = {
        score_name(kpi): F.try_divide(
            F.col(kpi.column) - F.col(kpi.baseline), f"sigma.{kpi.name}"
        )
        for kpi in KPIS
    }
    return (
        skew_aware_join(dated_rows, site_stddevs, SITE_KEY)
        .withColumns(scores)
        .drop("sigma")
    )


def sigma_deviation(core: DataFrame, alert_sigmas: float = ALERT_SIGMAS) -> DataFrame:
    """Return each row's three sigma scores; ``missed`` marks an anomaly that its fixed threshold did not flag."""
    is_missed = any_of(
        holds(severity_score(kpi) >= alert_sigmas) & ~F.col(kpi.flag) for kpi in KPIS
    )
    return with_sigma_scores(core).select(
        *SITE_DAY_KEY, *map(score_name, KPIS), "any_flag", is_missed.alias("missed")
    )


def dispersion_scaled_alerts(
    core: DataFrame, alert_sigmas: float = ALERT_SIGMAS, min_days: int = MIN_ALERT_DAYS
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a KPI's severity reached ``alert_sigmas``.

    ``fixed_flag_days`` counts the days in the run on which the fixed threshold also fired.
    """
    is_candidate = any_of(
        [*KPI_FLAG_COLUMNS, *[severity_score(kpi) >= alert_sigmas for kpi in KPIS]]
    )
    metric_records = explode_records(
        {
            "metric": F.lit(kpi.name),
            "severity": severity_score(kpi),
            "fixed_flag": kpi.flag,
        }
        for kpi in KPIS
    )
    breaching_days = (
        with_sigma_scores(core)
        .filter(is_candidate)
        .select(*SITE_DAY_KEY, metric_records)
        .groupBy(*SITE_DAY_KEY, "metric")
        .agg(
            F.max("severity").alias("severity"),
            F.bool_or("fixed_flag").alias("fixed_flag"),
        )
        .filter(F.col("severity") >= alert_sigmas)
    )
    return (
        with_run_start(breaching_days, [*SITE_KEY, "metric"])
        .groupBy(*SITE_KEY, "metric", "start_date")
        .agg(
            F.max("event_date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("severity").alias("peak_sigmas"),
            F.count_if("fixed_flag").alias("fixed_flag_days"),
        )
        .filter(F.col("days") >= min_days)
    )


def find_persistent_alerts(
    incidents: DataFrame, min_days: int = MIN_ALERT_DAYS
) -> DataFrame:
    """Return incidents of at least ``min_days``, with a count of shorter ones suppressed since the site's last alert."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("start_date")
    suppressed_count = (
        F.col("position") - F.lag("position", default=0).over(site_window) - 1
    )
    return (
        incidents.withColumn("position", F.row_number().over(site_window))
        .filter(F.col("days") >= min_days)
        .select(
            *incidents.columns,
            F.date_add("start_date", min_days - 1).alias("alert_date"),
            suppressed_count.cast("long").alias("blips_before"),
        )
    )
