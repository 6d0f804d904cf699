"""Group a site's consecutive flagged days into incidents and measure their severity and recovery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import (
    BASELINE_COLUMNS,
    DELIVERY,
    FLAG_COLUMNS,
    INCIDENT_KEY,
    KPIS,
    LATENCY,
    SITE_KEY,
    SITE_DAY_KEY,
    VALID,
)
from ferrywatch.functions.arithmetic import sum_columns
from ferrywatch.functions.dates import days_between
from ferrywatch.functions.kpis import worst_kpi_value
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.marts import BATCH_COUNT_COLUMNS
from ferrywatch.operators.runs import with_run_start

# Label for each flag in incident descriptions, in display order.
DIMENSIONS = {
    "flag_delivery": "delivery",
    "flag_valid": "data quality",
    "flag_latency": "latency",
    "flag_retry": "retries",
}

WINDOW_COLUMNS = [*INCIDENT_KEY, "end_date", "days", "dimensions", "recovered_date"]
EVIDENCE_COLUMNS = [
    *INCIDENT_KEY,
    "end_date",
    "min_delivery_pct",
    "min_valid_pct",
    "worst_p95_seconds",
    *BASELINE_COLUMNS,
    *BATCH_COUNT_COLUMNS,
    "breaching_rule_ids",
]


def latest_reported_date(daily: DataFrame) -> Column:
    """Return the latest ``event_date`` across all sites as a scalar subquery."""
    return daily.agg(F.max("event_date")).scalar()


def flagged_dimensions() -> Column:
    """Return an array of the dimension names flagged on a row."""
    return F.array_compact(
        F.array(*[F.when(F.col(flag), name) for flag, name in DIMENSIONS.items()])
    )


def recovered_date(last_date: Column) -> Column:
    """Return the day after an incident's ``end_date``, or null if it is still open on ``last_date``."""
    return F.when(F.col("end_date") < last_date, F.date_add("end_date", 1))


def incident_days(site_days: DataFrame) -> DataFrame:
    """Filter to flagged site-days and add the ``start_date`` of the incident each belongs to."""
    return with_run_start(site_days.filter("any_flag"), SITE_KEY)


def aggregate_by_incident(flagged_days: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate flagged days to one row per incident, with its date range, duration and any extra measures."""
    return flagged_days.groupBy(*INCIDENT_KEY).agg(
        F.max("event_date").alias("end_date"), F.count("*").alias("days"), *measures
    )


def _summarize_incidents(
    flagged_days: DataFrame, last_date: Column, *measures: Column
) -> DataFrame:
    incidents = aggregate_by_incident(
        flagged_days, *[F.bool_or(flag).alias(flag) for flag in FLAG_COLUMNS], *measures
    )
    return incidents.withColumns(
        {
            "dimensions": F.array_join(flagged_dimensions(), ","),
            "recovered_date": recovered_date(last_date),
        }
    )


def incident_windows(flagged_days: DataFrame, last_date: Column) -> DataFrame:
    """Return one row per incident, with its affected dimensions and recovery date.

    Recovery is assumed whenever the fleet has later data, even if the site itself stopped reporting;
    ``audit_recovery`` distinguishes the two cases.
    """
    return _summarize_incidents(flagged_days, last_date).select(*WINDOW_COLUMNS)


def build_incident_evidence(core: DataFrame, last_date: Column) -> DataFrame:
    """Build incident windows with their flags, worst KPI values, baselines, batch totals and breaching rules.

    Rules are listed only if the valid rate itself was flagged; otherwise a breach is mostly noise.
    """
    site_day_columns = [
        *BASELINE_COLUMNS,
        *BATCH_COUNT_COLUMNS,
        "dq_breaching_rule_ids",
    ]
    flagged_days = (
        core.filter(F.col("any_flag") & all_not_null(*SITE_DAY_KEY))
        .groupBy(*SITE_DAY_KEY, *site_day_columns)
        .agg(
            *[worst_kpi_value(kpi).alias(kpi.column) for kpi in KPIS],
            *[F.bool_or(flag).alias(flag) for flag in FLAG_COLUMNS],
        )
    )
    rule_ids = F.flatten(F.collect_set(F.split("dq_breaching_rule_ids", ",")))
    rule_ids_csv = F.array_join(
        F.sort_array(F.array_except(rule_ids, F.lit([""]))), ","
    )
    return _summarize_incidents(
        with_run_start(flagged_days, SITE_KEY),
        last_date,
        worst_kpi_value(DELIVERY).alias("min_delivery_pct"),
        worst_kpi_value(VALID).alias("min_valid_pct"),
        worst_kpi_value(LATENCY).alias("worst_p95_seconds"),
        *[F.max(name).alias(name) for name in BASELINE_COLUMNS],
        *sum_columns(*BATCH_COUNT_COLUMNS),
        F.when(F.bool_or("flag_valid"), rule_ids_csv)
        .otherwise("")
        .alias("breaching_rule_ids"),
    )


def audit_recovery(site_days: DataFrame, last_date: Column) -> DataFrame:
    """Find the site's first clean day after each incident and check whether it confirms the recovery.

    The state is ``open``, ``confirmed`` (the next day was clean), ``silent`` (the site never
    reported again) or ``gap`` (it missed the next day and resumed reporting later).
    """
    # Descending date order lets a running aggregate find the earliest later day in a single pass.
    later_days_window = (
        Window.partitionBy("site_id")
        .orderBy(F.desc("event_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_lookahead = site_days.withColumns(
        {
            "next_clean": F.min(F.when(~F.col("any_flag"), F.col("event_date"))).over(
                later_days_window
            ),
            "last_report": F.max("event_date").over(later_days_window),
        }
    )
    incidents = aggregate_by_incident(
        incident_days(with_lookahead),
        F.max("next_clean").alias("first_clean_date"),
        F.max("last_report").alias("last_report"),
    ).withColumn("recovered_date", recovered_date(last_date))
    recovery_state = (
        F.when(F.isnull("recovered_date"), "open")
        .when(F.col("first_clean_date") == F.col("recovered_date"), "confirmed")
        .when(F.col("last_report") > F.col("end_date"), "gap")
        .otherwise("silent")
    )
    return incidents.select(
        *INCIDENT_KEY,
        "end_date",
        "first_clean_date",
        days_between("start_date", "first_clean_date").alias("days_to_clean"),
        recovery_state.alias("recovery_state"),
    )
