"""The sixteen data-quality checks. Each reports its violation count and the results that depend on it.

Every table is scanned once regardless of how many checks read it: its rows are first aggregated to
counts per site-day or site-week, and all checks are then computed from those counts.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywatch.columns import RATE_COLUMNS, SITE_DAY_KEY, SITE_WEEK_KEY, VOLUME_COLUMNS
from ferrywatch.functions.arithmetic import sum_or_zero, sum_columns
from ferrywatch.functions.dates import utc_date, week_start
from ferrywatch.functions.logic import all_of, holds, explode_records, all_not_null
from ferrywatch.operators.core import with_funnel_rates
from ferrywatch.operators.relational import union_all
from ferrywatch.sources.schemas import DAILY, EVENTS, QUALITY, SourceTable


@dataclass(frozen=True)
class Check:
    """A data-quality check. Row-level checks set ``every_row`` to a SQL predicate; a null result fails."""

    check_id: int
    name: str
    protects: str
    every_row: str | None = None

    def row_fails(self) -> Column:
        """Return whether a row violates this row-level check."""
        return ~holds(F.expr(self.every_row))


UNIQUE_GRAIN = Check(
    1, "daily_unique_grain", "Volumes: a site-day that appears twice is summed twice."
)
COMPLETE_GRID = Check(
    2, "daily_complete_grid", "Trends: a missing site-day looks like a fall in volume."
)
COMPLETE_WEEKS = Check(
    3,
    "daily_whole_weeks",
    "Weekly totals: a partial week cannot be set against a full one.",
)
FUNNEL_ORDER = Check(
    4,
    "daily_funnel_order",
    "Both rates: they are shares only while each stage is no larger than the one before.",
    "records_received >= records_delivered AND records_delivered >= records_valid AND records_valid >= 0",
)
KPIS_PRESENT = Check(
    5,
    "daily_kpis_present",
    "Sums and baselines: they skip a missing figure without a trace.",
    " AND ".join(
        f"{name} IS NOT NULL" for name in [*VOLUME_COLUMNS, "p95_latency_seconds"]
    ),
)
LATENCY_POSITIVE = Check(
    6,
    "daily_latency_positive",
    "Latency baselines: no real transfer takes zero seconds or less.",
    "p95_latency_seconds > 0",
)
EVENT_COVERAGE = Check(
    7,
    "events_match_daily_site_days",
    "Retry flags: they need batches and a daily row for the same site-day.",
)
STATUS_KNOWN = Check(
    8,
    "events_status_known",
    "Failure counts: a failure under another name is counted as no failure.",
    "status IN ('success', 'failed')",
)
RETRIES_NOT_NEGATIVE = Check(
    9,
    "events_retries_not_negative",
    "Retry rates: they rest on a working counter.",
    "retry_count >= 0",
)
RULE_COUNTS = Check(
    10,
    "rules_failed_within_evaluated",
    "Rule failure rates: no more records can fail than were tested.",
    "records_failed <= records_evaluated",
)
RULE_COVERAGE = Check(
    11,
    "rules_cover_daily_site_days",
    "Incident evidence: a day without rule results can name no rule.",
)
NO_FAN_OUT = Check(
    12,
    "core_no_fan_out",
    "Every total: rows gained or lost in a join distort them all.",
)
RATE_BOUNDS = Check(
    13,
    "core_rates_within_bounds",
    "Rate flags: a rate outside 0 to 100 can only come from a wrong count.",
    " AND ".join(f"{name} BETWEEN 0 AND 100" for name in RATE_COLUMNS),
)
WEEKLY_GRAIN = Check(
    14, "weekly_seven_day_grain", "Volume swings: they compare weeks of equal length."
)
WEEKLY_RECONCILIATION = Check(
    15, "weekly_volumes_tie_back", "The scorecard: its volumes are those of the core."
)
WEEKLY_RATES = Check(
    16,
    "weekly_rates_pooled",
    "Weekly rates: busy days must weigh more than quiet ones.",
)

CORE_CHECKS = [NO_FAN_OUT, RATE_BOUNDS]
WEEKLY_CHECKS = [WEEKLY_GRAIN, WEEKLY_RECONCILIATION, WEEKLY_RATES]
ROW_CHECKS = {
    DAILY: [FUNNEL_ORDER, KPIS_PRESENT, LATENCY_POSITIVE],
    EVENTS: [STATUS_KNOWN, RETRIES_NOT_NEGATIVE],
    QUALITY: [RULE_COUNTS],
}
ROW_COUNT_COLUMNS = {DAILY: "daily_rows", EVENTS: "event_rows", QUALITY: "quality_rows"}


def with_event_date(source: SourceTable, df: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` to batch events; return other sources unchanged."""
    return (
        df.withColumn("event_date", utc_date("event_ts_utc"))
        if source is EVENTS
        else df
    )


def count_site_day_rows_and_violations(
    tables: Mapping[SourceTable, DataFrame],
) -> DataFrame:
    """Count each table's rows and violations of each row-level check per site-day, including null keys."""
    indicators = union_all(
        with_event_date(source, df).select(
            *SITE_DAY_KEY,
            F.lit(True).alias(ROW_COUNT_COLUMNS[source]),
            *[check.row_fails().alias(check.name) for check in ROW_CHECKS[source]],
        )
        for source, df in tables.items()
    )
    indicator_columns = [
        name for name in indicators.columns if name not in SITE_DAY_KEY
    ]
    return indicators.groupBy(*SITE_DAY_KEY).agg(
        *[F.count_if(name).alias(name) for name in indicator_columns]
    )


def check_daily_source(daily: DataFrame) -> DataFrame:
    """Run checks 1 to 6: the grain, completeness and values of the daily extract."""
    return _evaluate_checks(
        count_site_day_rows_and_violations({DAILY: daily}), _daily_violation_exprs()
    )


def check_event_and_rule_sources(
    daily: DataFrame, events: DataFrame, quality: DataFrame
) -> DataFrame:
    """Run checks 7 to 11: the values of batch events and rule results, and their coverage of the daily extract."""
    site_day_counts = count_site_day_rows_and_violations(
        {DAILY: daily, EVENTS: events, QUALITY: quality}
    )
    return _evaluate_checks(site_day_counts, _event_and_rule_violation_exprs())


def check_sources(daily: DataFrame, events: DataFrame, quality: DataFrame) -> DataFrame:
    """Run checks 1 to 11 in one pass over the three sources."""
    site_day_counts = count_site_day_rows_and_violations(
        {DAILY: daily, EVENTS: events, QUALITY: quality}
    )
    return _evaluate_checks(
        site_day_counts, _daily_violation_exprs() | _event_and_rule_violation_exprs()
    )


def check_models(
    daily: DataFrame, core: DataFrame | None, weekly: DataFrame | None
) -> DataFrame:
    """Run checks 12 to 16 on the built models, skipping those whose model is None."""
    spark = daily.sparkSession
    if core is None:
        return _build_skipped_report(spark, CORE_CHECKS + WEEKLY_CHECKS)
    weekly_report = (
        _build_skipped_report(spark, WEEKLY_CHECKS)
        if weekly is None
        else _check_weekly(core, weekly)
    )
    return _check_core(daily, core).unionByName(weekly_report)


def find_row_violations(tables: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Return one row per source row and failed row-level check, with the source row's key columns."""

    def find_source_violations(source: SourceTable, df: DataFrame) -> DataFrame:
        failed_check_ids = F.array(
            *[F.when(check.row_fails(), check.check_id) for check in ROW_CHECKS[source]]
        )
        passes_all = all_of(~check.row_fails() for check in ROW_CHECKS[source])
        return with_event_date(source, df.filter(~passes_all)).select(
            F.lit(source.name).alias("source_table"),
            F.explode(F.array_compact(failed_check_ids)).alias("check_id"),
            *SITE_DAY_KEY,
            *[name for name in ("transfer_id", "rule_id") if name in source.columns],
        )

    return union_all(
        find_source_violations(source, df) for source, df in tables.items()
    )


def _daily_violation_exprs() -> dict[Check, Column]:
    has_daily_rows = F.col("daily_rows") > 0
    reported_date = F.when(has_daily_rows, F.col("event_date"))
    date_count = F.count_distinct(reported_date)
    site_count = F.count_distinct(F.when(has_daily_rows, F.col("site_id")))
    full_week_conditions = [
        F.weekday(F.min(reported_date)) == 0,
        F.weekday(F.max(reported_date)) == 6,
        date_count % 7 == 0,
    ]
    return {
        UNIQUE_GRAIN: sum_or_zero("daily_rows") - F.count_if(has_daily_rows),
        COMPLETE_GRID: F.abs(sum_or_zero("daily_rows") - date_count * site_count),
        COMPLETE_WEEKS: sum(
            (~holds(condition)).cast("long") for condition in full_week_conditions
        ),
        **{check: sum_or_zero(check.name) for check in ROW_CHECKS[DAILY]},
    }


def _event_and_rule_violation_exprs() -> dict[Check, Column]:
    has_daily_rows = F.col("daily_rows") > 0
    return {
        EVENT_COVERAGE: F.count_if(has_daily_rows != (F.col("event_rows") > 0)),
        **{
            check: sum_or_zero(check.name)
            for check in ROW_CHECKS[EVENTS] + ROW_CHECKS[QUALITY]
        },
        RULE_COVERAGE: F.count_if(has_daily_rows & (F.col("quality_rows") == 0)),
    }


def _check_core(daily: DataFrame, core: DataFrame) -> DataFrame:
    core_rows = core.select(
        F.lit(1).alias("surplus"), RATE_BOUNDS.row_fails().alias("out_of_bounds")
    )
    indicators = union_all([core_rows, daily.select(F.lit(-1).alias("surplus"))])
    return _evaluate_checks(
        indicators,
        {
            NO_FAN_OUT: F.abs(sum_or_zero("surplus")),
            RATE_BOUNDS: F.count_if("out_of_bounds"),
        },
    )


def _check_weekly(core: DataFrame, weekly: DataFrame) -> DataFrame:
    """Reconcile the weekly model with totals recomputed from the core, independently of the code that built it."""
    # Core rows with a null site or date form no site-week, but their site or week still counts.
    weekly_totals = core.groupBy(
        "site_id", week_start("event_date").alias("week_start")
    ).agg(F.count("*").alias("days"), *sum_columns(*VOLUME_COLUMNS))
    expected = with_funnel_rates(weekly_totals).select(
        *SITE_WEEK_KEY,
        F.struct("days", *VOLUME_COLUMNS, *RATE_COLUMNS).alias("expected"),
    )
    actual = weekly.select(
        *SITE_WEEK_KEY, F.struct(*VOLUME_COLUMNS, *RATE_COLUMNS).alias("actual")
    )
    comparison = expected.join(actual, SITE_WEEK_KEY, "full")

    def count_failing_site_weeks(condition: Column) -> Column:
        return F.count_if(
            (all_not_null(*SITE_WEEK_KEY) | all_not_null("actual")) & ~holds(condition)
        )

    def columns_match(columns: Iterable[str]) -> Column:
        return all_of(
            F.col(f"actual.{name}") == F.col(f"expected.{name}") for name in columns
        )

    site_count, week_count = [
        F.count_distinct(F.when(all_not_null("expected"), F.col(key)))
        for key in SITE_WEEK_KEY
    ]
    row_count_diff = F.abs(F.count("actual") - site_count * week_count)
    return _evaluate_checks(
        comparison,
        {
            WEEKLY_GRAIN: count_failing_site_weeks(
                all_not_null("actual") & (F.col("expected.days") == 7)
            )
            + row_count_diff,
            WEEKLY_RECONCILIATION: count_failing_site_weeks(
                columns_match(VOLUME_COLUMNS)
            ),
            WEEKLY_RATES: count_failing_site_weeks(columns_match(RATE_COLUMNS)),
        },
    )


def _build_skipped_report(spark: SparkSession, checks: Iterable[Check]) -> DataFrame:
    return _build_check_report(
        spark.range(1, numPartitions=1),
        {check: F.lit(None).cast("long") for check in checks},
    )


def _evaluate_checks(df: DataFrame, violations: Mapping[Check, Column]) -> DataFrame:
    counts = df.agg(*[count.alias(check.name) for check, count in violations.items()])
    return _build_check_report(
        counts, {check: F.col(check.name) for check in violations}
    )


def _build_check_report(
    single_row: DataFrame, violations: Mapping[Check, Column]
) -> DataFrame:
    return single_row.select(
        explode_records(
            {
                "check_id": F.lit(check.check_id),
                "check_name": F.lit(check.name),
                "status": F.when(count == 0, "PASS")
                .when(count > 0, "FAIL")
                .otherwise("SKIP"),
                "violations": count,
                "protects": F.lit(check.protects),
            }
            for check, count in violations.items()
        )
    )
