"""Drill-downs for the coverage checks: find missing, duplicate and stale source data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_KEY, SITE_DAY_KEY
from ferrywatch.functions.arithmetic import sum_or_zero
from ferrywatch.functions.dates import days_between, utc_date, week_start
from ferrywatch.functions.kpis import batch_failed
from ferrywatch.functions.logic import any_of, explode_records, all_not_null
from ferrywatch.operators.checks import (
    ROW_COUNT_COLUMNS,
    count_site_day_rows_and_violations,
    with_event_date,
)
from ferrywatch.operators.relational import skew_aware_join, union_all
from ferrywatch.sources.schemas import SourceTable

# A sketch of 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def grid_profile(tables: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Return exact counts of rows, sites, dates, weeks and site-days for each source."""
    has_key = all_not_null(*SITE_DAY_KEY)
    reported_date = F.when(has_key, F.col("event_date"))

    def profile_source(source: SourceTable, df: DataFrame) -> DataFrame:
        site_days = with_event_date(source, df).groupBy(*SITE_DAY_KEY).count()
        return site_days.agg(
            F.lit(source.name).alias("source_table"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.when(~has_key, F.col("count"))).alias("keyless_rows"),
            F.count_distinct(F.when(has_key, F.col("site_id"))).alias("sites"),
            F.count_distinct(reported_date).alias("dates"),
            F.count_distinct(week_start(reported_date)).alias("weeks"),
            F.count_if(has_key).alias("site_days"),
            F.min(reported_date).alias("first_date"),
            F.max(reported_date).alias("last_date"),
        )

    return union_all(profile_source(source, df) for source, df in tables.items())


def duplicate_site_days(daily: DataFrame) -> DataFrame:
    """Return the site-days with multiple daily rows. One version means exact duplicates; more means a conflict."""
    key = F.struct(*SITE_DAY_KEY).alias("key")
    # Find duplicate keys first, so that full rows are compared for only those few site-days.
    duplicate_keys = (
        daily.groupBy(key).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )
    versions = (
        skew_aware_join(daily.select("*", key), duplicate_keys, ["key"], "inner")
        .drop("key")
        .distinct()
    )
    return versions.groupBy(*SITE_DAY_KEY, "row_count").agg(
        F.count("*").alias("versions"), F.count_distinct("workflow").alias("workflows")
    )


def missing_site_days(daily: DataFrame) -> DataFrame:
    """Return every day between the first and the last reported date on which a site has no row.

    Gaps are derived from each site's successive dates, so the cost scales with the existing rows
    and the gaps found rather than with the full site-by-date grid.
    """
    keyed_rows = daily.filter(all_not_null(*SITE_DAY_KEY))
    date_range = keyed_rows.agg(
        F.struct(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    )
    site_window = Window.partitionBy("site_id").orderBy("event_date")
    site_days = (
        keyed_rows.select(*SITE_DAY_KEY)
        .distinct()
        .withColumns(
            {
                "previous": F.lag("event_date").over(site_window),
                "next": F.lead("event_date").over(site_window),
            }
        )
        .withColumn("calendar", date_range.scalar())
    )
    leading_gap = {
        "gap_kind": F.lit("before_first"),
        "gap_start": F.when(F.isnull("previous"), F.col("calendar.first")),
        "gap_end": F.date_sub("event_date", 1),
    }
    following_gap = {
        "gap_kind": F.when(F.isnull("next"), "after_last").otherwise("inside"),
        "gap_start": F.date_add("event_date", 1),
        "gap_end": F.coalesce(F.date_sub("next", 1), F.col("calendar.last")),
    }
    # At most one row per calendar day, so it is safe to broadcast at any scale.
    reported_dates = F.broadcast(
        keyed_rows.select("event_date").distinct().withColumn("seen", F.lit(True))
    )
    return (
        site_days.select("site_id", explode_records([leading_gap, following_gap]))
        .filter("gap_start <= gap_end")
        .withColumn("event_date", F.explode(F.sequence("gap_start", "gap_end")))
        .join(reported_dates, "event_date", "left")
        .select(*SITE_DAY_KEY, "gap_kind", F.isnull("seen").alias("fleet_wide"))
    )


def source_coverage_gaps(tables: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Return the site-days present in one source but missing from another, with each source's row count."""
    count_columns = [ROW_COUNT_COLUMNS[source] for source in tables]
    has_missing_source = any_of(F.col(name) == 0 for name in count_columns)
    return (
        count_site_day_rows_and_violations(tables)
        .filter(all_not_null(*SITE_DAY_KEY) & has_missing_source)
        .select(*SITE_DAY_KEY, *count_columns)
    )


def source_freshness(
    tables: Mapping[SourceTable, DataFrame], allowed_lag_days: int = 1
) -> DataFrame:
    """Compute the lag per site and source, relative to the latest date in any source rather than the current time."""
    source_names = [source.name for source in tables]
    source_dates = union_all(
        with_event_date(source, df)
        .filter(all_not_null(*SITE_DAY_KEY))
        .select(*SITE_KEY, F.col("event_date").alias(source.name))
        for source, df in tables.items()
    )
    last_dates = source_dates.groupBy(*SITE_KEY).agg(
        *[F.max(name).alias(name) for name in source_names]
    )
    as_of_date = last_dates.agg(F.max(F.array_max(F.array(*source_names)))).scalar()
    source_records = explode_records(
        {"source_table": F.lit(name), "as_of_date": "as_of_date", "last_date": name}
        for name in source_names
    )
    lag = days_between("last_date", "as_of_date")
    freshness = (
        F.when(lag.isNull(), "missing")
        .when(lag > allowed_lag_days, "stale")
        .otherwise("fresh")
    )
    return (
        last_dates.withColumn("as_of_date", as_of_date)
        .select(*SITE_KEY, source_records)
        .withColumns({"lag_days": lag, "freshness": freshness})
    )


def approx_coverage_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct batches, reporting sites and failing sites per day, per week and overall.

    Events are read once into HyperLogLog sketches per day; weeks and the total merge those sketches.
    """
    # Hash the site IDs because the sketch ignores empty strings.
    site_hash = F.when(all_not_null("site_id"), F.xxhash64("site_id"))
    sketch_inputs = {
        "distinct_batches": F.col("transfer_id"),
        "sites_reporting": site_hash,
        "sites_failing": F.when(batch_failed(), site_hash),
    }
    daily_sketches = (
        events.filter(all_not_null("event_ts_utc"))
        .groupBy(utc_date("event_ts_utc").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
    )
    period = F.lit(["day", "week", "all"])[F.grouping("day") + F.grouping("week")]
    return (
        daily_sketches.withColumns(
            {"week": week_start("day"), "first_day": F.col("day")}
        )
        .rollup("week", "day")
        .agg(
            period.alias("period"),
            F.coalesce("day", "week", F.min("first_day")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
        .drop("week", "day")
    )
