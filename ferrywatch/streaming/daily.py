"""Streaming jobs that process late-arriving and restated daily rows."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import KPI_FLAG_COLUMNS, SITE_KEY, SITE_DAY_KEY, SITE_WEEK_KEY
from ferrywatch.config import REFERENCE_PERIOD_END
from ferrywatch.functions.logic import any_of, all_not_null
from ferrywatch.operators.core import with_funnel_rates, with_kpi_flags
from ferrywatch.operators.relational import skew_aware_join
from ferrywatch.operators.weekly import aggregate_weekly_volumes, with_week_start
from ferrywatch.plans.incremental import SEED, DailyStore, load_or_compute_baselines
from ferrywatch.sources import schemas
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.schemas import DATE, LONG, STRING, UPDATES, build_schema
from ferrywatch.sources.stored_table import (
    AggregatingTable,
    ReplaceByKeyTable,
    partition_by_week,
)
from ferrywatch.streaming.job import StreamJob


class DailyUpsertStream(StreamJob):
    """Upsert updates into the daily table and keep weekly volumes and rates in sync."""

    @cached_property
    def daily(self) -> DailyStore:
        """The daily table and its quarantine."""
        return DailyStore(self.spark, self.path)

    @cached_property
    def weekly(self) -> ReplaceByKeyTable:
        """Volumes and pooled rates per site-week."""
        site_week_schema = build_schema(
            site_id=STRING, week_start=DATE, days_reported=LONG
        )
        schema = build_schema(
            site_week_schema, schemas.VOLUME_SCHEMA, schemas.RATE_SCHEMA
        )
        return ReplaceByKeyTable(
            self.spark,
            f"{self.path}/weekly",
            schema,
            partition_by_week("week_start"),
            keys=SITE_WEEK_KEY,
        )

    def open(self, extracts: ExtractFolder) -> DataFrame:
        if not self.weekly.has_load(SEED):
            self.daily.seed(extracts.daily)
            self.weekly.append(SEED, aggregate_weekly_volumes(self.daily.table.read()))
        return extracts.stream(UPDATES)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.daily.apply(batch_id, batch_df)
        # Recompute affected weeks from the daily table, so that a restated day replaces its previous values.
        site_weeks_df = with_week_start(batch_df).select(*SITE_WEEK_KEY).distinct()
        week_dates = F.explode(
            F.sequence("week_start", F.date_add("week_start", 6))
        ).alias("event_date")
        daily_df = self.daily.table.read(
            self.daily.table.partitions_of(batch_df),
            site_weeks_df.select(*SITE_KEY, week_dates),
        )
        self.weekly.replace(batch_id, site_weeks_df, aggregate_weekly_volumes(daily_df))

    def result(self) -> DataFrame:
        return self.weekly.read()


@dataclass
class LiveFlagStream(StreamJob):
    """Alert on each incoming row that deviates from the baselines computed from dates before ``period_end``.

    Baselines are frozen when the job first starts, so alerts never need to be retracted.
    """

    period_end: date = REFERENCE_PERIOD_END

    @cached_property
    def alerts(self) -> AggregatingTable:
        """One row per flagged update."""
        schema = build_schema(
            build_schema(update_id=LONG),
            schemas.SITE_DAY_SCHEMA,
            schemas.RATE_SCHEMA,
            build_schema(p95_latency_seconds=LONG),
            schemas.KPI_FLAG_SCHEMA,
        )
        return AggregatingTable(
            self.spark, f"{self.path}/alerts", schema, combine=lambda df: df.distinct()
        )

    def open(self, extracts: ExtractFolder) -> DataFrame:
        baselines_df = load_or_compute_baselines(
            extracts, OutputFolder(self.spark, self.path), self.period_end
        )
        rates_df = with_funnel_rates(
            extracts.stream(UPDATES).filter(all_not_null(*SITE_DAY_KEY))
        )
        return with_kpi_flags(
            skew_aware_join(rates_df, baselines_df, SITE_KEY, "inner"), self.thresholds
        ).filter(any_of(KPI_FLAG_COLUMNS))

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.alerts.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()
