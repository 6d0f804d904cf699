"""The analytical model as a graph of lazy DataFrames."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.dates import is_date_in_week, is_timestamp_in_week
from ferrywatch.functions.kpis import batch_failed_or_retried
from ferrywatch.operators import core, incidents, marts, scorecard, weekly
from ferrywatch.sources.extracts import ExtractFolder, Extracts
from ferrywatch.sources.schemas import DAILY, QUALITY


class HealthModel:
    """Lazily evaluated model tables for one set of extracts. Nothing is computed until an action runs,
    except that the scorecard and fleet summary eagerly look up the latest week.

    Each table uses the minimum input needed to match the result of building it from the full core.
    For example, flags need no rule results and only the few batch events that raise the retry flag.
    """

    def __init__(
        self, extracts: Extracts, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> None:
        self.extracts = extracts
        self.thresholds = thresholds

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> "HealthModel":
        """Create a model from the extracts in a folder."""
        return cls(ExtractFolder(spark, path), thresholds)

    @cached_property
    def rated(self) -> DataFrame:
        """Daily rows with both funnel rates added."""
        return core.with_funnel_rates(self.extracts.daily)

    @cached_property
    def baselines(self) -> DataFrame:
        """The three KPI baselines for each site."""
        return core.site_baselines(self.rated)

    @cached_property
    def last_date(self) -> Column:
        """The latest date in the daily extract."""
        return incidents.latest_reported_date(self.extracts.daily)

    @cached_property
    def batch_mart(self) -> DataFrame:
        """Batch totals and maxima per site-day."""
        return marts.batch_reliability(self.extracts.events)

    @cached_property
    def troubled_days(self) -> DataFrame:
        """The site-days whose batches raise the retry flag."""
        return marts.troubled_days(self.extracts.events, self.thresholds.retry_alert)

    @cached_property
    def rule_mart(self) -> DataFrame:
        """Rule results with their failure rates."""
        return marts.build_rule_mart(self.extracts.quality)

    @cached_property
    def whole_rule_mart(self) -> DataFrame:
        """The rule mart as published, including any extra source columns."""
        return marts.build_rule_mart(self.extracts.whole_table(QUALITY))

    @cached_property
    def rule_days(self) -> DataFrame:
        """A summary of the worst and breaching rules per site-day."""
        return marts.summarize_daily_quality(self.rule_mart, self.thresholds)

    @cached_property
    def core(self) -> DataFrame:
        """Daily rows with all diagnostics, baselines and flags, including any extra source columns."""
        daily_df = self.extracts.whole_table(DAILY)
        return core.site_day_core(
            daily_df, self.batch_mart, self.rule_days, self.thresholds, vetted=True
        )

    @cached_property
    def judged_rows(self) -> DataFrame:
        """Daily rows with their rates, baselines and flags."""
        return core.flag_daily_rows(
            self.rated, self.troubled_days, self.baselines, self.thresholds
        )

    @cached_property
    def site_days(self) -> DataFrame:
        """One row per reported site-day, with flags evaluated."""
        return self.site_days_with(self.troubled_days)

    def site_days_with(self, batch_summary_df: DataFrame) -> DataFrame:
        """Return ``site_days`` with the columns of a more complete batch summary than ``troubled_days``."""
        return core.flag_site_days(
            self.rated, batch_summary_df, self.baselines, self.thresholds
        )

    @cached_property
    def weekly(self) -> DataFrame:
        """The site-week rollup."""
        return self._rolled_up(self.rated, self.extracts.events)

    def _rolled_up(self, rates_df: DataFrame, events_df: DataFrame) -> DataFrame:
        retry_mart_df = marts.batch_reliability(
            events_df.filter(batch_failed_or_retried(min_retries=1))
        )
        evaluated_df = core.flag_daily_rows(
            rates_df, retry_mart_df, self.baselines, self.thresholds
        )
        return weekly.weekly_rollup(evaluated_df, self.thresholds)

    @cached_property
    def incident_days(self) -> DataFrame:
        """Flagged site-days with their incident start dates."""
        return incidents.incident_days(self.site_days)

    @cached_property
    def incidents(self) -> DataFrame:
        """One row per incident."""
        return incidents.incident_windows(self.incident_days, self.last_date)

    @cached_property
    def evidence(self) -> DataFrame:
        """One row per incident, with severity metrics."""
        breaches_df = marts.filter_breaching_rules(self.rule_mart, self.thresholds)
        breach_days_df = marts.summarize_daily_quality(breaches_df, self.thresholds)
        core_df = core.site_day_core(
            self.extracts.daily,
            self.batch_mart,
            breach_days_df,
            self.thresholds,
            vetted=True,
        )
        return incidents.build_incident_evidence(core_df, self.last_date)

    @cached_property
    def scorecard(self) -> DataFrame:
        """Each site's latest week compared with its baselines."""
        return self.scorecard_of(scorecard.get_latest_week(self.extracts.daily))

    def scorecard_of(self, week: date | None) -> DataFrame:
        """Build the scorecard for one week, reading only that week's events and the required daily history."""
        rates_df = self.rated.filter(is_date_in_week("event_date", week))
        weekly_df = self._rolled_up(
            rates_df,
            self.extracts.events.filter(is_timestamp_in_week("event_ts_utc", week)),
        )
        volume_change_df = weekly.with_weekly_volume_change(
            weekly_df, self.extracts.daily, week
        )
        return scorecard.site_scorecard(volume_change_df, self.baselines, week)

    @cached_property
    def fleet(self) -> DataFrame:
        """The fleet summary for the latest week."""
        week = scorecard.get_latest_week(self.extracts.daily)
        daily_df = self.extracts.daily.filter(is_date_in_week("event_date", week))
        return scorecard.fleet_summary(weekly.aggregate_weekly_volumes(daily_df), week)
