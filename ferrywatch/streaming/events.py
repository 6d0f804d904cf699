"""Streaming jobs that aggregate batch events."""

from functools import cached_property

from pyspark.sql import DataFrame

from ferrywatch.columns import SITE_KEY
from ferrywatch.functions.kpis import batch_failed_or_retried
from ferrywatch.operators import activity
from ferrywatch.plans.incremental import BatchMartStore
from ferrywatch.plans.refresh import SiteScope
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.schemas import (
    BATCH_MART_SCHEMA,
    DATE,
    EVENTS,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from ferrywatch.sources.stored_table import (
    AggregatingTable,
    ReplaceByKeyTable,
    partition_by_hash,
)
from ferrywatch.sources.workspace import cached
from ferrywatch.streaming.job import StreamJob


class BatchMartStream(StreamJob):
    """Maintain the batch mart incrementally. A late-arriving batch updates the row for its event date."""

    @cached_property
    def mart(self) -> BatchMartStore:
        """The persisted batch mart."""
        return BatchMartStore(self.spark, self.path)

    def open(self, extracts: ExtractFolder) -> DataFrame:
        return extracts.stream(EVENTS).select(
            "transfer_id",
            "event_ts_utc",
            "site_id",
            "status",
            "retry_count",
            "duration_seconds",
        )

    def apply(self, load: int, rows: DataFrame) -> None:
        self.mart.apply(load, rows)

    def result(self) -> DataFrame:
        return self.mart.table.read().select(*BATCH_MART_SCHEMA.fieldNames())


class RetryIncidentStream(StreamJob):
    """Track each site's runs of consecutive days with failed or high-retry batches. Late data can merge two runs."""

    @cached_property
    def runs(self) -> AggregatingTable:
        """The current runs. This table is both the job's output and its only state."""
        schema = build_schema(
            site_id=STRING,
            start_date=DATE,
            end_date=DATE,
            days=LONG,
            first_ts=TIMESTAMP,
            troubled_batches=LONG,
            batches_failed=LONG,
        )
        return AggregatingTable(
            self.spark, f"{self.path}/runs", schema, combine=activity.merge_retry_runs
        )

    def open(self, extracts: ExtractFolder) -> DataFrame:
        incident_events_df = extracts.stream(EVENTS).filter(
            batch_failed_or_retried(self.thresholds.retry_alert)
        )
        return incident_events_df.select(
            "site_id", "event_ts_utc", "status", "retry_count"
        )

    def apply(self, load: int, rows: DataFrame) -> None:
        self.runs.append(
            load, activity.build_single_day_runs(rows, self.thresholds.retry_alert)
        )

    def result(self) -> DataFrame:
        return self.runs.read()


class FeedSilenceStream(StreamJob):
    """Track feed outages: gaps of over a day in a site's events. A late-arriving batch can split or close a gap."""

    @cached_property
    def spans(self) -> AggregatingTable:
        """Activity spans per site. A site has one more span than it has gaps, regardless of batch volume."""
        schema = build_schema(
            site_id=STRING, first_seen_ts=TIMESTAMP, last_seen_ts=TIMESTAMP
        )
        bucket = partition_by_hash("site_id")
        return AggregatingTable(
            self.spark,
            f"{self.path}/spans",
            schema,
            bucket,
            combine=activity.merge_active_spans,
        )

    @cached_property
    def silences(self) -> ReplaceByKeyTable:
        """The gap after each span. A site's last row is an outage only once fleet-wide event time is far enough ahead."""
        schema = build_schema(
            site_id=STRING, last_seen_ts=TIMESTAMP, resumed_ts=TIMESTAMP
        )
        return ReplaceByKeyTable(
            self.spark, f"{self.path}/silences", schema, keys=SITE_KEY
        )

    def open(self, extracts: ExtractFolder) -> DataFrame:
        return extracts.stream(EVENTS).select("site_id", "event_ts_utc")

    def apply(self, load: int, rows: DataFrame) -> None:
        with cached(activity.get_daily_activity_spans(rows)) as daily_spans_df:
            self.spans.append(load, daily_spans_df)
            scope = SiteScope.named_in(load, [daily_spans_df], self.spans)
        scope.write(self.silences, activity.get_activity_gaps(scope.read(self.spans)))

    def result(self) -> DataFrame:
        return activity.find_feed_outages(self.silences.read())
