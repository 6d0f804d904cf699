"""Streaming job that ingests and deduplicates batch events."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.functions.arithmetic import sum_columns
from ferrywatch.functions.dates import utc_date
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.activity import (
    BATCH_KEY,
    is_late_arrival,
    deduplicate_deliveries,
)
from ferrywatch.operators.marts import get_dated_events
from ferrywatch.operators.relational import union_all
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.schemas import EVENTS, LONG, SITE_DAY_SCHEMA, build_schema
from ferrywatch.sources.stored_table import (
    AggregatingTable,
    ReplaceByKeyTable,
    StoredTable,
    partition_by_week,
)
from ferrywatch.sources.workspace import cached
from ferrywatch.streaming.job import StreamJob

_COUNT_COLUMNS = ["on_time_batches", "late_batches", "repeats_dropped"]


class EventRoutingStream(StreamJob):
    """Store deduplicated batches, route late arrivals to a side output, and count both per site-day.

    Each micro-batch reads only the keys in the affected week partitions and writes only the changes.
    """

    @cached_property
    def batches(self) -> StoredTable:
        """The first-seen record of each batch."""
        return StoredTable(
            self.spark,
            f"{self.path}/batches",
            EVENTS.schema,
            partition_by_week(utc_date("event_ts_utc")),
        )

    @cached_property
    def late_batches(self) -> ReplaceByKeyTable:
        """Side output of late batches. A batch is retracted if an earlier, on-time delivery is processed later."""
        week_partition = partition_by_week(utc_date("event_ts_utc"))
        return ReplaceByKeyTable(
            self.spark,
            f"{self.path}/late_batches",
            EVENTS.schema,
            week_partition,
            keys=BATCH_KEY,
        )

    @cached_property
    def counts(self) -> AggregatingTable:
        """Counts of on-time batches, late batches and dropped duplicates per site-day."""
        schema = build_schema(SITE_DAY_SCHEMA, **dict.fromkeys(_COUNT_COLUMNS, LONG))
        return AggregatingTable(
            self.spark, f"{self.path}/counts", schema, combine=_sum_counts
        )

    @cached_property
    def quarantine(self) -> StoredTable:
        """Rows with a null ID, site, event time or ingestion time."""
        return StoredTable(self.spark, f"{self.path}/quarantine", EVENTS.schema)

    def open(self, extracts: ExtractFolder) -> DataFrame:
        return extracts.stream(EVENTS)

    def apply(self, load: int, rows: DataFrame) -> None:
        is_valid = all_not_null(*BATCH_KEY, "ingested_ts_utc")
        deliveries_df = rows.filter(is_valid)
        weeks, _ = run_concurrently(
            self.spark,
            lambda: self.batches.partitions_of(deliveries_df),
            lambda: self.quarantine.append(load, rows.filter(~is_valid)),
        )
        if self.batches.has_load(load):
            return
        reclassified_df = self.late_batches.read(
            weeks, deliveries_df.filter(~is_late_arrival()).select(*BATCH_KEY)
        )
        # Commit each table before the tables it is derived from, so a replayed micro-batch sees the same inputs.
        with cached(
            deduplicate_deliveries(deliveries_df).join(
                self.batches.read(weeks), BATCH_KEY, "left_anti"
            )
        ) as new_df:
            if not self.counts.has_load(load):
                self.counts.append(
                    load, _compute_count_deltas(deliveries_df, new_df, reclassified_df)
                )
            self.late_batches.replace(
                load, reclassified_df, new_df.filter(is_late_arrival())
            )
            self.batches.append(load, new_df)

    def result(self) -> DataFrame:
        return self.counts.read()


def _compute_count_deltas(
    deliveries_df: DataFrame, new_df: DataFrame, reclassified_df: DataFrame
) -> DataFrame:
    """Return a micro-batch's count deltas. Every delivery counts as a duplicate, except one per new batch."""
    late_flag = is_late_arrival().cast("int")
    changes = [
        (deliveries_df, (0, 0, 1)),
        (new_df, (1 - late_flag, late_flag, -1)),
        (reclassified_df, (1, -1, 0)),
    ]
    return union_all(
        get_dated_events(df).select(
            *SITE_DAY_KEY,
            *(F.lit(delta).alias(name) for delta, name in zip(deltas, _COUNT_COLUMNS)),
        )
        for df, deltas in changes
    )


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SITE_DAY_KEY).agg(*sum_columns(*_COUNT_COLUMNS))
