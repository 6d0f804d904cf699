"""An append-only feed of finalized days, for consumers that cannot handle updates."""

from dataclasses import dataclass
from functools import cached_property
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.functions.dates import more_than_hours_apart, utc_date
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.marts import (
    batch_metric_aggs,
    combine_batch_marts,
    get_dated_events,
)
from ferrywatch.sources.extracts import ExtractFolder, InputFolder
from ferrywatch.sources.schemas import (
    BATCH_MART_SCHEMA,
    DATE,
    EVENTS,
    LONG,
    STRING,
    build_schema,
)
from ferrywatch.sources.stored_table import (
    AggregatingTable,
    StoredTable,
    partition_by_week,
)
from ferrywatch.streaming.job import StreamJob

# Maximum clock skew: rows are rejected if their event time is further ahead of their ingestion time.
CLOCK_TOLERANCE_HOURS = 24


@dataclass
class FinalizedDayStream(StreamJob):
    """Append each site-day's batch metrics once, when event time has advanced ``grace_days`` past its end.

    Lateness is determined by a row's own event and ingestion times, and days are finalized only after all
    available files have been read. The result is therefore independent of file order and micro-batch
    boundaries. Every row ends up in a finalized day, a ``pending`` day, or ``set_aside``.

    The watermark is driven by the earlier of each row's event and ingestion dates. A row with a null
    ingestion time is counted but never advances the watermark, however far ahead its event time is.
    """

    grace_days: int = 11

    @cached_property
    def counted(self) -> AggregatingTable:
        """Running metrics per site-day, with the row count and the date used to advance the watermark."""
        schema = build_schema(BATCH_MART_SCHEMA, event_rows=LONG, reached=DATE)
        return AggregatingTable(
            self.spark,
            f"{self.path}/counted",
            schema,
            partition_by_week("event_date"),
            combine=_merge_partial_aggregates,
        )

    @cached_property
    def settled(self) -> StoredTable:
        """The output feed. Each load ID is a watermark in epoch days; all earlier days are finalized."""
        return StoredTable(self.spark, f"{self.path}/settled_days", BATCH_MART_SCHEMA)

    @cached_property
    def set_aside(self) -> StoredTable:
        """Rejected rows, each with a reason. ``BatchMartStream`` does apply the late ones as corrections."""
        return StoredTable(
            self.spark,
            f"{self.path}/set_aside",
            build_schema(EVENTS.schema, reason=STRING),
        )

    def open(self, extracts: ExtractFolder) -> DataFrame:
        return extracts.stream(EVENTS)

    def apply(self, load: int, rows: DataFrame) -> None:
        event_date = utc_date("event_ts_utc")
        ingestion_date = utc_date("ingested_ts_utc")
        has_clock_skew = more_than_hours_apart(
            "ingested_ts_utc", "event_ts_utc", CLOCK_TOLERANCE_HOURS
        )
        classified_df = rows.withColumn(
            "reason",
            F.when(~all_not_null("site_id", "event_ts_utc"), "no_site_or_time")
            .when(has_clock_skew, "dated_after_arrival")
            .when(
                F.datediff(ingestion_date, event_date) > self.grace_days,
                "arrived_after_grace_period",
            )
            .when(~self._is_open(event_date), "delivered_after_settlement"),
        )
        max_progress_date = F.max(
            F.when(ingestion_date.isNotNull(), F.least(event_date, ingestion_date))
        ).alias("reached")
        by_site_day = get_dated_events(
            classified_df.filter(~all_not_null("reason"))
        ).groupBy(*SITE_DAY_KEY)
        metrics_df = by_site_day.agg(
            *batch_metric_aggs(), F.count("*").alias("event_rows"), max_progress_date
        )
        run_concurrently(
            self.spark,
            lambda: self.set_aside.append(
                load, classified_df.filter(all_not_null("reason"))
            ),
            lambda: self.counted.append(load, metrics_df),
        )

    def catch_up(self, input_dir: InputFolder) -> DataFrame:
        self.start(input_dir).awaitTermination()
        pending_df = self.pending()
        previous_watermark = self.settled.last_load()
        (watermark,) = pending_df.agg(
            F.unix_date(F.max("reached")) - self.grace_days
        ).first()
        if watermark is not None and (
            previous_watermark is None or watermark > int(previous_watermark)
        ):
            self.settled.append(
                watermark, pending_df.filter(F.unix_date("event_date") < watermark)
            )
        return self.result()

    def keep_up(self, input_dir: InputFolder, interval: str) -> None:
        """Call ``catch_up`` in a loop, since a long-running query cannot tell when it has drained the backlog."""
        interval_expr = F.unix_seconds(
            F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast("interval")
        )
        (seconds,) = self.spark.range(1).select(interval_expr).first()
        while True:
            self.catch_up(input_dir)
            sleep(seconds)

    def pending(self) -> DataFrame:
        """Return the running metrics for days that are not yet finalized."""
        return self.counted.read().filter(self._is_open(F.col("event_date")))

    def result(self) -> DataFrame:
        return self.settled.read()

    def _is_open(self, event_date: Column) -> Column:
        watermark = self.settled.last_load()
        return (
            F.lit(True)
            if watermark is None
            else event_date >= F.date_from_unix_date(F.lit(int(watermark)))
        )


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    return combine_batch_marts(
        parts,
        F.sum("event_rows").alias("event_rows"),
        F.max("reached").alias("reached"),
    )
