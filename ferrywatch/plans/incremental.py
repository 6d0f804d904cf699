"""Update stored tables incrementally, one load at a time, instead of rebuilding them.

Each ``apply`` takes a load ID and its rows, and returns whether the load was new. It is idempotent:
replaying a completed or interrupted load gives the same tables as applying it once. Reusing a load ID
for different rows raises ``LoadConflictError``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.config import REFERENCE_PERIOD_END
from ferrywatch.functions.dates import utc_midnight
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.baselines import compute_frozen_baselines
from ferrywatch.operators.core import with_funnel_rates
from ferrywatch.operators.marts import batch_reliability, combine_batch_marts
from ferrywatch.operators.upserts import (
    with_null_version_columns,
    current_events,
    current_site_days,
)
from ferrywatch.sources import schemas
from ferrywatch.sources.extracts import Extracts
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.schemas import TIMESTAMP, INT, LONG, build_schema
from ferrywatch.sources.stored_table import (
    LoadId,
    AggregatingTable,
    StoredTable,
    partition_by_week,
)

SEED = "seed"


def split_by_arrival(
    df: DataFrame,
    arrival_col: str,
    cutoffs: Sequence[date],
    unknown_first: bool = False,
) -> dict[int, DataFrame]:
    """Split rows by arrival time into loads 1, 2, ... at UTC midnight of each cutoff date.

    Rows with a null arrival time go into the last load, or into the first if ``unknown_first`` is set.
    """
    arrival_ts = F.col(arrival_col)
    boundaries = [utc_midnight(F.lit(cutoff)) for cutoff in sorted(cutoffs)]
    lower_bound_filters = [
        arrival_ts.isNotNull(),
        *[arrival_ts >= boundary for boundary in boundaries],
    ]
    upper_bound_filters = [
        *[arrival_ts < boundary for boundary in boundaries],
        arrival_ts.isNotNull(),
    ]
    load_filters = [
        lower & upper
        for lower, upper in zip(lower_bound_filters, upper_bound_filters, strict=True)
    ]
    load_filters[0 if unknown_first else -1] |= arrival_ts.isNull()
    return {
        load_id: df.filter(load_filter)
        for load_id, load_filter in enumerate(load_filters, start=1)
    }


def load_or_compute_baselines(
    extracts: Extracts, output: OutputFolder, period_end: date = REFERENCE_PERIOD_END
) -> DataFrame:
    """Read the stored baselines for a reference period, computing and writing them on first use."""
    output_name = f"baselines_before_{period_end.isoformat()}"
    if not output.is_complete(output_name):
        output.write(
            output_name,
            compute_frozen_baselines(with_funnel_rates(extracts.daily), period_end),
            "parquet",
        )
    return output.read(output_name)


class _KeyedStore:
    """A table with one current row per key, plus a quarantine table for rows with a null in any key column."""

    def __init__(
        self, table: AggregatingTable, quarantine: StoredTable, keys: Sequence[str]
    ) -> None:
        self.table = table
        self.quarantine = quarantine
        self._keys = keys

    def apply(self, load_id: LoadId, df: DataFrame) -> bool:
        """Upsert new, late-arriving and restated rows."""
        has_complete_key = all_not_null(*self._keys)
        source_checksum = self.table.digest_of(df)
        applied = run_concurrently(
            self.table.spark,
            lambda: self.quarantine.append(
                load_id, df.filter(~has_complete_key), source_checksum
            ),
            lambda: self.table.append(
                load_id, df.filter(has_complete_key), source_checksum
            ),
        )
        return any(applied)


class DailyStore(_KeyedStore):
    """The daily table with one row per site-day. Rows are versioned, so stale updates cannot overwrite them.

    The table is partitioned by week unless ``partition`` is given, and preserves columns outside the declared schema.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: Column | None = None
    ) -> None:
        schema = build_schema(
            schemas.DAILY.schema, update_id=LONG, loaded_ts_utc=TIMESTAMP
        )
        partition = partition_by_week("event_date") if partition is None else partition
        super().__init__(
            AggregatingTable(
                spark,
                f"{path}/daily",
                schema,
                partition,
                keeps_further_columns=True,
                combine=current_site_days,
            ),
            StoredTable(
                spark, f"{path}/quarantine", schema, keeps_further_columns=True
            ),
            SITE_DAY_KEY,
        )

    def seed(self, daily: DataFrame) -> bool:
        """Apply the daily extract as the initial load."""
        return self.apply(SEED, with_null_version_columns(daily))


class EventStore(_KeyedStore):
    """Batch events deduplicated by ``transfer_id``, so that a rerun replaces the failed attempt."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Deduplicating a load already partitions its rows evenly by ID, so the write needs no second shuffle.
        super().__init__(
            AggregatingTable(
                spark,
                f"{path}/events",
                schemas.EVENTS.schema,
                clustered=False,
                combine=current_events,
            ),
            StoredTable(spark, f"{path}/quarantine", schemas.EVENTS.schema),
            ["transfer_id"],
        )


class BatchMartStore:
    """An incrementally aggregated batch mart. Each load adds its own counts, so earlier events are never reread."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(schemas.BATCH_MART_SCHEMA, first_load=INT, last_load=INT)
        self.table = AggregatingTable(
            spark,
            f"{path}/batch_mart",
            schema,
            partition_by_week("event_date"),
            combine=_merge_load_aggregates,
        )

    def apply(self, load_id: int, events: DataFrame) -> bool:
        """Add a load's batch counts to their site-days, regardless of how late the events arrive."""
        increment_df = batch_reliability(events).withColumns(
            {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
        )
        return self.table.append(load_id, increment_df)


def _merge_load_aggregates(parts: DataFrame) -> DataFrame:
    return combine_batch_marts(
        parts,
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
