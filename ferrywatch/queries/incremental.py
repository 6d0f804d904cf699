"""Incremental load queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.operators.upserts import find_flag_changes
from ferrywatch.plans.closing import HistoryStore, close_week
from ferrywatch.plans.incremental import (
    SEED,
    BatchMartStore,
    DailyStore,
    EventStore,
    split_by_arrival,
)
from ferrywatch.plans.model import HealthModel
from ferrywatch.plans.refresh import ModelStore
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.schemas import DAILY, EVENTS, QUALITY, UPDATES
from ferrywatch.sources.workspace import make_unique_path

# Load schedules, defined by the cutoff dates between consecutive loads.
MONTHLY_LOAD_CUTOFFS = [date(2025, 12, 1), date(2026, 1, 1)]
YEARLY_LOAD_CUTOFFS = [date(2026, 1, 1)]


def _apply_loads_with_replay(
    store: BatchMartStore | DailyStore | EventStore | ModelStore, loads: dict
) -> None:
    """Apply the loads in order, then replay the first one to simulate a scheduler retry."""
    for load_id in [*loads, min(loads)]:
        store.apply(load_id, loads[load_id])


def daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with one row per site-day, upsert each load of updates, and return the table."""
    extracts = ExtractFolder(spark, data_dir)
    store = DailyStore(spark, make_unique_path(spark, "daily"))
    store.seed(extracts.daily)
    _apply_loads_with_replay(
        store,
        split_by_arrival(
            extracts.updates, "loaded_ts_utc", YEARLY_LOAD_CUTOFFS, unknown_first=True
        ),
    )
    return store.table.read().drop("loaded_ts_utc")


def event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load of events, keeping the latest row per batch, and return the table."""
    events = ExtractFolder(spark, data_dir).events
    store = EventStore(spark, make_unique_path(spark, "events"))
    _apply_loads_with_replay(
        store,
        split_by_arrival(
            events, "ingested_ts_utc", YEARLY_LOAD_CUTOFFS, unknown_first=True
        ),
    )
    return store.table.read()


def incremental_batch_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly event loads into a stored batch mart and return it with each row's first and last load."""
    events = ExtractFolder(spark, data_dir).events
    store = BatchMartStore(spark, make_unique_path(spark, "batch-mart"))
    _apply_loads_with_replay(
        store, split_by_arrival(events, "ingested_ts_utc", MONTHLY_LOAD_CUTOFFS)
    )
    return store.table.read()


def incremental_core_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the core and weekly models, refresh only the sites that have updates, and return the core model."""
    extracts = ExtractFolder(spark, data_dir)
    store = ModelStore(spark, make_unique_path(spark, "models"))
    store.apply(
        SEED,
        {DAILY: extracts.daily, EVENTS: extracts.events, QUALITY: extracts.quality},
    )
    _apply_loads_with_replay(store, {1: {UPDATES: extracts.updates}})
    return store.core.read()


def incremental_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the models incrementally from new batch events and restated days, and return the weekly model."""
    extracts = ExtractFolder(spark, data_dir)
    store = ModelStore(spark, make_unique_path(spark, "models"))
    event_loads = split_by_arrival(
        extracts.events, "ingested_ts_utc", YEARLY_LOAD_CUTOFFS, unknown_first=True
    )
    store.apply(
        SEED, {DAILY: extracts.daily, EVENTS: event_loads[1], QUALITY: extracts.quality}
    )
    store.apply(1, {UPDATES: extracts.updates, EVENTS: event_loads[2]})
    return store.weekly.read()


def close_landed_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed week into the history store, refresh and validate the models, and return its scorecard."""
    extracts = ExtractFolder(spark, data_dir)
    base_path = make_unique_path(spark, "history")
    history = HistoryStore(spark, f"{base_path}/store")
    output = OutputFolder(spark, base_path)
    history.seed(extracts)
    closed_week = close_week(history, "landed week", extracts.landed_files, output)
    history.load_files("landed week", extracts.landed_files)
    return closed_week.scorecard


def flag_changes_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-days that pending updates would flag or clear through a new row, restatement or baseline shift."""
    model = HealthModel.from_folder(spark, data_dir)
    return find_flag_changes(
        model.extracts.daily, model.extracts.updates, model.troubled_days
    )
