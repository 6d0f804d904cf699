"""Incrementally refresh the core and weekly models with new, late-arriving and restated rows."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.columns import SITE_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators import marts
from ferrywatch.operators.core import site_day_core
from ferrywatch.operators.relational import broadcast_if_small, union_all
from ferrywatch.operators.upserts import with_null_version_columns
from ferrywatch.operators.weekly import weekly_rollup
from ferrywatch.plans.incremental import DailyStore
from ferrywatch.sources import schemas
from ferrywatch.sources.filesystem import Folder
from ferrywatch.sources.schemas import DAILY, EVENTS, QUALITY, UPDATES, SourceTable
from ferrywatch.sources.stored_table import (
    DEFAULT_BUCKETS,
    LoadId,
    LoadConflictError,
    AggregatingTable,
    ReplaceByKeyTable,
    StoredTable,
    partition_by_hash,
    get_load_metadata_name,
)
from ferrywatch.sources.workspace import materialize

# The source tables that a load may include.
FEEDS = [DAILY, UPDATES, EVENTS, QUALITY]

_SETTINGS_FILE = "settings.json"


class SiteScope:
    """Limits reads and writes to the sites affected by a load, across tables with the same site bucketing.

    Restating one day can change its site's medians, and therefore the flags on all of that site's days,
    but never affects another site. The site is therefore the unit of refresh. Omit ``sites_df`` for the initial load.
    """

    def __init__(
        self,
        load: LoadId,
        sites_df: DataFrame | None = None,
        buckets: Collection[str] | None = None,
    ) -> None:
        self._load = load
        self._sites = sites_df
        self._buckets = buckets
        self._wanted = None if sites_df is None else broadcast_if_small(sites_df)

    @classmethod
    def named_in(
        cls, load: LoadId, feeds: Iterable[DataFrame], table: StoredTable
    ) -> "SiteScope":
        """Create a scope for the sites that appear in any of the feeds."""
        sites_df = materialize(
            union_all(df.select(*SITE_KEY) for df in feeds)
            .filter(all_not_null(*SITE_KEY))
            .distinct()
        )
        return cls(load, sites_df, table.partitions_of(sites_df))

    def read(self, table: StoredTable) -> DataFrame:
        """Read the table's rows for the sites in scope."""
        return table.read(self._buckets, self._wanted)

    def write(self, table: ReplaceByKeyTable, df: DataFrame) -> None:
        """Replace the table's rows for the sites in scope with ``df``."""
        table.replace(
            self._load, df.limit(0) if self._sites is None else self._sites, df
        )


def pin_settings(folder: Folder, thresholds: Thresholds, buckets: int) -> None:
    """Persist a store's settings on first use, and raise ``ValueError`` if they differ on a later call."""
    settings = asdict(thresholds) | {"buckets": buckets}
    if (
        stored_settings := folder.settle_note(_SETTINGS_FILE, lambda: settings)
    ) != settings:
        raise ValueError(
            f"untouched sites would keep the settings that this store was built with: {stored_settings}"
        )


class ModelStore:
    """Stores the core and weekly models along with their upstream daily table and site-day marts.

    All tables are hash-partitioned by site into ``buckets`` buckets. A load reads only the buckets containing
    its sites and writes only those sites' rows. Choose a bucket count that limits each to a few gigabytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark, self.thresholds = spark, thresholds
        self._folder = Folder(spark, path)
        self._buckets = buckets
        partitioning = partition_by_hash("site_id", buckets)
        self.daily = DailyStore(spark, path, partitioning)
        self.batch_mart = AggregatingTable(
            spark,
            f"{path}/batch_mart",
            schemas.BATCH_MART_SCHEMA,
            partitioning,
            combine=marts.combine_batch_marts,
        )
        self.rule_days = AggregatingTable(
            spark,
            f"{path}/rule_days",
            schemas.RULE_SUMMARY_SCHEMA,
            partitioning,
            combine=marts.combine_rule_summaries,
        )
        self.core = ReplaceByKeyTable(
            spark,
            f"{path}/core",
            schemas.CORE_SCHEMA,
            partitioning,
            keeps_further_columns=True,
            keys=SITE_KEY,
        )
        self.weekly = ReplaceByKeyTable(
            spark, f"{path}/weekly", schemas.WEEKLY_SCHEMA, partitioning, keys=SITE_KEY
        )

    def apply(self, load: LoadId, feeds: Mapping[SourceTable, DataFrame]) -> bool:
        """Merge new rows from any of the ``FEEDS``, then recompute the core and weekly rows for the affected sites.

        The initial load builds the models in full; later loads never reread the raw rows of earlier ones.
        Loads are idempotent: reapplying a completed load is a no-op that returns False, and a partially
        applied load is resumed. Reusing a load ID with different data raises ``LoadConflictError``.
        """
        if not feeds or not set(feeds) <= set(FEEDS):
            raise ValueError(
                f"a load needs one or more of {', '.join(feed.name for feed in FEEDS)}"
            )
        pin_settings(self._folder, self.thresholds, self._buckets)
        metadata = {"feeds": sorted(feed.name for feed in feeds)}
        if (
            stored_metadata := self._folder.settle_note(
                get_load_metadata_name(load), lambda: metadata
            )
        ) != metadata:
            raise LoadConflictError(
                f"load {load} has brought {', '.join(stored_metadata['feeds'])}; give other tables a new name"
            )

        self._merge(load, feeds)
        if self.weekly.has_load(load):
            return False
        is_initial_load = self.weekly.last_load() is None and self.core.last_load() in (
            None,
            str(load),
        )
        scope = (
            SiteScope(load)
            if is_initial_load
            else SiteScope.named_in(load, feeds.values(), self.core)
        )
        daily_df = scope.read(self.daily.table).drop("update_id", "loaded_ts_utc")
        rule_days_df = marts.with_concatenated_rule_ids(scope.read(self.rule_days))
        core_df = site_day_core(
            daily_df,
            scope.read(self.batch_mart),
            rule_days_df,
            self.thresholds,
            vetted=True,
        )
        scope.write(self.core, core_df)
        scope.write(self.weekly, weekly_rollup(scope.read(self.core), self.thresholds))
        return True

    def _merge(self, load: LoadId, feeds: Mapping[SourceTable, DataFrame]) -> None:
        upsert_dfs = [feeds[UPDATES]] if UPDATES in feeds else []
        if DAILY in feeds:
            upsert_dfs.append(with_null_version_columns(feeds[DAILY]))

        merge_tasks = []
        if upsert_dfs:
            merge_tasks.append(lambda: self.daily.apply(load, union_all(upsert_dfs)))
        if EVENTS in feeds:
            merge_tasks.append(
                lambda: self.batch_mart.append(
                    load, marts.batch_reliability(feeds[EVENTS])
                )
            )
        if QUALITY in feeds:
            summaries_df = marts.build_single_rule_summaries(
                marts.build_rule_mart(feeds[QUALITY]), self.thresholds
            )
            merge_tasks.append(lambda: self.rule_days.append(load, summaries_df))
        run_concurrently(self.spark, *merge_tasks)
