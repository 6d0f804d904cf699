"""Weekly close: ingest landed files into the stored history, refresh the models, run checks and write the report."""

from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrywatch.columns import SITE_KEY, SITE_DAY_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.logic import holds, all_not_null
from ferrywatch.operators import marts
from ferrywatch.operators.checks import with_event_date
from ferrywatch.operators.cleansing import MISSING_KEY
from ferrywatch.operators.core import flagged_days, site_day_core
from ferrywatch.operators.relational import compute_checksum, union_all
from ferrywatch.operators.weekly import weekly_rollup
from ferrywatch.plans.incremental import SEED
from ferrywatch.plans.publish import REPORT, build_latest_scorecard, build_report
from ferrywatch.plans.rebuild import BATCH_MART, CORE, FLAGGED, RULE_MART, WEEKLY
from ferrywatch.plans.refresh import SiteScope, pin_settings
from ferrywatch.plans.validate import ValidationResult, run_checks
from ferrywatch.sources import schemas
from ferrywatch.sources.extracts import Extracts
from ferrywatch.sources.filesystem import Folder
from ferrywatch.sources.landed import (
    DAILY_FILES,
    EVENT_FILES,
    QUALITY_FILES,
    REJECTED_LINE_SCHEMA,
    get_current_files,
    parse_lines,
)
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.schemas import (
    DAILY,
    DATE,
    DOUBLE,
    EVENTS,
    QUALITY,
    SourceTable,
    build_schema,
)
from ferrywatch.sources.stored_table import (
    DEFAULT_BUCKETS,
    LoadId,
    LoadConflictError,
    ReplaceByKeyTable,
    StoredTable,
    partition_by_hash,
    get_load_metadata_name,
)
from ferrywatch.sources.workspace import cached, checkpoint

CHECK_RESULTS = "check_verdicts"

_EXTRACT_KINDS = [DAILY_FILES, EVENT_FILES, QUALITY_FILES]
# Above this number of buckets, rows are repartitioned by bucket before writing.
_MAX_FILES_PER_TASK = 16


class HistoryStore:
    """Storage for the three raw sources and five models, all hash-partitioned by site into ``buckets`` partitions.

    Incoming rows replace all stored rows for the same site-day in their source. The marts are refreshed
    by site-day and the other models by site, with the same result as a full rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.thresholds = thresholds
        self._folder = Folder(spark, path)
        self._buckets = buckets

        def make_table(
            name: str, schema: StructType, keys: list[str]
        ) -> ReplaceByKeyTable:
            bucket_expr = partition_by_hash("site_id", buckets)
            clustered = buckets > _MAX_FILES_PER_TASK
            return ReplaceByKeyTable(
                spark,
                f"{path}/{name}",
                schema,
                bucket_expr,
                keeps_further_columns=True,
                clustered=clustered,
                keys=keys,
            )

        self.sources = {
            DAILY: make_table(DAILY.name, DAILY.schema, SITE_DAY_KEY),
            EVENTS: make_table(
                EVENTS.name, build_schema(EVENTS.schema, event_date=DATE), SITE_DAY_KEY
            ),
            QUALITY: make_table(QUALITY.name, QUALITY.schema, SITE_DAY_KEY),
        }
        self.models = {
            BATCH_MART: make_table(BATCH_MART, schemas.BATCH_MART_SCHEMA, SITE_DAY_KEY),
            RULE_MART: make_table(
                RULE_MART,
                build_schema(QUALITY.schema, rule_fail_pct=DOUBLE),
                SITE_DAY_KEY,
            ),
            CORE: make_table(CORE, schemas.CORE_SCHEMA, SITE_KEY),
            FLAGGED: make_table(FLAGGED, schemas.CORE_SCHEMA, SITE_KEY),
            WEEKLY: make_table(WEEKLY, schemas.WEEKLY_SCHEMA, SITE_KEY),
        }
        self._core_inputs = [
            self.sources[DAILY],
            self.models[BATCH_MART],
            self.models[RULE_MART],
        ]
        self.quarantine = {
            kind.source: StoredTable(
                spark,
                f"{path}/quarantine/{kind.name}",
                build_schema(REJECTED_LINE_SCHEMA, kind.schema),
            )
            for kind in _EXTRACT_KINDS
        }

    @property
    def extracts(self) -> Extracts:
        """The current contents of the stored source tables."""
        return Extracts(lambda source: self.sources[source].read())

    def seed(self, extracts: Extracts) -> None:
        """Run the initial load: store the extracts as is and build the models. Repeated calls are no-ops."""
        pin_settings(self._folder, self.thresholds, self._buckets)
        if self.sources[DAILY].last_load() is not None and not self.sources[
            DAILY
        ].has_load(SEED):
            raise LoadConflictError(
                "files have been loaded already, and the history must come before them"
            )
        if not self._is_finished(SEED):
            self._store(
                SEED,
                {
                    source: with_event_date(source, extracts.whole_table(source))
                    for source in self.sources
                },
            )
            self._refresh_sites(SEED, SiteScope(SEED))

    def load_files(self, load_id: LoadId, files: DataFrame) -> bool:
        """Load landed files and refresh the models, or return False if the load has already completed.

        Rejected lines and rows with a null site or date are quarantined. An interrupted load is
        resumed. Reusing a load ID for different files raises ``LoadConflictError``.
        """
        pin_settings(self._folder, self.thresholds, self._buckets)
        load_metadata = {"digest": compute_checksum(files)}
        if (
            load_id == SEED
            or self._folder.settle_note(
                get_load_metadata_name(load_id), lambda: load_metadata
            )
            != load_metadata
        ):
            raise LoadConflictError(
                f"the name {load_id} stands for other rows; give these files a new one"
            )
        if self._is_finished(load_id):
            return False

        current_files_df = get_current_files(files)
        reject_reason = F.coalesce(
            "reason", F.when(~all_not_null(*SITE_DAY_KEY), MISSING_KEY)
        )
        with ExitStack() as stack:
            valid_by_source, quarantine_writes = {}, []
            for kind in _EXTRACT_KINDS:
                parsed_df = stack.enter_context(
                    cached(parse_lines(current_files_df, kind))
                )
                checked_df = with_event_date(kind.source, parsed_df).withColumn(
                    "reason", reject_reason
                )
                valid_by_source[kind.source] = checked_df.filter(
                    ~all_not_null("reason")
                ).drop(*REJECTED_LINE_SCHEMA.names)
                quarantine_writes.append(
                    partial(
                        self.quarantine[kind.source].append,
                        load_id,
                        checked_df.filter(all_not_null("reason")),
                    )
                )
            # Materialize each cache with one job first; otherwise concurrent jobs would each parse the same files.
            run_concurrently(self.spark, *quarantine_writes)
            scope, is_changed_date, _ = run_concurrently(
                self.spark,
                lambda: SiteScope.named_in(
                    load_id, valid_by_source.values(), self.models[CORE]
                ),
                lambda: _matches_feed_dates(valid_by_source.values()),
                lambda: self._store(load_id, valid_by_source),
            )
        self._refresh_sites(
            load_id, scope, is_changed_date if self._core_lacks_only(load_id) else None
        )
        return True

    def _is_finished(self, load_id: LoadId) -> bool:
        return self.models[WEEKLY].has_load(load_id) and self.models[FLAGGED].has_load(
            load_id
        )

    def _core_lacks_only(self, load_id: LoadId) -> bool:
        """Return whether every other load written to the core model's inputs has also been applied to it."""
        known_load_ids = self.models[CORE].loads() | {str(load_id)}
        return all(table.loads() <= known_load_ids for table in self._core_inputs)

    def _store(
        self, load_id: LoadId, rows_by_source: Mapping[SourceTable, DataFrame]
    ) -> None:
        """Replace the affected site-days in the sources and in both marts, which need only the incoming rows."""

        def replace_site_days(
            table: ReplaceByKeyTable, source: SourceTable, new_rows: DataFrame
        ) -> None:
            keys_df = rows_by_source[source].select(*SITE_DAY_KEY)
            table.replace(
                load_id,
                keys_df.limit(0) if load_id == SEED else keys_df.distinct(),
                new_rows,
            )

        run_concurrently(
            self.spark,
            *[
                partial(replace_site_days, table, source, rows_by_source[source])
                for source, table in self.sources.items()
            ],
            partial(
                replace_site_days,
                self.models[BATCH_MART],
                EVENTS,
                marts.batch_reliability(rows_by_source[EVENTS]),
            ),
            partial(
                replace_site_days,
                self.models[RULE_MART],
                QUALITY,
                marts.build_rule_mart(rows_by_source[QUALITY]),
            ),
        )

    def _planned_core(
        self, scope: SiteScope, is_changed_date: Column | None
    ) -> DataFrame:
        """Build the core model for the sites in scope, reusing stored diagnostics for dates known to be unchanged."""
        input_dfs = [scope.read(table) for table in self._core_inputs]
        unchanged_df = None
        if is_changed_date is not None:
            input_dfs = [df.filter(is_changed_date) for df in input_dfs]
            unchanged_df = scope.read(self.models[CORE]).filter(~holds(is_changed_date))
        daily_df, batch_mart_df, rule_mart_df = input_dfs
        daily_quality_df = marts.summarize_daily_quality(rule_mart_df, self.thresholds)
        return site_day_core(
            daily_df,
            batch_mart_df,
            daily_quality_df,
            self.thresholds,
            vetted=True,
            unchanged=unchanged_df,
        )

    def _refresh_sites(
        self, load_id: LoadId, scope: SiteScope, is_changed_date: Column | None = None
    ) -> None:
        scope.write(self.models[CORE], self._planned_core(scope, is_changed_date))
        if (core_df := self.models[CORE].written_by(load_id)) is None:
            core_df = scope.read(self.models[CORE])
        run_concurrently(
            self.spark,
            lambda: scope.write(self.models[FLAGGED], flagged_days(core_df)),
            lambda: scope.write(
                self.models[WEEKLY], weekly_rollup(core_df, self.thresholds)
            ),
        )


def _matches_feed_dates(feeds: Iterable[DataFrame]) -> Column:
    """Return a predicate matching rows whose ``event_date`` appears in any of the feeds."""
    # At most one row per calendar day, so it is safe to collect at any scale.
    epoch_days = (
        union_all(df.select("event_date") for df in feeds)
        .select(F.unix_date("event_date"))
        .distinct()
        .collect()
    )
    return F.col("event_date").isin(
        [F.date_from_unix_date(F.lit(epoch_day)) for (epoch_day,) in epoch_days]
    )


@dataclass(frozen=True)
class WeekCloseResult:
    """The latest week's ``scorecard``, the validation result (``verdict``), and whether the load was newly applied."""

    scorecard: DataFrame
    verdict: ValidationResult
    was_new: bool


def close_week(
    history: HistoryStore, load_id: LoadId, files: DataFrame, output: OutputFolder
) -> WeekCloseResult:
    """Load the files, then write the sixteen check results and the report. Failed checks do not abort the job."""
    was_new = history.load_files(load_id, files)
    with (
        cached(
            history.models[CORE].read().select(*schemas.CORE_SCHEMA.names)
        ) as core_df,
        cached(history.models[WEEKLY].read()) as weekly_df,
    ):
        week, lazy_scorecard_df = build_latest_scorecard(core_df, weekly_df)
        scorecard_df = checkpoint(lazy_scorecard_df)

        def run_validation() -> ValidationResult:
            validation_result = run_checks(history.extracts, core_df, weekly_df)
            output.write(CHECK_RESULTS, validation_result.report)
            return validation_result

        def write_report() -> None:
            output.write(
                REPORT,
                build_report(core_df, weekly_df, (week, scorecard_df)).select("line"),
                "text",
            )

        validation_result, _ = run_concurrently(
            history.spark, run_validation, write_report
        )
    return WeekCloseResult(scorecard_df, validation_result, was_new)
