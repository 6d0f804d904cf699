"""Full rebuild of the five models, the report and the trend series from the four extracts."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywatch.concurrency import run_concurrently
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.arithmetic import sum_or_zero
from ferrywatch.operators.core import flagged_days, build_core_with_fan_out_check
from ferrywatch.operators.fan_out import FanOutError, build_fan_out_report
from ferrywatch.operators.relational import union_all
from ferrywatch.operators.weekly import weekly_rollup
from ferrywatch.plans.model import HealthModel
from ferrywatch.plans.publish import REPORT, TRENDS, build_report, build_trends
from ferrywatch.sources.extracts import (
    ExtractFolder,
    InputFolder,
    MissingColumns,
    open_folder,
)
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.schemas import CHANGES, CORE_SCHEMA, DAILY, EVENTS, QUALITY
from ferrywatch.sources.workspace import cached, materialize

log = logging.getLogger(__name__)

CORE = "site_day_core"
BATCH_MART = "batch_reliability"
RULE_MART = "rule_quality"
WEEKLY = "weekly_rollup"
FLAGGED = "flagged_days"

# Maps each model to the column that is summed for its control total.
MODELS = {
    CORE: "records_received",
    BATCH_MART: "batches_total",
    RULE_MART: "records_failed",
    WEEKLY: "records_received",
    FLAGGED: "records_received",
}
OUTPUTS = [*MODELS, REPORT, TRENDS]


@dataclass(frozen=True)
class BuildCounts:
    """Output row counts for a rebuild."""

    site_days: int
    flagged_days: int
    site_weeks: int


class RebuildStopped(Exception):
    """Raised when a rebuild is stopped on request. Completed outputs are kept for reuse with ``resume``."""


def rebuild(
    spark: SparkSession,
    input_dir: InputFolder,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    file_format: str = "csv",
    resume: bool = False,
    should_stop: Callable[[], bool] = lambda: False,
) -> BuildCounts:
    """Build all outputs from the unmodified extracts, overwriting the existing outputs.

    Outputs are staged and published only once all are complete, so a failed or stopped run leaves the
    last successful outputs readable. With ``resume``, outputs that an earlier run completed from identical
    files and settings are reused. ``should_stop`` is polled between stages, and ``RebuildStopped`` is raised
    if it returns True. Raises ``MissingColumns`` if an extract lacks a required column, and ``FanOutError``
    if the core does not have exactly one row per daily row.
    """
    run = _RebuildRun(
        open_folder(spark, input_dir),
        OutputFolder(spark, output_dir),
        thresholds,
        file_format,
        resume,
    )

    def raise_if_stop_requested(stage: str) -> None:
        if should_stop():
            raise RebuildStopped(f"stopped before {stage}")

    raise_if_stop_requested("the marts")
    with cached(
        run.reuse_or_plan(BATCH_MART, lambda: run.model.batch_mart)
    ) as batch_mart_df:
        run_concurrently(
            spark,
            lambda: run.write(BATCH_MART, lambda: batch_mart_df),
            lambda: run.write(RULE_MART, lambda: run.model.whole_rule_mart),
        )
        # A resumed run can only reuse written outputs, so a core computed before stopping would be lost.
        raise_if_stop_requested("the core was written")
        core_df = run.reuse_or_plan(
            CORE, lambda: materialize(run.core_from(batch_mart_df))
        )
    run.write_from_core(core_df)
    counts = BuildCounts(
        *(run.finished[name].row_count(name) for name in (CORE, FLAGGED, WEEKLY))
    )
    if counts.site_days != run.daily_rows:
        raise FanOutError(
            f"the core has {counts.site_days} rows for {run.daily_rows} daily rows"
        )
    run.publish()
    log.info(
        "Built %d site-days, %d of them flagged, and %d site-weeks", *astuple(counts)
    )
    return counts


def describe_models(output: OutputFolder) -> DataFrame:
    """Return the row count, site count and control total for each of the five written models."""
    return union_all(
        output.read(name).agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct("site_id").alias("site_count"),
            sum_or_zero(control_column).alias("control_total"),
        )
        for name, control_column in MODELS.items()
    )


class _RebuildRun:
    """Runs the stages of one rebuild. Results shared by several outputs are computed once and persisted."""

    def __init__(
        self,
        extracts: ExtractFolder,
        output: OutputFolder,
        thresholds: Thresholds,
        file_format: str,
        resume: bool,
    ) -> None:
        self.spark = extracts.spark
        self.output = output
        self.file_format = file_format
        self.model = HealthModel(extracts, thresholds)

        sources = [DAILY, EVENTS, QUALITY]
        _, fingerprint, _ = run_concurrently(
            self.spark,
            lambda: extracts.require(sources),
            lambda: extracts.fingerprint(sources),
            lambda: _check_change_log_readable(extracts),
        )
        self.build = f"{fingerprint} {astuple(thresholds)} {file_format}"
        self.drafts = output.drafts
        self.finished = {
            name: folder
            for folder in (self.drafts, output)
            for name in OUTPUTS
            if resume and folder.is_complete(name, self.build)
        }

    @cached_property
    def daily_rows(self) -> int:
        """The row count of the daily extract, computed here unless the fan-out check has already set it."""
        return self.model.extracts.daily.count()

    def core_from(self, batch_mart_df: DataFrame) -> DataFrame:
        """Build the core DataFrame. A mart reused from an earlier run is checked for join fan-out first."""
        model = self.model
        daily_df = self.model.extracts.whole_table(DAILY)
        if batch_mart_df is model.batch_mart:
            return model.core
        stored_marts = {f"the stored {BATCH_MART}": batch_mart_df}
        fan_out_results = build_fan_out_report(daily_df, stored_marts).collect()
        self.daily_rows = fan_out_results[0].daily_rows
        return build_core_with_fan_out_check(
            daily_df,
            stored_marts | {"the rule summary": model.rule_days},
            fan_out_results,
            model.thresholds,
        )

    def write_from_core(self, core_df: DataFrame) -> None:
        """Write the core and all downstream outputs."""
        projected_df = core_df.select(
            *[name for name in core_df.columns if name in CORE_SCHEMA.names]
        )
        flagged_df = self.reuse_or_plan(
            FLAGGED, lambda: materialize(flagged_days(core_df))
        )
        with cached(
            self.reuse_or_plan(
                WEEKLY, lambda: weekly_rollup(projected_df, self.model.thresholds)
            )
        ) as weekly_df:
            run_concurrently(
                self.spark,
                lambda: self.write(
                    REPORT,
                    lambda: build_report(
                        projected_df, weekly_df, flagged=flagged_df
                    ).select("line"),
                    "text",
                ),
                lambda: self.write(WEEKLY, lambda: weekly_df),
                lambda: self.write(CORE, lambda: core_df),
                lambda: self.write(FLAGGED, lambda: flagged_df),
                lambda: self.write(
                    TRENDS, lambda: build_trends(projected_df, flagged_df)
                ),
            )

    def reuse_or_plan(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read an output if it is already complete for this build, otherwise call ``build_fn``."""
        return self.finished[name].read(name) if name in self.finished else build_fn()

    def write(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        file_format: str | None = None,
    ) -> None:
        """Write an output to the staging folder, unless it is already complete."""
        if name in self.finished:
            log.info("Keeping %s from the earlier run", name)
        else:
            self.drafts.write(
                name, build_fn(), file_format or self.file_format, self.build
            )
            self.finished[name] = self.drafts

    def publish(self) -> None:
        """Publish the staged outputs. Old outputs are invalidated first, so a mix of two builds never looks complete."""
        staged_names = [name for name in OUTPUTS if self.finished[name] is self.drafts]
        for step in (self.output.withdraw, self.output.publish):
            for name in staged_names:
                step(name)


def _check_change_log_readable(extracts: ExtractFolder) -> None:
    """Check that the change log is readable. No model uses it, so it may be absent or have missing columns."""
    try:
        log.info(
            "The change log has %d entries",
            extracts.changes.count() if extracts.holds(CHANGES) else 0,
        )
    except MissingColumns as exc:
        log.warning("%s", exc)
