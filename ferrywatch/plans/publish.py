"""Publish the stakeholder report and the series behind its trend chart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.core import (
    extract_baselines,
    flagged_days,
    extract_baselines_and_last_dates,
)
from ferrywatch.operators.incidents import build_incident_evidence, latest_reported_date
from ferrywatch.operators.report import (
    build_incident_digest,
    kpi_trend_series,
    number_data_lines,
    render_report_lines,
)
from ferrywatch.operators.scorecard import (
    fleet_summary,
    get_latest_week,
    format_scorecard,
    site_scorecard,
)
from ferrywatch.operators.weekly import weekly_rollup
from ferrywatch.plans.model import HealthModel
from ferrywatch.sources.extracts import InputFolder, open_folder
from ferrywatch.sources.outputs import OutputFolder
from ferrywatch.sources.workspace import cached, checkpoint, materialize

REPORT = "scorecard"
TRENDS = "kpi_trend_series"


def build_latest_scorecard(
    core_df: DataFrame, weekly_df: DataFrame
) -> tuple[date | None, DataFrame]:
    """Return the latest week in the built models and its scorecard."""
    week = get_latest_week(core_df)
    return week, site_scorecard(weekly_df, extract_baselines(core_df), week)


def build_report(
    core_df: DataFrame,
    weekly_df: DataFrame,
    latest_scorecard: tuple[date | None, DataFrame] | None = None,
    flagged: DataFrame | None = None,
) -> DataFrame:
    """Build the globally sorted report lines from the core and weekly models.

    To avoid recomputation, pass the result of ``build_latest_scorecard`` as ``latest_scorecard``
    and the flagged core rows as ``flagged``.
    """
    # The week, baselines and last date can all be derived from one row per site, so a single scan is enough.
    last_days_df = (
        core_df
        if latest_scorecard
        else checkpoint(extract_baselines_and_last_dates(core_df))
    )

    def build_latest_summaries() -> tuple[DataFrame, DataFrame]:
        week, scorecard_df = latest_scorecard or build_latest_scorecard(
            last_days_df, weekly_df
        )
        return format_scorecard(scorecard_df), fleet_summary(weekly_df, week)

    def build_digest() -> DataFrame:
        evidence_df = build_incident_evidence(
            core_df if flagged is None else flagged, latest_reported_date(last_days_df)
        )
        return checkpoint(build_incident_digest(evidence_df))

    (display_df, fleet_df), digest_df = run_concurrently(
        core_df.sparkSession, build_latest_summaries, build_digest
    )
    return render_report_lines(display_df, fleet_df, digest_df)


def write_report(report_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the report, overwriting any existing one, and return its numbered data lines."""
    lines_df = checkpoint(report_df)
    output.write(REPORT, lines_df.select("line"), "text")
    return number_data_lines(lines_df)


def build_trends(rates_df: DataFrame, evaluated_df: DataFrame) -> DataFrame:
    """Build the KPI trend series from daily rates, marking the days flagged in ``evaluated_df`` for shading."""
    flagged_keys_df = (
        flagged_days(evaluated_df)
        .filter(all_not_null(*SITE_DAY_KEY))
        .select(*SITE_DAY_KEY)
        .distinct()
    )
    return kpi_trend_series(rates_df, materialize(flagged_keys_df))


def publish_scorecard(
    spark: SparkSession,
    input_dir: InputFolder,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build and write the report, overwriting any existing one, and return its numbered data lines.

    The report is written as UTF-8 Markdown to ``<output_dir>/scorecard``. It has one line per site and
    per incident, so a large report spans several part files, which should be read in filename order.
    """
    core_df = materialize(HealthModel(open_folder(spark, input_dir), thresholds).core)
    with cached(weekly_rollup(core_df, thresholds)) as weekly_df:
        return write_report(
            build_report(core_df, weekly_df), OutputFolder(spark, output_dir)
        )


def publish_trends(
    spark: SparkSession,
    input_dir: InputFolder,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the trend series, overwriting any existing one, and read it back."""
    model = HealthModel(open_folder(spark, input_dir), thresholds)
    output = OutputFolder(spark, output_dir)
    output.write(TRENDS, build_trends(model.rated, model.site_days), file_format)
    return output.read(TRENDS)
