"""Incident findings: degraded KPIs, correlated changes and missing evidence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import FLEET_SCOPE, INCIDENT_KEY, KPI_FLAG_COLUMNS, KPIS
from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.functions.dates import seconds_between, utc_date
from ferrywatch.functions.display import (
    format_count,
    format_day,
    format_template,
    format_list,
    format_percent,
    format_one_decimal,
)
from ferrywatch.functions.logic import any_of, holds, all_not_null
from ferrywatch.operators.alerts import (
    MIN_ALERT_DAYS,
    ALERT_SIGMAS,
    severity_score,
    with_sigma_scores,
)
from ferrywatch.operators.attribution import change_correlation, get_incident_onsets
from ferrywatch.operators.incidents import DIMENSIONS, incident_days
from ferrywatch.operators.relational import skew_aware_join
from ferrywatch.operators.report import build_incident_digest
from ferrywatch.operators.volume import compute_volume_shortfall


def build_findings(
    evidence: DataFrame,
    site_days: DataFrame,
    changes: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    fleet_scope: str = FLEET_SCOPE,
) -> DataFrame:
    """Build one finding per incident. Every incident has already crossed a materiality threshold.

    ``severity`` is ``major`` if the incident both had an impact (a flagged KPI or a failed batch) and persisted,
    ``moderate`` if only one applies, and otherwise ``minor``. ``link`` classifies the closest change:
    ``site_change`` or ``fleet_release`` if it preceded the onset, else ``after_onset`` or ``none``. A link does
    not prove causation, so ``missing_evidence`` always lists what is needed to confirm the root cause.
    """
    has_impact = any_of(KPI_FLAG_COLUMNS) | (F.col("batches_failed") > 0)
    is_persistent = F.col("days") >= MIN_ALERT_DAYS
    severity = (
        F.when(has_impact & is_persistent, "major")
        .when(has_impact | is_persistent, "moderate")
        .otherwise("minor")
    )
    passthrough_columns = [
        "end_date",
        "recovered_date",
        "flag_retry",
        *KPI_FLAG_COLUMNS,
        "batches_failed",
        "breaching_rule_ids",
    ]
    enriched_incidents = (
        build_incident_digest(evidence, *passthrough_columns)
        .join(
            compute_volume_shortfall(site_days).select(
                *INCIDENT_KEY, "shortfall", "shortfall_pct"
            ),
            INCIDENT_KEY,
        )
        .join(_find_unflagged_deviations(site_days), INCIDENT_KEY)
        .join(_find_closest_changes(site_days, changes, fleet_scope), INCIDENT_KEY)
        .withColumn(
            "lost_volume", holds(F.col("shortfall_pct") > thresholds.volume_swing_pct)
        )
        .withColumn("missing_evidence", F.concat_ws("; ", *_open_question_exprs()))
    )
    return enriched_incidents.select(
        *INCIDENT_KEY,
        "end_date",
        "days",
        severity.alias("severity"),
        F.col("dimension_label").alias("what_moved"),
        F.col("details").alias("how_far"),
        "unflagged_moves",
        "shortfall",
        "shortfall_pct",
        "changes",
        "link",
        "change_id",
        "change_ts_utc",
        "missing_evidence",
        F.concat_ws(" ", *_sentence_exprs()).alias("finding"),
    )


def _find_unflagged_deviations(site_days: DataFrame) -> DataFrame:
    """List the KPIs per incident that worsened by at least ``ALERT_SIGMAS`` but stayed within their threshold."""
    deviations = [
        F.when(
            (F.max(severity_score(kpi)) >= ALERT_SIGMAS) & ~F.bool_or(kpi.flag),
            format_template(
                f"{DIMENSIONS[kpi.flag]} by {{}} sigmas",
                format_one_decimal(F.max(severity_score(kpi))),
            ),
        )
        for kpi in KPIS
    ]
    flagged_days = incident_days(with_sigma_scores(site_days))
    return flagged_days.groupBy(*INCIDENT_KEY).agg(
        format_list(F.array_compact(F.array(*deviations))).alias("unflagged_moves")
    )


def _find_closest_changes(
    site_days: DataFrame, changes: DataFrame, fleet_scope: str
) -> DataFrame:
    """Count the non-staging changes correlated with each incident and select the best match."""
    non_staging_changes = changes.filter(
        ~holds(F.lower(F.trim("environment")) == "staging")
    )
    sort_key = F.struct(
        (F.col("change_ts_utc") >= F.col("onset_ts")).alias("came_later"),
        (F.col("scope") != F.col("site_id")).alias("fleet_wide"),
        "change_ts_utc",
        "change_id",
        seconds_between("onset_ts", "change_ts_utc").alias("offset_seconds"),
    )
    link = (
        F.when(F.isnull("best"), "none")
        .when(F.col("best.came_later"), "after_onset")
        .when(F.col("best.fleet_wide"), "fleet_release")
        .otherwise("site_change")
    )
    flagged_days = incident_days(site_days)
    return (
        skew_aware_join(
            change_correlation(flagged_days, non_staging_changes, fleet_scope),
            get_incident_onsets(flagged_days),
            INCIDENT_KEY,
        )
        .groupBy(*INCIDENT_KEY)
        .agg(
            F.count("scope").alias("changes"),
            F.min(F.when(all_not_null("scope"), sort_key)).alias("best"),
        )
        .select(*INCIDENT_KEY, "changes", link.alias("link"), "best.*")
    )


def _open_question_exprs() -> list[Column]:
    """Return expressions describing the evidence needed to find the root cause, each null if not applicable."""
    link = F.col("link")
    return [
        F.when(
            link == "none",
            "any change at the site or its network that the log does not record",
        ),
        F.when(
            link == "after_onset", "what began the trouble before the change went out"
        ),
        F.when(
            link == "fleet_release",
            "when the release reached this site, and how other sites took it",
        ),
        F.when(
            link == "site_change",
            "what the change altered, and whether it preceded the first bad batch",
        ),
        F.when(F.col("flag_retry"), "the reasons given for the retries"),
        F.when(F.col("flag_latency"), "the site's infrastructure metrics"),
        F.when(
            F.col("flag_valid") & (F.col("breaching_rule_ids") == ""),
            "which rule rejected the records",
        ),
        F.when(F.col("lost_volume"), "whether the missing records arrived later"),
        F.when(
            all_not_null("recovered_date"),
            "whether a fix or rollback explains the recovery",
        ),
    ]


def _sentence_exprs() -> list[Column]:
    """Return one expression per sentence of the finding, each null if not applicable."""
    change_label = format_template(
        "{} {} of {}",
        F.when(F.col("fleet_wide"), "Fleet release").otherwise("Site change"),
        F.coalesce("change_id", F.lit("(no id)")),
        format_day(utc_date("change_ts_utc")),
    )
    minutes_after_onset = F.floor(F.col("offset_seconds") / 60)
    volume_sentence = format_template(
        "Volume was {} ({} records) below the site's normal for these weekdays.",
        format_percent("shortfall_pct"),
        format_count("shortfall"),
    )
    return [
        format_template("{}, {}: {}.", "site_id", "span", "details"),
        F.when(
            F.col("unflagged_moves") != "",
            format_template("Also worse, without a flag: {}.", "unflagged_moves"),
        ),
        F.when(F.col("lost_volume"), volume_sentence),
        F.col("recovery"),
        F.when(F.col("link") == "none", "No logged change coincides.")
        .when(
            F.col("came_later"),
            format_template(
                "{} came at least {} min after the trouble began.",
                change_label,
                minutes_after_onset,
            ),
        )
        .otherwise(
            format_template(
                "{} coincides, which does not make it the cause.", change_label
            )
        ),
        format_template("Still needed: {}.", "missing_evidence"),
    ]
