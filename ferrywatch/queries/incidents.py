"""Incident queries."""

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.columns import FLAG_COLUMNS, INCIDENT_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.operators import drilldown, fleet, incidents, report
from ferrywatch.operators.findings import build_findings
from ferrywatch.plans.model import HealthModel
from ferrywatch.sources.workspace import checkpoint


def incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's runs of consecutive flagged days, with the affected dimensions and recovery date."""
    return HealthModel.from_folder(spark, data_dir).incidents


def incident_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged site-day with its flags and incident key, for joining other data to incidents."""
    return HealthModel.from_folder(spark, data_dir).incident_days.select(
        *INCIDENT_KEY, "event_date", *FLAG_COLUMNS
    )


def incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's worst metrics, batch totals and breaching rules, with the site's baselines."""
    return HealthModel.from_folder(spark, data_dir).evidence.select(
        *incidents.EVIDENCE_COLUMNS
    )


def incident_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident formatted as report text."""
    return report.build_incident_digest(
        HealthModel.from_folder(spark, data_dir).evidence
    )


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's severity and a summary of its metric deviations, nearest change and open questions."""
    model = HealthModel.from_folder(spark, data_dir)
    evidence, site_days = run_concurrently(
        spark, lambda: checkpoint(model.evidence), lambda: checkpoint(model.site_days)
    )
    return build_findings(evidence, site_days, model.extracts.changes)


def incident_recovery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recovery was confirmed by an unflagged day or the site just stopped reporting."""
    model = HealthModel.from_folder(spark, data_dir)
    return incidents.audit_recovery(model.site_days, model.last_date)


def incident_rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's peak failure rate during an incident with its baseline at that site."""
    model = HealthModel.from_folder(spark, data_dir)
    return drilldown.profile_incident_rules(model.incident_days, model.rule_mart)


def incident_failure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which each incident's batches failed, and whether the same hour failed every day."""
    model = HealthModel.from_folder(spark, data_dir)
    return drilldown.incident_failure_hours(model.incident_days, model.extracts.events)


def incident_retry_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each incident's retried batches by reason, such as timeout or rejection."""
    model = HealthModel.from_folder(spark, data_dir)
    return drilldown.incident_retry_reasons(model.incident_days, model.extracts.events)


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed batches by error message with numbers masked, and report each signature's spread and duration."""
    return fleet.group_failures_by_signature(
        HealthModel.from_folder(spark, data_dir).extracts.events
    )


def site_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's share of healthy days, incident count and time to recovery, to find chronic problems."""
    return fleet.site_reliability(HealthModel.from_folder(spark, data_dir).site_days)


def fleet_wide_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each date and dimension for a spike in flagged sites, which implies a shared cause."""
    return fleet.detect_fleet_wide_days(
        HealthModel.from_folder(spark, data_dir).site_days
    )
