"""Tests for incident detection, reporting and attribution on a known fleet scenario."""

import pytest

from ferrywatch.operators import attribution, drilldown, fleet
from ferrywatch.operators.alerts import find_persistent_alerts
from ferrywatch.operators.chains import resolve_rollback_chains
from ferrywatch.operators.incidents import audit_recovery
from ferrywatch.operators.report import build_incident_digest
from ferrywatch.operators.volume import compute_volume_catch_up
from ferrywatch.queries.incidents import findings_report
from ferrywatch.sources.schemas import DEPLOYMENTS, EVENTS
from tests.story import SCENARIO_TABLES
from tests.support import (
    timestamp_at,
    change,
    daily,
    day,
    make_deployment,
    make_event,
    make_source_df,
    make_health_model,
    collect_sorted_rows,
    make_constant_daily_rows,
    write_extracts,
)


@pytest.fixture(scope="module")
def story(spark):
    return make_health_model(spark, **SCENARIO_TABLES)


def test_incidents_end_at_clean_or_missing_days_but_not_duplicates_or_weekends(spark):
    high_latency = {"p95": 999}
    rows = [
        *make_constant_daily_rows("A", range(20, 40)),
        *make_constant_daily_rows("A", [5, 6, 6, 9, 11, 12, 40], **high_latency),
        *make_constant_daily_rows("A", [6, 7, 8]),
    ]
    model = make_health_model(
        spark,
        transfer_daily=rows,
        transfer_events=[make_event("A", timestamp_at(7), "failed")],
    )

    assert collect_sorted_rows(model.incidents) == [
        ("A", day(5), day(7), 3, "latency,retries", day(8)),
        ("A", day(9), day(9), 1, "latency", day(10)),
        ("A", day(11), day(12), 2, "latency", day(13)),
        ("A", day(40), day(40), 1, "latency", None),
    ]
    assert collect_sorted_rows(
        find_persistent_alerts(model.incidents), "alert_date", "blips_before"
    ) == [(day(6), 0), (day(12), 1)]


def test_digest_describes_each_dimension(story):
    digest = build_incident_digest(story.evidence)

    assert collect_sorted_rows(
        digest, "site_id", "span", "dimension_label", "details", "recovery"
    ) == [
        (
            "bad-data",
            "Nov 16–Nov 17",
            "data quality",
            "valid rate fell to 90.0% (baseline 100.0%); rules R-1, R-3 breached",
            "Recovered Nov 18.",
        ),
        (
            "blip",
            "Nov 7–Nov 7",
            "retries",
            "1 batches in the window retried, none failed",
            "Recovered Nov 8.",
        ),
        (
            "outage",
            "Nov 12–Nov 13",
            "delivery, latency and retries",
            "delivery fell to 95.0% (baseline 99.0%); worst daily p95 744s (baseline 300s); 3 failed batches",
            "Recovered Nov 14.",
        ),
        (
            "slow",
            "Nov 29–Nov 30",
            "latency and retries",
            "worst daily p95 1200s (baseline 300s); all 2 batches in the window retried, none failed",
            "Ongoing at window end.",
        ),
    ]


def test_recovery_is_confirmed_only_by_a_clean_next_day(spark):
    recovery_offsets = {"confirmed": [6], "gap": [8], "silent": []}
    rows = (
        [daily(site, 5, p95=999) for site in recovery_offsets]
        + make_constant_daily_rows("open", range(3))
        + [daily("open", 9, p95=999)]
    )
    rows += [
        row
        for site, offsets in recovery_offsets.items()
        for row in make_constant_daily_rows(site, [0, 1, 2, *offsets])
    ]
    model = make_health_model(spark, transfer_daily=rows)

    assert collect_sorted_rows(
        audit_recovery(model.site_days, model.last_date),
        "site_id",
        "recovery_state",
        "days_to_clean",
    ) == [
        ("confirmed", "confirmed", 1),
        ("gap", "gap", 3),
        ("open", "open", None),
        ("silent", "silent", None),
    ]


def test_shortfall_and_catch_up_use_same_weekday_baseline(story):
    # The surplus of 3,000 on one Wednesday also raises the mean of the three clean Wednesdays by 1,000.
    assert collect_sorted_rows(compute_volume_catch_up(story.site_days)) == [
        ("outage", day(9), 11_000, 7, 2_000, 2_000 / 11_000 * 100)
    ]


def test_hour_with_failures_every_day_is_marked_recurring(story):
    failure_hours = drilldown.incident_failure_hours(
        story.incident_days, story.extracts.events
    )

    assert collect_sorted_rows(failure_hours) == [
        ("outage", day(9), 13, 3, 2, 2, True),
        ("outage", day(9), 20, 1, 1, 1, False),
    ]


def test_rule_profile_compares_peak_to_non_incident_baseline(story):
    assert collect_sorted_rows(
        drilldown.profile_incident_rules(story.incident_days, story.rule_mart).drop(
            "start_date"
        )
    ) == [
        ("bad-data", "R-1", 6.0, day(13), 2, 0.25, 24.0),
        ("bad-data", "R-3", 7.0, day(14), 1, None, None),
        ("slow", "R-1", 1.1, day(26), 1, None, None),
    ]


def test_findings_classify_closest_change_and_list_missing_evidence(spark, tmp_path):
    report = {
        row.site_id: row
        for row in findings_report(
            spark, write_extracts(tmp_path, **SCENARIO_TABLES)
        ).collect()
    }

    assert {
        site: (row.link, row.change_id, row.changes) for site, row in report.items()
    } == {
        "blip": ("none", None, 0),
        "outage": ("after_onset", "release-1", 1),
        "bad-data": ("site_change", "mapping-1", 2),
        "slow": ("none", None, 0),
    }
    assert "Volume was 52.4% (11,000 records) below" in report["outage"].finding
    assert (
        "release-1 of Nov 12 came at least 60 min after the trouble began."
        in report["outage"].finding
    )
    assert report["bad-data"].unflagged_moves.startswith("delivery by ")
    assert (
        "whether the missing records arrived later" in report["outage"].missing_evidence
    )
    assert "recovery" not in report["slow"].missing_evidence


def test_findings_include_one_day_failures_and_rule_out_changes_after_onset(
    spark, tmp_path
):
    folder = write_extracts(
        tmp_path,
        transfer_daily=[
            daily("A", offset, p95=999 if offset in (10, 11, 20, 21) else 300)
            for offset in range(30)
        ],
        transfer_events=[
            make_event("A", timestamp_at(2), "failed"),
            make_event("A", timestamp_at(5), retries=2),
        ],
        change_log=[
            change("second day", "A", timestamp_at(11, 0)),
            change("late", "A", timestamp_at(21)),
            change("early", "FLEET", timestamp_at(20)),
        ],
    )

    assert collect_sorted_rows(
        findings_report(spark, folder), "start_date", "severity", "link", "change_id"
    ) == [
        (day(2), "moderate", "none", None),
        (day(5), "minor", "none", None),
        (day(10), "major", "after_onset", "second day"),
        (day(20), "major", "fleet_release", "early"),
    ]


def test_incident_is_attributed_to_latest_deployment_at_or_before_onset(spark):
    model = make_health_model(
        spark,
        transfer_daily=[
            *make_constant_daily_rows("A", range(20, 30)),
            *make_constant_daily_rows("A", [1, 5, 9, 15], p95=999),
        ],
        transfer_events=[make_event("A", timestamp_at(5, 10), "failed")],
        site_deployments=[
            make_deployment(1, "A", timestamp_at(5, 10)),
            make_deployment(2, "A", timestamp_at(5, 10)),
            make_deployment(3, "A", timestamp_at(5, 10, micros=1)),
            make_deployment(4, "A", timestamp_at(16, 0)),
            make_deployment(5, "A", timestamp_at(16, 0, micros=1)),
            make_deployment(6, "a", timestamp_at(0)),
            make_deployment(7, "A", None),
        ],
    )
    attributed = attribution.deployment_attribution(
        model.incident_days, model.extracts.deployments
    )

    assert collect_sorted_rows(
        attributed, "onset_ts", "deployment_id", "lead_seconds"
    ) == [
        (timestamp_at(2, 0), None, None),
        (timestamp_at(5, 10), 2, 0),
        (timestamp_at(10, 0), 3, (4 * 24 + 14) * 3_600),
        (timestamp_at(16, 0), 4, 0),
    ]


def test_failures_are_counted_in_half_open_24h_window_after_deployment(spark):
    timestamps = [
        timestamp_at(0, 10, -1),
        timestamp_at(0, 10),
        timestamp_at(0, 10),
        timestamp_at(1, 10, -1),
        timestamp_at(1, 10),
    ]
    failures = attribution.count_failures_by_timestamp(
        make_source_df(
            spark, EVENTS, [make_event("A", ts, "failed") for ts in timestamps]
        )
    )
    deployments = [
        make_deployment(1, "A", timestamp_at(0, 10)),
        make_deployment(2, "A", timestamp_at(0, 11)),
        make_deployment(3, "A", timestamp_at(2)),
    ]

    matched = attribution.find_failures_after_deployments(
        make_source_df(spark, DEPLOYMENTS, deployments), failures
    )

    assert collect_sorted_rows(
        matched, "deployment_id", "batches_failed", "first_failed_ts"
    ) == [
        (1, 3, timestamp_at(0, 10)),
        (2, 2, timestamp_at(1, 10, -1)),
    ]


def test_rollback_chains_of_any_length_resolve_as_rooted_broken_or_cyclic(spark):
    parent_ids = {n: n - 1 for n in range(1, 300)} | {0: None}
    parent_ids |= {n: n - 1 for n in range(1_000, 1_040)}
    parent_ids |= {n: n - 1 for n in range(2_001, 2_050)} | {2_000: 2_009, 3_000: 3_000}
    deployments = [
        make_deployment(n, "A", None, follows=parent_id, change_id=f"c{n}")
        for n, parent_id in parent_ids.items()
    ]

    assert collect_sorted_rows(
        resolve_rollback_chains(make_source_df(spark, DEPLOYMENTS, deployments))
    ) == [
        *[(n, "rooted", 0, "c0", n) for n in range(300)],
        *[(n, "broken", None, None, None) for n in range(1_000, 1_040)],
        *[(n, "cycle", None, None, None) for n in [*range(2_000, 2_050), 3_000]],
    ]


def test_day_is_fleet_wide_only_when_many_sites_are_flagged(spark):
    rows = [
        daily(
            f"S{site}",
            offset,
            p95=999 if offset == site or (offset == 3 and site % 2) else 300,
        )
        for site in range(20)
        for offset in range(9)
    ]

    fleet_days = fleet.detect_fleet_wide_days(
        make_health_model(spark, transfer_daily=rows).site_days
    )

    assert collect_sorted_rows(fleet_days.filter("fleet_wide")) == [
        (day(3), "latency", 10, 20, 1.0, 9.0, True)
    ]


def test_errors_differing_only_in_numbers_or_stack_depth_share_a_signature(spark):
    # The error messages are synthetic.
    messages = [
        "refused (step 1)\n  in stage 2",
        "refused (step 77)" + "\r\n in stage 9" * 5_000,
        " ",
        None,
    ]
    events = [
        make_event(f"S{n}", timestamp_at(n), "failed", error_text=text)
        for n, text in enumerate(messages)
    ]

    assert collect_sorted_rows(
        fleet.group_failures_by_signature(make_source_df(spark, EVENTS, events))
    ) == [
        ("(no message)", 2, 2, timestamp_at(2), timestamp_at(3)),
        ("refused (step #) | in stage #", 2, 2, timestamp_at(0), timestamp_at(1)),
    ]
