"""Query tests with hand-calculated expected results and rows on both sides of each boundary condition."""

import pytest
from pytest import approx

from ferrywatch.queries import get_query_catalog
from tests.support import (
    timestamp_at,
    change,
    daily,
    day,
    make_deployment,
    make_event,
    collect_sorted_rows,
    make_rule_result,
    make_constant_daily_rows,
    update,
    write_extracts,
)

# Latencies with a median of 300 and a standard deviation of 10.
NOISY_DAYS = [
    daily("A", offset, p95=p95) for offset, p95 in enumerate([290, 290, 300, 310, 310])
]


@pytest.fixture
def query(spark, tmp_path):
    """Return a helper that runs a catalog query on the given tables and collects the selected columns as sorted rows."""

    def run_query(
        query_name: str, columns: str = "", **tables: list[dict]
    ) -> list[tuple]:
        return collect_sorted_rows(
            get_query_catalog()[query_name](spark, write_extracts(tmp_path, **tables)),
            *columns.split(),
        )

    return run_query


def make_slow_site_rows(site: str, *flagged_offsets: int) -> list[dict]:
    """Build 40 daily rows for a site, with latency high enough to be flagged at the given day offsets."""
    return [
        daily(site, offset, p95=999 if offset in flagged_offsets else 300)
        for offset in range(40)
    ]


def test_retry_failure_rates(query):
    sunday_events = [
        make_event("A", timestamp_at(7, 0, -1), retries=count) for count in (0, 0, 1)
    ]
    null_id_events = [
        make_event("A", event_ts, "failed", transfer_id=None)
        for event_ts in (timestamp_at(0), timestamp_at(7, 0))
    ]

    assert query(
        "retry_failure_rates", transfer_events=sunday_events + null_id_events
    ) == [
        ("A", day(0), 3, 1, 1, 33.33, 33.33),
        ("A", day(7), 0, 1, 0, None, None),
    ]


def test_rate_method_gap(query):
    daily_rows = [
        daily("A", 0, 100, 50),
        daily("A", 1, 900, 900),
        daily("B", 0),
        daily("B", 1, delivered=9_901),
    ]

    gaps = query(
        "rate_method_gap", "site_id metric gap_pp differs", transfer_daily=daily_rows
    )

    assert gaps[:2] == [("A", "delivery", -20, True), ("A", "valid", 0, False)]
    assert (abs(gaps[2][2]), gaps[2][3]) == (0.005, False)


def test_site_volume_share(query):
    daily_rows = [
        daily("A", None, 100, 50),
        daily("B", 0, 300, 300),
        daily("B", 1, None, None),
        daily(None, 0),
    ]

    assert query(
        "site_volume_share",
        "site_id records_received share_pct delivery_rate_pct",
        transfer_daily=daily_rows,
    ) == [
        ("A", 100, 25, 50),
        ("ALL", 400, 100, 87.5),
        ("B", 300, 75, 100),
    ]


def test_weekday_seasonality(query):
    daily_rows = [
        daily("A", 0, 100),
        daily("A", 7, 300),
        daily("A", 6, 50),
        daily("B", 0, 0),
        daily("B", 1, None),
    ]

    assert query(
        "weekday_seasonality",
        "site_id weekday observations ratio_to_monday",
        transfer_daily=daily_rows,
    ) == [
        ("A", 0, 2, 1),
        ("A", 6, 1, 0.25),
        ("ALL", 0, 3, 1),
        ("ALL", 6, 1, approx(0.375)),
        ("B", 0, 1, None),
    ]


def test_steady_state_loss(query):
    steady_state_rows = [daily("A", 0, 100, 99, 97), daily("A", None, 100, 101, 99)]
    excluded_rows = [daily("A", 1, 100, 99, 97, p95=999), daily("A", 2, None, 99, 97)]

    assert query(
        "steady_state_loss", transfer_daily=steady_state_rows + excluded_rows
    ) == [
        (*group_key, 2, 200, 0, 4, 4, 0, 2, 2)
        for group_key in [("fleet", "ALL"), ("site", "A")]
    ]


def test_noise_profile(query):
    daily_rows = [*NOISY_DAYS, daily("A", 5, delivered=1)]

    assert query("noise_profile", transfer_daily=daily_rows) == [
        ("delivery", 5, None, 0, None),
        ("latency", 5, approx(1 / 30), approx(31 / 30), approx(15)),
        ("valid", 5, None, 0, None),
    ]


def test_flag_sensitivity(query):
    daily_rows = [
        *make_constant_daily_rows("A", [0, 0, 1]),
        daily("A", 2, valid=1),
        daily("B", 0),
    ]
    rule_results = [
        make_rule_result("A", 0, "R", 11),
        make_rule_result("A", 2, "R", 900),
        make_rule_result("B", 0, "R", 10),
        make_rule_result("C", 0, "R", 500),
    ]

    assert query(
        "flag_sensitivity", transfer_daily=daily_rows, quality_results=rule_results
    ) == [(1, 3, 1, 1, 1.1)]


def make_noisy_site_tables(*latencies: int | None) -> dict[str, list[dict]]:
    """Build tables that extend NOISY_DAYS with the given latencies, starting at day 10.

    An equal number of low-latency days keeps the median unchanged. Each added day
    has a failed batch to exclude it from the noise estimate.
    """
    reported_p95 = {offset: p95 for offset, p95 in enumerate(latencies, 10) if p95}
    p95_by_offset = reported_p95 | {offset + 50: 1 for offset in reported_p95}
    return {
        "transfer_daily": NOISY_DAYS
        + [daily("A", offset, p95=p95) for offset, p95 in p95_by_offset.items()],
        "transfer_events": [
            make_event("A", timestamp_at(offset), "failed") for offset in p95_by_offset
        ],
    }


def test_sigma_deviation(query):
    scores = query(
        "sigma_deviation",
        "event_date latency_sigmas delivery_sigmas missed",
        **make_noisy_site_tables(359, 361, 451),
    )

    assert scores[5:8] == [
        (day(10), approx(5.9), None, False),
        (day(11), approx(6.1), None, True),
        (day(12), approx(15.1), None, False),
    ]


def test_dispersion_scaled_alerts(query):
    tables = make_noisy_site_tables(361, 451, 359, 361, None, 361)

    assert query("dispersion_scaled_alerts", **tables) == [
        ("A", "latency", day(10), day(11), 2, approx(15.1), 1)
    ]


def test_threshold_sweep(query):
    daily_rows = [
        *make_constant_daily_rows("A", range(10, 15)),
        daily("A", 0, delivered=9_800),
        daily("A", 1, p95=450),
        daily("A", 2),
    ]

    sweep_rows = query(
        "threshold_sweep",
        transfer_daily=daily_rows,
        transfer_events=[make_event("A", timestamp_at(2), retries=2)],
    )

    counts_by_thresholds = {row[:3]: row[3:] for row in sweep_rows}
    assert len(counts_by_thresholds) == 36
    assert counts_by_thresholds[0.5, 1.25, 2] == (3, 1, 1, 1) and counts_by_thresholds[
        0.5, 1.5, 2
    ] == (2, 1, 2, 0)
    assert counts_by_thresholds[1, 1.5, 3] == (0, 0, 0, 0)


def test_baseline_drift(query):
    daily_rows = [
        daily("A", 27, p95=100),
        daily("A", 28, p95=1),
        daily("A", 46, p95=1),
        daily("A", 47, delivered=9_700, p95=151),
    ]

    assert query("baseline_drift", transfer_daily=[*daily_rows, daily(None, 60)]) == [
        ("A", "delivery", 99, 97, False),
        ("A", "latency", 100, 151, True),
        ("A", "valid", 100, 100, False),
    ]


def test_reference_period_flags(query):
    daily_rows = [
        daily("A", 27, p95=100),
        daily("A", 28, p95=150),
        daily("A", 29, p95=151),
        daily("new", 30, p95=999),
    ]

    assert query(
        "reference_period_flags",
        "event_date baseline_p95_s any_flag",
        transfer_daily=daily_rows,
    ) == [
        (day(28), 100, False),
        (day(29), 100, True),
        (day(30), None, False),
    ]


def test_fleet_weekly_trend(query):
    daily_rows = [
        daily("A", 6, 100, 50),
        daily("B", 0, 300, 300),
        daily("A", 14, 116, 58),
        daily("B", 14, 345, 345),
    ]
    columns = "week_start sites sites_in_review sites_with_swing delivery_rate_pct wow_received_pct"

    assert query(
        "fleet_weekly_trend",
        columns,
        transfer_daily=daily_rows,
        transfer_events=[make_event("B", timestamp_at(0), "failed")],
    ) == [
        (day(0), 2, 1, 0, 87.5, None),
        (day(14), 2, 0, 1, 87.42, approx(15.25, abs=0.051)),
    ]


def test_site_scorecard_compares_across_missing_week_and_counts_only_current_week_batches(
    query,
):
    daily_rows = [
        daily("A", 0, 999),
        daily("A", 13, 200, 198),
        *make_constant_daily_rows("A", [21, 27], received=150, delivered=149),
    ]
    failed_events = [
        make_event("A", event_ts, "failed")
        for event_ts in (
            timestamp_at(21, 0, -1),
            timestamp_at(21, 0),
            timestamp_at(28, 0, -1),
            timestamp_at(28, 0),
        )
    ]
    columns = "site_id week_start wow_received_pct batches_failed"

    assert query(
        "site_scorecard",
        columns,
        transfer_daily=[*daily_rows, daily("new", 22)],
        transfer_events=failed_events,
    ) == [
        ("A", day(21), 50, 2),
        ("new", day(21), None, 0),
    ]


def test_complete_week_scorecard(query):
    tables = {
        "transfer_daily": make_constant_daily_rows("A", [*range(13), *range(14, 20)]),
        "daily_updates": [update(1, 30, "B", 13)],
    }

    assert query(
        "complete_week_scorecard",
        "site_id week_start records_received wow_received_pct",
        **tables,
    ) == [
        ("A", day(7), 60_000, -14.3),
        ("B", day(7), 10_000, None),
    ]


def test_kpi_trend_series(query):
    daily_rows = [
        *make_constant_daily_rows("A", [0, 1]),
        daily("B", 0, p95=None),
        daily("B", None),
    ]

    series = query(
        "kpi_trend_series",
        transfer_daily=daily_rows,
        transfer_events=[make_event("A", timestamp_at(1, 0, -1), "failed")],
    )

    assert len(series) == 9
    assert [row[:2] + row[3:] for row in series if row[2] == "p95_latency_seconds"] == [
        ("A", day(0), 300, True, True),
        ("A", day(1), 300, False, False),
        ("B", day(0), None, False, True),
    ]


def test_incident_retry_reasons(query):
    events = [
        make_event("A", timestamp_at(5), "failed", retries=3, retry_reason=" TimeOut "),
        *[
            make_event("A", timestamp_at(5), retries=1, retry_reason=reason)
            for reason in ("timeout", " ", "É")
        ],
        make_event("A", timestamp_at(5), retries=0, retry_reason="not retried"),
        make_event("A", timestamp_at(6, 0), retries=1, retry_reason="next day"),
    ]

    assert query(
        "incident_retry_reasons",
        transfer_daily=make_slow_site_rows("A"),
        transfer_events=events,
    ) == [
        ("A", day(5), "timeout", 2, 4, 1, 50),
        ("A", day(5), "unknown", 1, 1, 0, 25),
        ("A", day(5), "É", 1, 1, 0, 25),
    ]


def test_rollback_recovery(query):
    deployments = [
        make_deployment(1, "A", timestamp_at(4, 0)),
        make_deployment(2, "A", timestamp_at(6, 0, -1), "rollback"),
        *[
            make_deployment(
                deployment_id, "A", timestamp_at(6, 0), "rollback", follows=1
            )
            for deployment_id in (4, 3)
        ],
        make_deployment(5, "A", timestamp_at(14, 0, -1)),
        make_deployment(6, "A", timestamp_at(17, 0, -1), "rollback", follows=5),
        make_deployment(7, "A", timestamp_at(27, 0), "rollback"),
    ]
    tables = {
        "transfer_daily": make_slow_site_rows("A", 5, 6, 15, 25, 39),
        "site_deployments": deployments,
    }

    assert query(
        "rollback_recovery", "start_date rollback_id brackets_incident", **tables
    ) == [
        (day(5), 3, True),
        (day(15), 6, False),
        (day(25), None, False),
    ]


def test_release_impact(query):
    flagged_offsets_by_site = {
        "too early": [6],
        "before": [7],
        "both": [9, 10],
        "after": [12],
        "too late": [13],
    }
    tables = {
        "transfer_daily": [
            row
            for site, offsets in flagged_offsets_by_site.items()
            for row in make_slow_site_rows(site, *offsets)
        ],
        "change_log": [
            change("c", "FLEET", timestamp_at(9)),
            change("unsent", "FLEET", timestamp_at(9)),
            change("local", "both", timestamp_at(9)),
        ],
        "site_deployments": [
            make_deployment(deployment_id, site, timestamp_at(10 + deployment_id // 5))
            for deployment_id, site in enumerate([*flagged_offsets_by_site] * 2)
        ],
    }

    assert query("release_impact", **tables) == [
        ("c", 5, 2, 2, 1),
        ("unsent", 0, 0, 0, 0),
    ]


def test_site_reliability(query):
    assert query(
        "site_reliability",
        transfer_daily=make_slow_site_rows("A", 3, 4, 5, 7) + make_slow_site_rows("B"),
    ) == [
        ("A", 40, 4, 2, 3, 90, 2, 18),
        ("B", 40, 0, 0, 0, 100, None, None),
    ]


def test_ingestion_lag_profile(query):
    ingestion_timestamps = [
        timestamp_at(0, micros=-30_000_000),
        timestamp_at(0),
        timestamp_at(0, micros=1),
        timestamp_at(1),
        timestamp_at(1, micros=1),
        None,
    ]

    profile = query(
        "ingestion_lag_profile",
        transfer_events=[
            make_event("A", timestamp_at(0), ingested_ts_utc=ingested_ts)
            for ingested_ts in ingestion_timestamps
        ],
    )

    assert profile[1] == ("site", "A", 5, 1, 1, 1, 1_441, 1_441, 1_441)


def test_grid_profile(query):
    tables = {
        "transfer_daily": [
            *make_constant_daily_rows("A", [6, 6, 7]),
            daily("a", 7),
            daily(None, 30),
            daily("B", None),
        ],
        "transfer_events": [make_event("A", timestamp_at(7, 0, -1))],
    }

    assert query("grid_profile", **tables) == [
        ("quality_results", 0, 0, 0, 0, 0, 0, None, None),
        ("transfer_daily", 6, 2, 2, 2, 2, 3, day(6), day(7)),
        ("transfer_events", 1, 0, 1, 1, 1, 1, day(6), day(6)),
    ]


def test_duplicate_site_days(query):
    daily_rows = [
        *make_constant_daily_rows("A", [0, 0, 1]),
        daily("A", 0, workflow=None),
        *make_constant_daily_rows(None, [None, None]),
        daily("a", 1),
    ]

    assert query("duplicate_site_days", transfer_daily=daily_rows) == [
        (day(0), "A", 3, 2, 1),
        (None, None, 2, 1, 1),
    ]


def test_missing_site_days(query):
    daily_rows = [
        *make_constant_daily_rows("A", [0, 3]),
        daily("B", 1, None, None),
        daily(None, 2),
        daily(None, 9),
    ]

    assert query(
        "missing_site_days",
        "site_id event_date gap_kind fleet_wide",
        transfer_daily=daily_rows,
    ) == [
        ("A", day(1), "inside", False),
        ("A", day(2), "inside", True),
        ("B", day(0), "before_first", False),
        ("B", day(2), "after_last", True),
        ("B", day(3), "after_last", False),
    ]


def test_source_coverage_gaps(query):
    tables = {
        "transfer_daily": make_constant_daily_rows("A", [0, 1, 1, None]),
        "transfer_events": [
            make_event("A", timestamp_at(1, 0, -1)),
            make_event("A ", timestamp_at(0)),
        ],
        "quality_results": [
            make_rule_result("A", 0, "R", 0),
            make_rule_result("A", 1, "R", 0),
        ],
    }

    assert query("source_coverage_gaps", **tables) == [
        (day(0), "A ", 0, 1, 0),
        (day(1), "A", 2, 0, 1),
    ]


def test_source_freshness(query):
    tables = {
        "transfer_daily": [daily("A", 4), daily("B", 3), daily(None, 9)],
        "transfer_events": [make_event("A", timestamp_at(5, 0))],
    }

    freshness_rows = query(
        "source_freshness", "source_table site_id lag_days freshness", **tables
    )

    assert freshness_rows[2:] == [
        ("transfer_daily", "A", 1, "fresh"),
        ("transfer_daily", "B", 2, "stale"),
        ("transfer_events", "A", 0, "fresh"),
        ("transfer_events", "B", None, "missing"),
    ]


def test_source_row_violations(query):
    tables = {
        "transfer_daily": [
            daily("fine", 0, 0, 0, 0, p95=1),
            daily("A", 0, 5, 6, p95=0),
            daily("B", 0, p95=None),
        ],
        "transfer_events": [
            make_event("fine", timestamp_at(0), "failed"),
            make_event("C", timestamp_at(0), "Failed", retries=-1),
        ],
        "quality_results": [
            make_rule_result("fine", 0, "R", 1_000),
            make_rule_result("D", 0, "R", 1_001),
        ],
    }

    violations = query("source_row_violations", "site_id check_id", **tables)

    assert violations == [
        ("A", 4),
        ("A", 6),
        ("B", 5),
        ("B", 6),
        ("C", 8),
        ("C", 9),
        ("D", 10),
    ]


def test_source_reconciliation(query):
    tables = {
        "transfer_daily": [
            *make_constant_daily_rows("A", [0, 0], received=50),
            daily("A", 1, 1),
            daily("A", 2, 0),
        ],
        "transfer_events": [
            make_event("A", timestamp_at(offset)) for offset in (0, 0, 1, 2)
        ],
        "quality_results": [
            make_rule_result("A", 0, "R", 0, evaluated)
            for evaluated in (100, 200, 400, 900, None)
        ],
    }

    assert query("source_reconciliation", **tables) == [
        ("A", "events", 2, 2, 51, 100),
        ("A", "rules", 4, 1, 3, 9),
    ]


def test_reconciliation_monitor(query):
    record_counts = [399, 400, 600, 900, 901]
    tables = {
        "transfer_daily": make_constant_daily_rows("A", range(5), received=100),
        "transfer_events": [
            make_event("A", timestamp_at(offset), record_count=count)
            for offset, count in enumerate(record_counts)
        ],
    }

    anomalies = query(
        "reconciliation_monitor", "event_records median_ratio direction", **tables
    )

    assert anomalies == [(399, 6, "low"), (901, 6, "high")]


def test_stale_weekly_reconciliation(query):
    tables = {
        "transfer_daily": make_constant_daily_rows("A", [0, 7, 7, 14]),
        "daily_updates": [
            update(1, 30, "A", 0),
            update(2, 30, "A", 14, valid=9_899),
            update(3, 30, "A", 21),
        ],
    }

    assert query(
        "stale_weekly_reconciliation",
        "week_start side published_valid current_valid",
        **tables,
    ) == [
        (day(7), "both", 19_800, 9_900),
        (day(14), "both", 9_900, 9_899),
        (day(21), "current_only", None, 9_900),
    ]


def test_flag_changes_after_reload(query):
    daily_rows = [
        daily("A", offset, p95=p95)
        for offset, p95 in enumerate([100, 100, 200, 300, 301])
    ]
    updates = [
        update(1, 30, "A", 4, p95=100),
        update(2, 30, "A", 5, p95=100),
        update(3, 30, "A", 6, p95=151),
    ]

    assert query(
        "flag_changes_after_reload", transfer_daily=daily_rows, daily_updates=updates
    ) == [
        (day(2), "A", "raised", "baseline_moved"),
        (day(3), "A", "raised", "baseline_moved"),
        (day(4), "A", "cleared", "restated"),
        (day(6), "A", "raised", "new_day"),
    ]


def test_true_weekly_p95(query):
    events = [
        make_event(site, timestamp_at(0), latency_seconds=latency)
        for site, max_latency in [("A", 20), ("B", 19)]
        for latency in range(max_latency + 1)
    ]

    assert query(
        "true_weekly_p95", "site_id batches p95_seconds", transfer_events=events
    ) == [
        ("A", 20, 19),
        ("ALL", 39, 19),
        ("B", 19, 19),
    ]


def test_enriched_change_log(query):
    deployments = [
        make_deployment(1, "A", timestamp_at(0), "rollback"),
        make_deployment(2, "A", timestamp_at(1)),
        make_deployment(3, "A", timestamp_at(2), "redeploy"),
        make_deployment(4, "A", timestamp_at(3), "pause"),
        *[
            make_deployment(deployment_id, "A", timestamp_at(4), deployment_type)
            for deployment_id, deployment_type in [
                (7, "redeploy"),
                (6, "rollback"),
                (5, "rollback"),
            ]
        ],
        make_deployment(8, "A", timestamp_at(0), change_id="unlogged"),
        make_deployment(9, "A", None, change_id="never live"),
    ]
    change_log = [
        change("c", "A", None),
        change("c", None, timestamp_at(0)),
        change("c", "Z", timestamp_at(0)),
        change("never live", "A", timestamp_at(0)),
    ]
    columns = "change_id scope deployment_id rollback_id"

    assert query(
        "enriched_change_log",
        columns,
        change_log=change_log,
        site_deployments=deployments,
    ) == [
        ("c", "Z", 2, 5),
        ("c", "Z", 7, None),
        ("never live", "A", None, None),
        ("unlogged", None, 8, None),
    ]
