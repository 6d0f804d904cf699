"""Tests for iterative algorithms and fitted models, using brute-force Python references or holdout metrics."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ferrywatch import ExtractFolder, HealthModel
from ferrywatch.columns import BASELINE_COLUMNS
from ferrywatch.learning.day_effects import fit_site_and_day_effects
from ferrywatch.learning.flag_risk import (
    predict_next_day_flag_risk,
    build_risk_examples,
)
from ferrywatch.learning.forecast import backtest_volume
from ferrywatch.learning.level_shifts import detect_level_shifts
from ferrywatch.learning.peer_groups import assign_peer_groups
from ferrywatch.learning.release_effects import estimate_release_effects
from ferrywatch.operators.attribution import get_fleet_releases
from ferrywatch.operators.baselines import refit_baselines
from ferrywatch.queries import alerting, model, volume
from ferrywatch.queries.sql import build_statement
from ferrywatch.sources.schemas import DAILY
from tests.support import (
    assert_same_rows,
    timestamp_at,
    change,
    daily,
    day,
    make_deployment,
    connect_duckdb,
    make_source_df,
    make_health_model,
    collect_sorted_rows,
    sample_dir,
    make_constant_daily_rows,
    collect_sorted_values,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir) -> str:
    return sample_dir("sf0.01") if request.param == "sample" else odd_dir


def query_sql_rows(folder: str, statement_name: str, query: str) -> list[tuple]:
    """Run ``query`` in DuckDB with ``{}`` replaced by the named statement, and return its rows."""
    return (
        connect_duckdb(folder)
        .sql(query.replace("{}", f"({build_statement(statement_name)})"))
        .fetchall()
    )


def medians_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: median(values) for key, values in groups.items()}


def refit_reference(rows: list[tuple]) -> tuple:
    inliers, iterations = rows, 0
    while True:
        medians = medians_by_key(
            (kpi, row[kpi])
            for row in inliers
            for kpi in range(3)
            if row[kpi] is not None
        )
        delivery, valid, p95 = [
            round(medians[kpi] * 100) / 100 if kpi in medians else None
            for kpi in range(3)
        ]
        next_inliers = [
            row
            for row in inliers
            if (row[0] is None or row[0] >= delivery - 2.0)
            and (row[1] is None or row[1] >= valid - 2.0)
            and (row[2] is None or row[2] <= 1.5 * p95)
            and not row[3]
        ]
        if len(next_inliers) == len(inliers):
            return (
                delivery,
                valid,
                p95,
                iterations,
                len(inliers),
                len(rows) - len(inliers),
            )
        inliers, iterations = next_inliers, iterations + 1


def test_baseline_refit_iterates_until_convergence(spark):
    # Each iteration drops the two slowest days, lowering the median just enough to make the next two outliers.
    latencies = [1_000 + 10 * n for n in range(65)] + [
        2_461 - 15 * (n // 2) for n in range(64)
    ]
    health_model = make_health_model(
        spark,
        transfer_daily=[
            daily("A", offset, p95=p95) for offset, p95 in enumerate(latencies)
        ],
    )

    assert collect_sorted_rows(
        refit_baselines(health_model.rated, health_model.troubled_days)
    ) == [("A", 99.0, 100.0, 1_320.0, 32, 65, 64)]


def test_site_and_day_effects_match_five_iteration_reference(spark, odd_dir):
    daily_df = ExtractFolder(spark, odd_dir).daily
    observations = collect_sorted_rows(
        daily_df, "site_id", "event_date", "p95_latency_seconds"
    )
    observations = [row for row in observations if None not in row and row[2] > 0]
    day_factors = defaultdict(lambda: 1.0)
    for _ in range(5):
        site_levels = medians_by_key(
            (site, p95 / day_factors[event_date])
            for site, event_date, p95 in observations
        )
        day_factors = medians_by_key(
            (event_date, p95 / site_levels[site])
            for site, event_date, p95 in observations
        )

    assert collect_sorted_rows(fit_site_and_day_effects(daily_df)) == [
        *sorted(
            ("day", event_date.isoformat(), factor)
            for event_date, factor in day_factors.items()
        ),
        *sorted(("site", site, level) for site, level in site_levels.items()),
    ]


def test_forecast_beats_site_mean_on_holdout_week(spark):
    folder = sample_dir("sf0.01")
    training_means_sql = "SELECT site_id, avg(volume) FROM {} WHERE event_date <= (SELECT max(event_date) - 7 FROM {}) GROUP BY 1"
    site_means = dict(query_sql_rows(folder, "site_day_volumes", training_means_sql))
    rows = [
        row
        for row in volume.volume_forecast(spark, folder).collect()
        if row.actual_received > 0
    ]

    forecast_error = median(
        abs(row.forecast_received / row.actual_received - 1) for row in rows
    )
    naive_error = median(
        abs(site_means[row.site_id] / row.actual_received - 1) for row in rows
    )
    assert len(rows) > 500 and forecast_error < 0.5 * naive_error


def test_forecast_has_no_leakage_from_holdout_week(spark):
    history = [
        daily("weekly", offset, received=700 if offset % 7 == 6 else 100)
        for offset in range(21)
    ]
    history += [
        daily("brief", 15, received=40),
        daily("idle", 3, received=0),
        daily("idle", 4, received=-5),
    ]
    holdout_keys = [
        ("weekly", 21),
        ("weekly", 27),
        ("brief", 27),
        ("idle", 24),
        ("new", 27),
    ]

    for actual in (0, 9_999):
        rows = history + [
            daily(site, offset, received=actual) for site, offset in holdout_keys
        ]
        assert collect_sorted_rows(
            backtest_volume(make_source_df(spark, DAILY, rows))
        ) == [
            (day(21), "weekly", actual, 100),
            (day(24), "idle", actual, 0),
            (day(27), "brief", actual, 40),
            (day(27), "weekly", actual, 700),
        ]


def test_every_holdout_day_of_known_sites_has_finite_non_negative_forecast(
    spark, odd_dir
):
    expected_sql = """
        SELECT event_date, site_id, volume FROM {}
        QUALIFY event_date > max(event_date) OVER () - 7
            AND min(event_date) OVER (PARTITION BY site_id) <= max(event_date) OVER () - 7
    """
    forecasts = collect_sorted_rows(volume.volume_forecast(spark, odd_dir))

    assert [row[:3] for row in forecasts] == sorted(
        query_sql_rows(odd_dir, "site_day_volumes", expected_sql)
    )
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_flag_risk_holdout_auc_is_well_above_chance(spark):
    predictions = collect_sorted_rows(
        alerting.next_day_flag_risk(spark, sample_dir("sf0.01")),
        "flagged_next_day",
        "risk",
    )
    positive_scores, negative_scores = [
        np.array([risk for label, risk in predictions if label == target_label])
        for target_label in (True, False)
    ]

    assert len(positive_scores) >= 50
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.62


def test_risk_features_have_no_leakage_from_future_days(spark, odd_dir):
    health_model = HealthModel.from_folder(spark, odd_dir)
    site_days = health_model.site_days_with(health_model.batch_mart)
    before_cutoff = F.col("event_date") < day(40)

    truncated_examples = build_risk_examples(
        site_days.filter(F.col("event_date") <= day(40))
    )

    assert_same_rows(
        truncated_examples, build_risk_examples(site_days).filter(before_cutoff)
    )


def test_flag_risk_falls_back_to_base_rate_without_positive_labels(spark):
    health_model = make_health_model(
        spark, transfer_daily=make_constant_daily_rows("A", range(11))
    )

    risks = collect_sorted_values(
        predict_next_day_flag_risk(
            health_model.site_days_with(health_model.batch_mart), training_end=day(8)
        ),
        "risk",
    )

    assert risks == pytest.approx([0.1, 0.1])


def test_peer_groups_are_compact_and_sites_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    eligible_sites_sql = "SELECT * FROM {} WHERE baseline_delivery_pct + baseline_valid_pct NOTNULL AND baseline_p95_s > 0"
    sites = collect_sorted_rows(model.site_peer_groups(spark, data_dir))
    assert [site[:4] for site in sites] == sorted(
        query_sql_rows(data_dir, "site_baselines", eligible_sites_sql)
    )

    points = np.array(
        [(delivery, valid, np.log(p95)) for _, delivery, valid, p95, _ in sites]
    )
    points, groups = (points - points.mean(0)) / points.std(0), np.array(
        [site[4] for site in sites]
    )
    assert set(groups) == {0, 1, 2, 3}
    squared_distances = (
        (
            points[:, None]
            - np.array([points[groups == group].mean(0) for group in range(4)])
        )
        ** 2
    ).sum(2)
    assert (squared_distances.argmin(1) == groups).all()
    assert squared_distances.min(1).sum() < 0.25 * (points**2).sum()


@pytest.mark.parametrize(
    "latencies", [[5.0], [5.0] * 9 + [6.0], [5.0] * 500 + [5.01, 5.02, 9e9]]
)
def test_few_distinct_baselines_get_one_peer_group_each(spark, latencies):
    columns = [[99.0] * len(latencies), [98.0] * len(latencies), latencies]

    assignments = assign_peer_groups(
        spark.createDataFrame(pa.table(columns, BASELINE_COLUMNS))
    )

    pairs = set(collect_sorted_rows(assignments, "baseline_p95_s", "peer_group"))
    assert len(pairs) == len({group for _, group in pairs}) == len(set(latencies))


def test_release_effects_recover_injected_effect_despite_fleet_wide_slowdown(spark):
    rng = random.Random(3)
    rollouts = {
        (release, f"S{site}"): first_day + rng.randrange(4)
        for release, first_day in [("harmful", 6), ("harmless", 16)]
        for site in range(200)
        if rng.random() < 0.9
    }
    rows = []
    for site in range(200):
        for offset in range(24):
            is_treated = offset >= rollouts.get(("harmful", f"S{site}"), 99)
            p95 = (
                (200 + site)
                * 1.03**offset
                * (1.2 if is_treated else 1)
                * rng.lognormvariate(0, 0.03)
            )
            delivered = (
                9_700 + site - (100 if is_treated else 0) + round(rng.gauss(0, 20))
            )
            rows.append(daily(f"S{site}", offset, delivered=delivered, p95=round(p95)))
    rollouts |= {("at once", f"S{site}"): 12 for site in range(200)}
    health_model = make_health_model(
        spark,
        transfer_daily=rows,
        change_log=[
            change(release, "FLEET", timestamp_at(0))
            for release in ("harmful", "harmless", "at once")
        ],
        site_deployments=[
            make_deployment(
                deployment_id, site, timestamp_at(offset, 0), change_id=release
            )
            for deployment_id, ((release, site), offset) in enumerate(rollouts.items())
        ],
    )

    estimates = estimate_release_effects(
        health_model.site_days,
        get_fleet_releases(health_model.extracts.changes),
        health_model.extracts.deployments,
    )

    actual = {(row.change_id, row.metric): row for row in estimates.collect()}
    true_effects = {
        ("harmful", "delivery"): -1.0,
        ("harmful", "latency"): 100 * np.log(1.2),
    }
    assert {key for key, row in actual.items() if row.significant} == set(true_effects)
    for key, effect in true_effects.items():
        assert actual[key].ci_low < effect < actual[key].ci_high
        assert actual[key].std_error < 0.05 * abs(effect)
    assert (
        actual["at once", "latency"].effect,
        actual["at once", "latency"].sites_treated,
    ) == (None, 0)


def test_recovery_from_earlier_incident_is_not_attributed_to_release(spark):
    # The early cohort gets the release on day 10, just as half of the late cohort recovers from an unrelated slowdown.
    rollout_offsets = {f"S{site}": 10 if site < 4 else 13 for site in range(8)}
    slow_site_days = {
        (site, offset) for site in ("S4", "S5") for offset in range(6, 10)
    }
    health_model = make_health_model(
        spark,
        transfer_daily=[
            daily(site, n, p95=900 if (site, n) in slow_site_days else 300)
            for site in rollout_offsets
            for n in range(20)
        ],
        change_log=[change("c", "FLEET", timestamp_at(10))],
        site_deployments=[
            make_deployment(n, site, timestamp_at(offset))
            for n, (site, offset) in enumerate(rollout_offsets.items())
        ],
    )

    estimates = estimate_release_effects(
        health_model.site_days,
        get_fleet_releases(health_model.extracts.changes),
        health_model.extracts.deployments,
    )

    assert collect_sorted_rows(
        estimates.filter("metric = 'latency'"),
        "sites_treated",
        "sites_compared",
        "effect",
    ) == [(4, 2, 0)]


def compute_reference_latency_effect(
    log_latency: dict[tuple, float], flagged_days: set[tuple], rollouts: dict[str, date]
) -> tuple:
    """Estimate a release's effect on log latency and its standard error by per-cohort difference-in-differences."""

    def compute_pre_post_delta(site: str, rollout_date: date) -> float | None:
        windows = [
            [(site, rollout_date + timedelta(days=n)) for n in offsets]
            for offsets in ((0, 1), (-3, -2, -1))
        ]
        after, before = [
            [log_latency[key] for key in window if key in log_latency]
            for window in windows
        ]
        return (
            mean(after) - mean(before)
            if after and before and flagged_days.isdisjoint(windows[1])
            else None
        )

    contributions = defaultdict(float)
    treated_sites = set()
    for rollout_date in set(rollouts.values()):
        deltas = {
            site: compute_pre_post_delta(site, rollout_date)
            for site, event_date in log_latency
            if event_date == rollout_date
        }
        valid_deltas = {
            site: value for site, value in deltas.items() if value is not None
        }
        cohort = [site for site in valid_deltas if rollouts.get(site) == rollout_date]
        controls = [
            site
            for site in valid_deltas
            if rollouts.get(site, rollout_date) > rollout_date + timedelta(days=1)
        ]
        if cohort and controls:
            treated_sites.update(cohort)
            for site in cohort + controls:
                weight = 1 if site in cohort else -len(cohort) / len(controls)
                contributions[site] += weight * (
                    valid_deltas[site]
                    - mean(valid_deltas[control] for control in controls)
                )
    effect = sum(contributions.values()) / len(treated_sites)
    sum_of_squares = sum(
        (value - effect * (site in treated_sites)) ** 2
        for site, value in contributions.items()
    )
    return (
        effect,
        (sum_of_squares / len(treated_sites) / (len(treated_sites) - 1)) ** 0.5,
    )


def test_release_effects_match_per_cohort_reference_on_edge_case_data(spark, odd_dir):
    health_model = HealthModel.from_folder(spark, odd_dir)
    site_days = health_model.site_days.filter("p95_latency_seconds > 0")
    releases = get_fleet_releases(health_model.extracts.changes)
    latency_rows = collect_sorted_rows(
        site_days, "site_id", "event_date", "p95_latency_seconds"
    )
    log_latency = {
        (site, event_date): 100 * math.log(p95)
        for site, event_date, p95 in latency_rows
    }
    flagged_days = set(
        collect_sorted_rows(site_days.filter("any_flag"), "site_id", "event_date")
    )
    rollouts = defaultdict(dict)
    deployments = health_model.extracts.deployments.filter(
        "deploy_kind = 'rollout'"
    ).dropna(subset=["site_id", "deployed_ts_utc"])
    for deployed_ts, release, site in collect_sorted_rows(
        deployments, "deployed_ts_utc", "change_id", "site_id"
    ):
        rollouts[release].setdefault(site, deployed_ts.date())

    estimates = estimate_release_effects(
        site_days, releases, health_model.extracts.deployments
    )

    actual = collect_sorted_rows(
        estimates.filter("metric = 'latency' AND sites_treated > 1"),
        "change_id",
        "effect",
        "std_error",
    )
    assert len(actual) > 3
    for release, *effect_and_std_error in actual:
        assert effect_and_std_error == pytest.approx(
            compute_reference_latency_effect(
                log_latency, flagged_days, rollouts[release]
            )
        )


def test_level_shift_detection_locates_small_persistent_shift_and_ignores_noise(spark):
    rng = random.Random(2)
    rows = [
        daily(
            site,
            offset,
            delivered=round(
                rng.gauss(9_850 if site == "shifted" and offset >= 17 else 9_900, 8)
            ),
        )
        for site in ["shifted", *"ABCDEFGH"]
        for offset in range(40)
    ]

    shifts = detect_level_shifts(
        make_health_model(spark, transfer_daily=rows).site_days
    )

    assert collect_sorted_rows(
        shifts, "site_id", "metric", "shift_date", "worsened"
    ) == [("shifted", "delivery", day(17), True)]


def test_level_shift_detection_tolerates_outliers_and_ignores_ramps_and_transients(
    spark,
):
    rng = random.Random(3)
    latency_patterns = {
        "dirty step": lambda offset: {5: -300, 40: -280}.get(
            offset, 30 * (offset >= 30)
        ),
        "ramp": lambda offset: offset,
        "ended spell": lambda offset: 30 * (20 <= offset < 56),
    }
    rows = [
        daily(site, offset, p95=300 + pattern(offset) - rng.randint(0, 6))
        for site, pattern in latency_patterns.items()
        for offset in range(63)
    ]

    shifts = detect_level_shifts(
        make_health_model(spark, transfer_daily=rows).site_days
    )

    assert collect_sorted_rows(shifts, "site_id", "shift_date", "impossible_days") == [
        ("dirty step", day(30), 1)
    ]
