"""Compare exact medians and sketch estimates with reference values computed in plain Python."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pyarrow as pa
import pytest

from ferrywatch.operators.quantiles import compute_median_by_bins
from ferrywatch.queries import data_quality, latency
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import timestamp_at, make_event, collect_sorted_rows, write_extracts


@pytest.fixture(scope="module")
def events() -> list[dict]:
    """Return the edge-case events, plus a hot site that far exceeds sketch capacity and many single-event sites."""
    rng = random.Random(5)
    hot_site_events = [
        make_event(
            "hot",
            timestamp_at(n % 9),
            transfer_id=n // 2,
            latency_seconds=round(rng.paretovariate(1.2) * 1_000),
        )
        for n in range(60_000)
    ]
    small_site_events = [
        make_event(f"S{n}", timestamp_at(3), rng.choice(["success", "failed"]))
        for n in range(5_000)
    ]
    return (
        generate_edge_case_fleet()["transfer_events"]
        + hot_site_events
        + small_site_events
    )


@pytest.fixture(scope="module")
def events_dir(events, tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("flood"), transfer_events=events)


@pytest.fixture(scope="module")
def latencies(events) -> dict[tuple, list[int]]:
    by_site_day = defaultdict(list)
    for row in events:
        if (
            row["site_id"] is not None
            and row["event_ts_utc"]
            and (row["latency_seconds"] or 0) > 0
        ):
            by_site_day[row["event_ts_utc"].date(), row["site_id"]].append(
                row["latency_seconds"]
            )
    return dict(by_site_day)


def get_week_start(date):
    return date - timedelta(days=date.weekday())


def assert_near_rank(estimate: float, values: list[int], quantile: float) -> None:
    """Assert that the estimate is within 0.4% rank error of the target quantile."""
    sorted_values = sorted(values)
    low, high = [
        sorted_values[math.ceil((quantile + rank_error) * len(sorted_values)) - 1]
        for rank_error in (-0.004, 0.004)
    ]
    assert low <= estimate <= high


def test_weighted_medians_are_exact(spark):
    rng = random.Random(11)
    samplers = [
        lambda: rng.gauss(0, 1e6),
        lambda: 1 + rng.random() * 1e-7,
        lambda: float(rng.randint(-2, 2)),
        lambda: rng.lognormvariate(0, 30),
    ]
    weighted_rows = [
        {"key": key, "value": samplers[key % 4](), "weight": rng.choice([1, 1, 2, 7])}
        for key in range(200)
        for _ in range(rng.choice([1, 2, 3, 50]))
    ]
    groups = defaultdict(list)
    for row in weighted_rows:
        groups[row["key"]] += [row["value"]] * row["weight"]

    actual = compute_median_by_bins(
        spark.createDataFrame(pa.Table.from_pylist(weighted_rows)), ["key"]
    )

    assert collect_sorted_rows(actual, "key", "median") == [
        (key, median(values)) for key, values in groups.items()
    ]


def test_approx_weekly_percentiles_are_within_rank_tolerance(
    spark, events_dir, latencies
):
    groups = defaultdict(list)
    for (date, site), values in latencies.items():
        groups["site", site, get_week_start(date)] += values
        groups["fleet", "ALL", get_week_start(date)] += values

    actual = collect_sorted_rows(latency.approx_latency_percentiles(spark, events_dir))

    assert [row[:4] for row in actual] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, groups[row[:3]], quantile)


def test_trailing_p95_covers_seven_calendar_days(spark, events_dir, latencies):
    actual = collect_sorted_rows(latency.approx_trailing_p95(spark, events_dir))

    assert [row[:2] for row in actual] == sorted(latencies)
    for date, site, batch_count, estimate in actual:
        window = [
            value
            for days_ago in range(7)
            for value in latencies.get((date - timedelta(days=days_ago), site), [])
        ]
        assert batch_count == len(window)
        assert_near_rank(estimate, window, 0.95)


def test_approx_coverage_counts_are_within_three_percent(spark, events_dir, events):
    timestamped_events = [row for row in events if row["event_ts_utc"]]
    first_date = min(row["event_ts_utc"] for row in timestamped_events).date()
    periods = defaultdict(list)
    for row in timestamped_events:
        date = row["event_ts_utc"].date()
        for period in [
            ("day", date),
            ("week", get_week_start(date)),
            ("all", first_date),
        ]:
            periods[period].append(row)

    actual = collect_sorted_rows(data_quality.approx_coverage_counts(spark, events_dir))

    assert [row[:3] for row in actual] == sorted(
        (*period, len(rows)) for period, rows in periods.items()
    )
    for row in actual:
        rows = periods[row[:2]]
        failed_rows = [record for record in rows if record["status"] == "failed"]
        count_inputs = [
            (rows, "transfer_id"),
            (rows, "site_id"),
            (failed_rows, "site_id"),
        ]
        exact_counts = [
            len({record[name] for record in records} - {None})
            for records, name in count_inputs
        ]
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.03)
