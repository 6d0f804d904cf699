"""Tests for the marts, core table and weekly rollup against hand-computed expected values."""

import pytest

from ferrywatch import Thresholds
from ferrywatch.columns import FLAG_COLUMNS, SITE_DAY_KEY
from ferrywatch.operators.core import (
    flag_entity_days,
    build_core_with_fan_out_check,
    site_day_core,
)
from ferrywatch.operators.fan_out import FanOutError, build_fan_out_report
from ferrywatch.queries.data_quality import guard_join_fan_out
from ferrywatch.sources.schemas import CORE_SCHEMA, WEEKLY_SCHEMA
from tests.support import (
    timestamp_at,
    daily,
    day,
    make_event,
    make_health_model,
    collect_single_row,
    collect_sorted_rows,
    make_rule_result,
    make_constant_daily_rows,
    collect_sorted_values,
)


def test_batch_mart_counts_exact_statuses_per_utc_day(spark):
    events = [
        make_event("A", timestamp_at(0, 0), "failed", retries=3, duration_seconds=900),
        make_event(
            "A", timestamp_at(1, 0, micros=-1), "FAILED", retries=1, transfer_id=None
        ),
        make_event("A", timestamp_at(1, 0), retries=None, duration_seconds=None),
        make_event(None, timestamp_at(0)),
        make_event("A", None),
    ]

    assert collect_sorted_rows(
        make_health_model(spark, transfer_events=events).batch_mart
    ) == [
        (day(0), "A", 1, 1, 2, 3, 900),
        (day(1), "A", 1, 0, 0, None, None),
    ]


def test_rule_summary_breaks_ties_by_id_and_compares_rounded_rates(spark):
    results = [
        *[
            make_rule_result("tied", 0, rule_id, 50)
            for rule_id in ("R-2", "R-10", "R-10", None)
        ],
        make_rule_result("tied", 0, "R-1", 11),
        make_rule_result("rounds down", 0, "R-1", 10_004, evaluated=1_000_000),
        make_rule_result("rounds down", 0, "R-0", None),
        make_rule_result("no rate", 0, "R-1", 5, evaluated=0),
    ]

    assert collect_sorted_rows(
        make_health_model(spark, quality_results=results).rule_days.drop("event_date")
    ) == [
        ("no rate", None, 0, None, ""),
        ("rounds down", 1.0, 0, "R-1", ""),
        ("tied", 5.0, 5, "R-10", "R-1,R-10,R-2"),
    ]


BORDERLINE_DAYS = [
    *make_constant_daily_rows("A", range(10, 20)),
    daily("A", 0, delivered=9_700),
    daily("A", 1, delivered=9_699),
    daily("A", 2, delivered=10_000, valid=9_800),
    daily("A", 3, delivered=10_000, valid=9_799),
    daily("A", 4, p95=450),
    daily("A", 5, p95=451),
    daily("A", 6, received=100, delivered=99),
]
BORDERLINE_BATCHES = [
    make_event("A", timestamp_at(10), retries=1),
    make_event("A", timestamp_at(11), retries=2),
    make_event("A", timestamp_at(12), "failed"),
]


def test_flags_are_set_only_when_thresholds_are_breached(spark):
    model = make_health_model(
        spark,
        transfer_daily=BORDERLINE_DAYS,
        transfer_events=BORDERLINE_BATCHES,
        quality_results=[make_rule_result("A", 13, "R-1", 900)],
    )

    for flags_df in (model.core, model.judged_rows, model.site_days):
        assert collect_sorted_rows(
            flags_df.filter("any_flag"), "event_date", *FLAG_COLUMNS
        ) == [
            (day(1), True, False, False, False),
            (day(3), False, True, False, False),
            (day(5), False, False, True, False),
            (day(11), False, False, False, True),
            (day(12), False, False, False, True),
        ]


def test_thresholds_are_configurable(spark):
    thresholds = Thresholds(
        delivery_drop_pp=1, valid_drop_pp=5, latency_ratio=1.2, retry_alert=1
    )
    model = make_health_model(
        spark,
        thresholds,
        transfer_daily=BORDERLINE_DAYS,
        transfer_events=BORDERLINE_BATCHES,
    )

    for flags_df in (model.core, model.site_days):
        assert collect_sorted_values(flags_df.filter("any_flag"), "event_date") == [
            day(n) for n in (0, 1, 4, 5, 10, 11, 12)
        ]


def test_thresholds_reject_zero_retry_alert():
    with pytest.raises(ValueError, match="retry_alert"):
        Thresholds(retry_alert=0)


def test_baselines_are_exact_medians_of_all_rows(spark):
    rows = [
        daily("A", 0, p95=410),
        daily("A", None, p95=413),
        daily("A", 1, 0, 0, p95=None),
        daily(None, 0, p95=1),
    ]

    assert collect_sorted_rows(
        make_health_model(spark, transfer_daily=rows).baselines
    ) == [("A", 99.0, 100.0, 411.5)]


def test_core_preserves_daily_rows_exactly(spark):
    model = make_health_model(
        spark,
        transfer_daily=[daily("A", 0), daily("A", 0), daily("A", 1), daily(None, None)],
        transfer_events=[
            make_event("A", timestamp_at(0)),
            make_event("A", timestamp_at(5), "failed"),
        ],
        quality_results=[
            make_rule_result("A", 0, "R-1", 1),
            make_rule_result(None, None, "R-1", 900),
        ],
    )

    assert model.core.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CORE_SCHEMA
    ]
    assert collect_sorted_rows(
        model.core,
        *SITE_DAY_KEY,
        "batches_total",
        "dq_breaching_rule_ids",
        "baseline_p95_s",
        "any_flag",
    ) == [
        (day(0), "A", 1, "", 300.0, False),
        (day(0), "A", 1, "", 300.0, False),
        (day(1), "A", None, None, 300.0, False),
        (None, None, None, None, None, False),
    ]


def test_core_raises_on_join_fan_out(spark):
    model = make_health_model(
        spark,
        transfer_daily=[daily("A", 0)],
        transfer_events=[
            make_event("A", timestamp_at(0)),
            make_event("B", timestamp_at(0)),
        ],
    )
    daily_df = model.extracts.daily
    duplicated_mart = model.batch_mart.union(model.batch_mart)

    with pytest.raises(
        Exception, match="join fan-out: the batch mart repeats 2025-11-03 at A"
    ):
        site_day_core(daily_df, duplicated_mart, model.rule_days).count()
    verdicts = build_fan_out_report(
        daily_df, {"sound": model.batch_mart, "doubled": duplicated_mart}
    ).collect()
    with pytest.raises(FanOutError, match="doubled would turn 1 daily rows into 2"):
        build_core_with_fan_out_check(
            daily_df, {"doubled": duplicated_mart, "rules": model.rule_days}, verdicts
        )
    assert (
        build_core_with_fan_out_check(
            daily_df, {"sound": model.batch_mart, "rules": model.rule_days}, verdicts
        ).count()
        == 1
    )
    assert (
        site_day_core(
            daily_df, duplicated_mart.filter("site_id = 'B'"), model.rule_days
        ).count()
        == 1
    )


def test_fan_out_guard_aborts_build_and_reports_all_marts(spark, odd_dir, caplog):
    report = guard_join_fan_out(spark, odd_dir)

    assert [
        verdict for _, verdict in collect_sorted_rows(report, "mart", "verdict")
    ] == ["OK", "OK", "ABORT"]
    assert caplog.text.count("Refused to build the core: rule_quality would turn") == 1


def test_each_workflow_is_compared_to_its_own_baseline(spark):
    rows = [
        *make_constant_daily_rows("A", range(5)),
        *make_constant_daily_rows("A", range(3), p95=900, workflow="lab"),
    ]
    model = make_health_model(spark, transfer_daily=rows)

    def count_flagged_rows(*entity_columns):
        return (
            flag_entity_days(model.extracts.daily, model.troubled_days, entity_columns)
            .filter("any_flag")
            .count()
        )

    assert (
        count_flagged_rows("site_id"),
        count_flagged_rows("site_id", "workflow"),
    ) == (3, 0)


def test_weekly_rates_are_ratios_of_sums(spark):
    rows = [
        daily("A", 0, 9_000, 9_000, p95=306),
        daily("A", 6, 1_000, 500, 250, p95=309),
    ]
    weekly = make_health_model(
        spark,
        transfer_daily=rows,
        transfer_events=[make_event("A", timestamp_at(0), retries=1)],
    ).weekly

    assert weekly.dtypes == [
        (field.name, field.dataType.simpleString()) for field in WEEKLY_SCHEMA
    ]
    assert list(collect_single_row(weekly).values())[2:] == [
        10_000,
        9_500,
        9_250,
        None,
        False,
        95.0,
        97.37,
        309,
        307.5,
        0,
        1,
        1,
    ]


def test_volume_swing_uses_rounded_change_from_previous_reported_week(spark):
    received = {0: 100_000, 7: 115_040, 21: 80_000, 28: 0, 35: 500}
    weekly = make_health_model(
        spark,
        transfer_daily=[daily("A", offset, n, n) for offset, n in received.items()],
    ).weekly

    assert collect_sorted_rows(
        weekly, "week_start", "wow_received_pct", "flag_volume_swing"
    ) == [
        (day(0), None, False),
        (day(7), 15.0, False),
        (day(21), -30.5, True),
        (day(28), -100.0, True),
        (day(35), None, False),
    ]
