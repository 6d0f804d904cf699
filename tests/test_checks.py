"""Test that valid data passes all sixteen checks and that each check detects the violation it targets."""

import pytest
from pyspark.sql import functions as F

from ferrywatch import HealthModel, OutputFolder, validate
from ferrywatch.operators.checks import check_models, check_sources
from ferrywatch.plans.rebuild import CORE, WEEKLY
from ferrywatch.plans.validate import ValidationFailed, write_checked_models
from tests.support import (
    timestamp_at,
    daily,
    make_event,
    make_health_model,
    make_rule_result,
    write_extracts,
)


def make_valid_fleet(days: int = 7) -> dict[str, list[dict]]:
    keys = [(site, offset) for site in "AB" for offset in range(days)]
    return {
        "transfer_daily": [
            daily(site, offset, received=9_900 * (offset + 1)) for site, offset in keys
        ],
        "transfer_events": [
            make_event(site, timestamp_at(offset)) for site, offset in keys
        ],
        "quality_results": [
            make_rule_result(site, offset, "R-1", 1) for site, offset in keys
        ],
    }


def make_fleet_with_overrides(table: str, **overrides) -> dict[str, list[dict]]:
    fleet = make_valid_fleet()
    fleet[table][0] |= overrides
    return fleet


def make_fleet_with_extra_record(table: str, record: dict) -> dict[str, list[dict]]:
    fleet = make_valid_fleet()
    fleet[table].append(record)
    return fleet


def failures(results_df) -> dict[int, int]:
    return {
        row.check_id: row.violations
        for row in results_df.collect()
        if row.status == "FAIL"
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> tuple[str, str]:
    input_dir = write_extracts(tmp_path_factory.mktemp("sound"), **make_valid_fleet())
    output_dir = str(tmp_path_factory.mktemp("models"))
    write_checked_models(
        HealthModel.from_folder(spark, input_dir),
        OutputFolder(spark, output_dir),
        "csv",
    )
    return input_dir, output_dir


def test_valid_data_passes_all_checks(spark, built):
    result = validate(spark, *built)

    assert [(check.check_id, check.status) for check in result.checks] == [
        (n, "PASS") for n in range(1, 17)
    ]
    result.raise_on_failure()


@pytest.mark.parametrize(
    ("fleet", "expected"),
    [
        (make_fleet_with_extra_record("transfer_daily", daily("A", 0)), {1: 1, 2: 1}),
        ({table: rows[1:] for table, rows in make_valid_fleet().items()}, {2: 1}),
        (make_valid_fleet(days=6), {3: 2}),
        (make_fleet_with_overrides("transfer_daily", records_valid=99_999), {4: 1}),
        (make_fleet_with_overrides("transfer_daily", records_valid=None), {4: 1, 5: 1}),
        (make_fleet_with_overrides("transfer_daily", p95_latency_seconds=0), {6: 1}),
        (make_fleet_with_overrides("transfer_events", site_id="a"), {7: 2}),
        (make_fleet_with_overrides("transfer_events", status="failed "), {8: 1}),
        (make_fleet_with_overrides("transfer_events", retry_count=-1), {9: 1}),
        (
            make_fleet_with_extra_record(
                "quality_results", make_rule_result("C", 0, "R-1", 1_001)
            ),
            {10: 1},
        ),
        (make_fleet_with_overrides("quality_results", site_id="C"), {11: 1}),
    ],
)
def test_invalid_source_fails_expected_checks(spark, fleet, expected):
    extracts = make_health_model(spark, **fleet).extracts

    assert (
        failures(check_sources(extracts.daily, extracts.events, extracts.quality))
        == expected
    )


@pytest.mark.parametrize(
    ("model", "damage", "expected"),
    [
        (CORE, lambda df: df.union(df.filter("site_id = 'A'")), {12: 7, 14: 1, 15: 1}),
        (CORE, lambda df: df.withColumn("valid_rate_pct", F.lit(100.01)), {13: 14}),
        (WEEKLY, lambda df: df.union(df), {14: 2}),
        (WEEKLY, lambda df: df.filter("site_id = 'A'"), {14: 2, 15: 1, 16: 1}),
        (
            WEEKLY,
            lambda df: df.withColumn("records_valid", F.col("records_valid") + 1),
            {15: 2},
        ),
        (WEEKLY, lambda df: df.withColumn("delivery_rate_pct", F.lit(37.04)), {16: 2}),
    ],
)
def test_corrupted_model_fails_expected_checks(spark, built, model, damage, expected):
    input_dir, output_dir = built
    models = {
        name: OutputFolder(spark, output_dir).read(name) for name in (CORE, WEEKLY)
    }
    models[model] = damage(models[model])
    daily_df = HealthModel.from_folder(spark, input_dir).extracts.daily

    assert failures(check_models(daily_df, models[CORE], models[WEEKLY])) == expected


def test_skips_only_checks_for_missing_models(spark, built, tmp_path):
    input_dir, output_dir = built

    def get_skipped_check_ids() -> list[int]:
        result = validate(spark, input_dir, str(tmp_path))
        assert result.passed
        return [
            check.check_id
            for check in result.checks
            if check.status == "SKIP" and check.violations is None
        ]

    assert get_skipped_check_ids() == [12, 13, 14, 15, 16]
    OutputFolder(spark, str(tmp_path)).write(
        CORE, OutputFolder(spark, output_dir).read(CORE)
    )
    assert get_skipped_check_ids() == [14, 15, 16]


def test_validation_error_describes_impact_of_failed_checks(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "in", **make_fleet_with_overrides("transfer_events", retry_count=-1)
    )

    with pytest.raises(
        ValidationFailed,
        match=r"1 of 11 checks failed, 5 skipped\n.*not_negative.*Retry rates",
    ):
        validate(spark, input_dir, str(tmp_path / "out")).raise_on_failure()
