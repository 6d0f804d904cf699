"""Tests for rounding, date and display functions against Python's arithmetic and formatting."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ferrywatch.functions import dates, display
from ferrywatch.functions.arithmetic import percent, percent_change, round_half_even
from tests.support import collect_sorted_rows


def evaluate(spark, *expressions) -> tuple:
    (row,) = collect_sorted_rows(
        spark.range(1).select(
            *[expr.alias(f"c{i}") for i, expr in enumerate(expressions)]
        )
    )
    return row


def test_round_half_even_matches_scaled_python_rounding(spark):
    ties = spark.range(-20_000, 20_001).select((F.col("id") * 5 / 1_000).alias("value"))

    for value, rounded in ties.select("value", round_half_even("value", 2)).collect():
        assert rounded == round(value * 100) / 100
    assert evaluate(
        spark, *[round_half_even(F.lit(x), 2) for x in (0.125, 1.015, 98.845)]
    ) == (0.12, 1.01, 98.84)


def test_rounding_never_returns_negative_zero(spark):
    (rounded_change,) = evaluate(spark, percent_change(F.lit(99_999), F.lit(100_000)))

    assert (rounded_change, math.copysign(1, rounded_change)) == (0, 1)


@pytest.mark.parametrize("ansi", [True, False])
def test_division_by_zero_returns_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})

    assert evaluate(
        spark, percent(F.lit(5), F.lit(0), 2), percent_change(F.lit(5), F.lit(0))
    ) == (None, None)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_date_functions_use_utc_in_any_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    before_epoch = F.timestamp_micros(F.lit(-1))
    epoch = F.timestamp_micros(F.lit(0))

    assert evaluate(
        spark,
        dates.utc_date(before_epoch),
        dates.utc_hour(before_epoch),
        dates.utc_date(epoch),
        dates.utc_hour(epoch),
        dates.seconds_between(before_epoch, epoch),
        dates.utc_midnight(F.lit(date(2025, 3, 9))),
    ) == (
        date(1969, 12, 31),
        23,
        date(1970, 1, 1),
        0,
        1,
        datetime(2025, 3, 9, tzinfo=timezone.utc),
    )


def test_week_start_is_monday_across_year_boundary(spark):
    days = [date(2025, 12, 29), date(2026, 1, 4), date(2026, 1, 5)]

    assert evaluate(spark, *[dates.week_start(F.lit(day)) for day in days]) == (
        days[0],
        days[0],
        days[2],
    )


def test_format_percent_matches_python_formatting(spark):
    values = spark.range(-3_000, 130_000, 5).select((F.col("id") / 100).alias("value"))
    formatted = values.select(
        "value",
        display.format_percent("value"),
        display.format_percent("value", signed=True),
    )

    for value, plain, signed in formatted.collect():
        assert (plain, signed) == (f"{value:.1f}%", f"{value:+.1f}%")


def test_formats_counts_seconds_and_nulls(spark):
    null_value = F.lit(None).cast("double")

    assert evaluate(
        spark,
        display.format_count(F.lit(-9_007_199_254_740_993)),
        display.format_seconds(F.lit(411.5)),
        display.format_seconds(F.lit(-1.5)),
        display.format_percent(F.lit(-0.02)),
        display.format_percent(null_value, signed=True),
        display.format_seconds(null_value),
    ) == ("-9,007,199,254,740,993", "411s", "-1s", "-0.0%", "n/a", "n/a")


def test_formats_weeks_and_lists(spark):
    formatted_lists = [
        display.format_list(F.slice(F.lit(["a", "b", "c"]), 1, size))
        for size in range(4)
    ]

    assert evaluate(spark, *formatted_lists) == ("", "a", "a and b", "a, b and c")
    assert evaluate(spark, display.format_week(F.lit(date(2020, 12, 28)))) == (
        "Dec 28–Jan 3, 2021",
    )
