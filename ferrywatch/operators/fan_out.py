"""Guards against join fan-out, which would duplicate daily rows and silently inflate every KPI."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.functions.arithmetic import sum_or_zero
from ferrywatch.functions.display import format_template
from ferrywatch.functions.logic import explode_records, all_not_null
from ferrywatch.operators.relational import skew_aware_join, union_all


class FanOutError(RuntimeError):
    """Joining a mart would change, or has changed, the number of daily rows."""


def join_marts(
    daily: DataFrame, marts: Mapping[str, DataFrame], skip_fan_out_check: bool = False
) -> DataFrame:
    """Left-join the named marts on site-day, failing the job as soon as a daily row has multiple matches.

    The marts are joined to each other first, reusing the partitioning from their aggregation, so the daily
    rows are shuffled only once. Set ``skip_fan_out_check`` for marts known to have unique join keys, such
    as any aggregate by site-day.
    """

    def join_to_daily(mart_dfs: Iterable[DataFrame]) -> DataFrame:
        return skew_aware_join(
            daily,
            reduce(
                lambda left, right: left.join(right, SITE_DAY_KEY, "full"), mart_dfs
            ),
            SITE_DAY_KEY,
        )

    if skip_fan_out_check:
        return join_to_daily(marts.values())
    match_count = F.count("*").over(Window.partitionBy(*SITE_DAY_KEY))
    marker_columns = {name: f"_repeated_in_{index}" for index, name in enumerate(marts)}
    joined = join_to_daily(
        mart.withColumn(marker_columns[name], F.when(match_count > 1, name))
        for name, mart in marts.items()
    )

    fan_out_mart = F.coalesce(*marker_columns.values())
    assertion = F.assert_true(
        fan_out_mart.isNull(),
        format_template(
            "join fan-out: the {} repeats {} at {}", fan_out_mart, *SITE_DAY_KEY
        ),
    )
    return joined.filter(assertion.isNull()).drop(*marker_columns.values())


def build_fan_out_report(daily: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Report how many rows joining each named mart would produce, using key counts instead of running the join."""
    key_dfs = [daily.select(*SITE_DAY_KEY, F.lit(0).alias("side"))]
    key_dfs += [
        mart.filter(all_not_null(*SITE_DAY_KEY)).select(
            *SITE_DAY_KEY, F.lit(side).alias("side")
        )
        for side, mart in enumerate(marts.values(), start=1)
    ]
    counts = F.array(
        *[F.count_if(F.col("side") == side) for side in range(len(key_dfs))]
    )
    key_counts = union_all(key_dfs).groupBy(*SITE_DAY_KEY).agg(counts.alias("counts"))

    daily_row_count = F.col("counts")[0]
    mart_stats = []
    for side, name in enumerate(marts, start=1):
        match_count = F.col("counts")[side]
        mart_stats.append(
            {
                "mart": F.lit(name),
                "daily_rows": sum_or_zero(daily_row_count),
                "joined_rows": sum_or_zero(
                    daily_row_count * F.greatest(match_count, F.lit(1))
                ),
                "multiplied_rows": sum_or_zero(
                    F.when(match_count > 1, daily_row_count)
                ),
            }
        )
    verdict = F.when(F.col("joined_rows") == F.col("daily_rows"), "OK").otherwise(
        "ABORT"
    )
    return key_counts.agg(explode_records(mart_stats)).withColumn("verdict", verdict)


def raise_on_fan_out(report_rows: Iterable[Row]) -> None:
    """Raise ``FanOutError`` if any ``build_fan_out_report`` row shows that its mart would multiply daily rows."""
    if failures := [row for row in report_rows if row.verdict == "ABORT"]:
        messages = [
            f"{row.mart} would turn {row.daily_rows} daily rows into {row.joined_rows}"
            for row in failures
        ]
        raise FanOutError("; ".join(messages))
