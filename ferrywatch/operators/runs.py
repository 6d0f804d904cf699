"""Gaps-and-islands operators: find runs of consecutive days and merge overlapping or nearby intervals.

Both expect input that is pre-aggregated to at most a few rows per group and day, so window size is
bounded by the number of calendar days, not by a site's data volume.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.functions.logic import holds


def with_run_start(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``start_date``, the first date in each row's run of consecutive days."""
    date_window = Window.partitionBy(*keys).orderBy("event_date")
    is_consecutive = holds(
        F.datediff("event_date", F.lag("event_date").over(date_window)) == 1
    )
    return df.withColumn(
        "start_date", F.when(~is_consecutive, F.col("event_date"))
    ).withColumn("start_date", F.max("start_date").over(date_window))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    is_separate: Callable[[Column, Column], Column],
    *aggs: Column,
) -> DataFrame:
    """Merge overlapping or nearby intervals within each group and apply ``aggs`` to each merged interval.

    ``is_separate(earlier_end, later_start)`` returns whether a gap keeps two intervals separate. Merging
    is associative, so stored results can be merged again with new intervals in any order.
    """
    start_window = Window.partitionBy(*keys).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = previous_max_end.isNull() | is_separate(
        previous_max_end, F.col(start_col)
    )
    return (
        spans.withColumn("_opening", F.when(starts_new_span, F.col(start_col)))
        .withColumn("_merged_start", F.max("_opening").over(start_window))
        .groupBy(*keys, F.col("_merged_start").alias(start_col))
        .agg(F.max(end_col).alias(end_col), *aggs)
    )
