"""Exact quantiles of groups that are too large to hold in memory.

All functions operate on a histogram: each row holds a value and its frequency in ``weight``.
Histograms are built with a regular aggregation, which distributes a hot key across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.operators.relational import skew_aware_join

# Bins per natural-log unit of the value; around a median of 1, a bin is 0.01% wide.
_BINS_PER_LOG_UNIT = 20_000


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``last_rank``, the position of a value's last occurrence in its group, and ``group_size``."""
    ordered_window = Window.partitionBy(*keys).orderBy(value_column)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "last_rank": F.sum("weight").over(cumulative_window),
            "group_size": F.sum("weight").over(group_window),
        }
    )


def nearest_rank(value_column: str, percentile: int) -> Column:
    """Aggregate a ranked histogram to the value at rank ceiling(percentile * n / 100)."""
    reaches_percentile = F.col("last_rank") * 100 >= F.col("group_size") * percentile
    return F.min(F.when(reaches_percentile, F.col(value_column)))


def compute_median_by_bins(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``group_size`` and the ``lowest``, ``median`` and ``highest`` of ``value`` for groups of any size.

    The first pass counts values in narrow log-scale bins and finds the bins containing the first,
    middle and last ranks. The second pass ranks only the values in those bins.
    """
    value = F.col("value")
    group_size = F.col("group_size")
    binned = histogram.withColumn(
        "slice", F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    )
    ranked_bins = with_ranks(
        binned.groupBy(*keys, "slice").agg(F.sum("weight").alias("weight")),
        keys,
        "slice",
    )
    contains_min_or_max = (F.col("ranks_before") == 0) | (
        F.col("last_rank") == group_size
    )
    contains_median = group_size.between(
        F.col("ranks_before") * 2, F.col("last_rank") * 2
    )
    candidate_bins = (
        ranked_bins.withColumn("ranks_before", F.col("last_rank") - F.col("weight"))
        .filter(contains_min_or_max | contains_median)
        .select(*keys, "slice", "ranks_before", "group_size")
    )

    bin_window = Window.partitionBy(*keys, "slice").orderBy("value")
    doubled_rank = F.col("last_rank") * 2
    lower_median = F.min(F.when(doubled_rank >= group_size, value))
    upper_median = F.min(F.when(doubled_rank > group_size, value))
    return (
        skew_aware_join(binned, candidate_bins, [*keys, "slice"], "inner")
        .groupBy(*keys, "slice", "ranks_before", "group_size", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "last_rank", F.col("ranks_before") + F.sum("weight").over(bin_window)
        )
        .groupBy(*keys, "group_size")
        .agg(
            F.min(value).alias("lowest"),
            ((lower_median + upper_median) / 2).alias("median"),
            F.max(value).alias("highest"),
        )
    )
