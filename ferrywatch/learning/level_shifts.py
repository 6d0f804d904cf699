"""Change point detection for sustained KPI level shifts that are too small to raise a flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import KPIS, LATENCY, SITE_KEY, Kpi
from ferrywatch.functions.logic import explode_records

MIN_SEGMENT_DAYS = 7
MIN_SCORE = 8.0
# Number of most recent readings whose mean must be closer to the new level than to the old one.
CONFIRMATION_DAYS = 3
# Minimum reduction in residual sum of squares (RSS) of the step fit over a linear trend, in units of variance.
STEP_TO_TREND_RATIO = 4.0

# Winsorize each series at its third-lowest and third-highest readings.
_CLIP_RANK = 3
_SERIES_KEY = [*SITE_KEY, "metric"]


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row. Spark may re-evaluate a plain projection for each array element."""
    return df.select("*", explode_records([columns]))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _build_clipped_series(site_days: DataFrame) -> DataFrame:
    """Build one row per site and KPI with its valid, winsorized ``readings`` in date order and an out-of-range count.

    A site has at most one row per calendar day, so a series fits in one row regardless of fleet size.
    """

    def build_series(kpi: Kpi) -> dict[str, Column]:
        def is_in_range(day: Column) -> Column:
            return (
                day[kpi.column] > 0
                if kpi is LATENCY
                else day[kpi.column].between(0, 100)
            )

        valid_days = F.filter("days", is_in_range)
        # Scaling by 100 makes every KPI a whole number, so sums are exact and ties break deterministically.
        return {
            "metric": F.lit(kpi.name),
            "up_is_worse": F.lit(kpi.higher_is_worse),
            "impossible_days": F.size(
                F.filter("days", lambda day: ~is_in_range(day))
            ).cast("long"),
            "dates": valid_days["event_date"],
            "raw": F.transform(
                valid_days[kpi.column], lambda value: F.rint(value * 100)
            ),
        }

    days = F.sort_array(
        F.collect_list(F.struct("event_date", *[kpi.column for kpi in KPIS]))
    )
    sites = (
        site_days.filter(~F.col("any_flag")).groupBy(*SITE_KEY).agg(days.alias("days"))
    )
    low, high = (
        F.get(F.sort_array("raw", ascending), _CLIP_RANK - 1)
        for ascending in (True, False)
    )
    series_with_bounds = _with_columns_evaluated_once(
        sites.select(*SITE_KEY, explode_records(map(build_series, KPIS))),
        low=low,
        high=high,
    )
    return _with_columns_evaluated_once(
        series_with_bounds,
        readings=F.transform(
            "raw", lambda value: F.greatest(F.least(value, "high"), "low")
        ),
        times=F.transform(
            "dates", lambda date: F.datediff(date, F.get("dates", 0)).cast("double")
        ),
    )


def detect_level_shifts(
    site_days: DataFrame, min_days: int = MIN_SEGMENT_DAYS, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the best change point per site and KPI over unflagged days, if it marks a sustained level shift.

    All candidate dates are evaluated in one pass using running sums and scored with a two-sample t-statistic.
    Taking the maximum over many candidates inflates the score, hence the high threshold. The step must
    also fit better than a linear trend, and the most recent days must still be at the new level.
    """
    x = F.col("readings")
    t = F.col("times")
    n_days = F.size("readings")

    def dot(left: Column, right: Column) -> Column:
        return _array_sum(F.zip_with(left, right, lambda a, b: a * b))

    def centered_dot(left: Column, right: Column) -> Column:
        return dot(left, right) - _array_sum(left) * (_array_sum(right) / n_days)

    def fit_step(split: Column) -> tuple[Column, Column, Column, Column]:
        """Return the means before and after a split, the residual sum of squares and the pooled variance."""
        sum_before = split["sum_before"]
        sum_after = F.col("total") - split["sum_before"]
        mean_before = sum_before / split["days_before"]
        mean_after = sum_after / (n_days - split["days_before"])
        step_rss = F.col("squares") - sum_before * mean_before - sum_after * mean_after
        # Floor the variance at one rounding unit (a hundredth) so that it is nonzero for a constant series.
        return (
            mean_before,
            mean_after,
            step_rss,
            F.greatest(step_rss / (n_days - 2), F.lit(1.0)),
        )

    def make_state(days_before: Column, sum_before: Column, best: Column) -> Column:
        return F.struct(
            days_before.alias("days_before"),
            sum_before.alias("sum_before"),
            best.alias("best"),
        )

    def evaluate_split(state: Column, reading: Column) -> Column:
        days_before = state["days_before"]
        sum_before = state["sum_before"]
        mean_before, mean_after, _, variance = fit_step(state)
        score = F.abs(mean_after - mean_before) / F.sqrt(
            variance / days_before + variance / (n_days - days_before)
        )
        candidate = F.struct(
            score.alias("score"),
            days_before.alias("days_before"),
            sum_before.alias("sum_before"),
        )
        has_min_days = F.least(days_before, n_days - days_before) >= max(min_days, 1)
        return make_state(
            days_before + 1,
            sum_before + reading,
            F.greatest(state["best"], F.when(has_min_days, candidate)),
        )

    initial_state = make_state(
        F.lit(0),
        F.lit(0.0),
        F.lit(None).cast("struct<score:double,days_before:int,sum_before:double>"),
    )
    series_with_sums = _with_columns_evaluated_once(
        _build_clipped_series(site_days), total=_array_sum(x), squares=dot(x, x)
    )
    best_splits = _with_columns_evaluated_once(
        series_with_sums, best=F.aggregate(x, initial_state, evaluate_split)["best"]
    )

    mean_before, mean_after, step_rss, variance = fit_step(F.col("best"))
    trend_rss = centered_dot(x, x) - F.try_divide(
        centered_dot(x, t) * centered_dot(x, t), centered_dot(t, t)
    )
    recent_mean = _array_sum(F.slice(F.reverse(x), 1, CONFIRMATION_DAYS)) / F.least(
        n_days, F.lit(CONFIRMATION_DAYS)
    )
    is_step = trend_rss - step_rss >= STEP_TO_TREND_RATIO * variance
    is_sustained = F.abs(recent_mean - mean_after) < F.abs(recent_mean - mean_before)
    return best_splits.filter(
        F.when(F.col("best.score") >= min_score, is_step & is_sustained)
    ).select(
        *_SERIES_KEY,
        "best.score",
        F.get("dates", F.col("best.days_before")).alias("shift_date"),
        (mean_before / 100).alias("mean_before"),
        (mean_after / 100).alias("mean_after"),
        ((mean_after > mean_before) == F.col("up_is_worse")).alias("worsened"),
        "impossible_days",
    )
