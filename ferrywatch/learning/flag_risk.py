"""Predict the probability that a currently healthy site is flagged the next day."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ferrywatch.columns import DELIVERY, LATENCY, SITE_DAY_KEY, VALID
from ferrywatch.functions.dates import site_date_window
from ferrywatch.sources.workspace import checkpoint

TRAINING_END = date(2025, 12, 15)
LABEL_COLUMN = "flagged_next_day"


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model over the risk features."""

    intercept: float
    weights: Mapping[str, float]

    def risk(self) -> Column:
        """Return the predicted probability for a row from ``build_risk_examples``."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def _risk_features() -> dict[str, Column]:
    """Build per-site features as of the end of each day, clipped to [-1, 1] with nulls filled as 0."""
    date_window = site_date_window()
    cumulative_window = date_window.rangeBetween(Window.unboundedPreceding, 0)

    def retry_share(window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum("batches_retried").over(window), F.sum("batches_total").over(window)
        )

    flagged = F.col("any_flag").cast("double")
    features = {
        "retried_today": F.col("batches_retried"),
        "retry_share_today": F.try_divide("batches_retried", "batches_total"),
        "retry_share_three_days": retry_share(date_window.rangeBetween(-2, 0)),
        "retry_share_so_far": retry_share(cumulative_window),
        "flagged_share_week": F.avg(flagged).over(date_window.rangeBetween(-6, 0)),
        "flagged_share_so_far": F.avg(flagged).over(cumulative_window),
        "delivery_slip": (F.col(DELIVERY.baseline) - F.col(DELIVERY.column)) / 2,
        "valid_slip": (F.col(VALID.baseline) - F.col(VALID.column)) / 2,
        "latency_creep": F.try_divide(LATENCY.column, LATENCY.baseline) - 1,
    }
    return {
        name: F.greatest(
            F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(feature, F.lit(0.0)))
        )
        for name, feature in features.items()
    }


def build_risk_examples(site_days: DataFrame) -> DataFrame:
    """Build features and next-day labels for unflagged site-days that have data for the following day.

    ``site_days`` must have been evaluated with the full batch mart, since single retries are the main predictor.
    """
    date_window = site_date_window()
    has_next_day = F.lead("event_date").over(date_window) == F.date_add("event_date", 1)
    features = _risk_features()
    return (
        site_days.withColumns(
            {
                LABEL_COLUMN: F.when(
                    has_next_day, F.lead("any_flag").over(date_window)
                ),
                **features,
            }
        )
        .filter(~F.col("any_flag") & F.isnotnull(LABEL_COLUMN))
        .select(*SITE_DAY_KEY, LABEL_COLUMN, *features)
    )


def fit_risk_model(examples: DataFrame) -> RiskModel:
    """Fit the logistic regression, falling back to the smoothed base rate if either class is missing."""
    positive_count, negative_count = examples.agg(
        F.count_if(LABEL_COLUMN), F.count_if(~F.col(LABEL_COLUMN))
    ).first()
    if not (positive_count and negative_count):
        return RiskModel(math.log((positive_count + 1) / (negative_count + 1)), {})
    feature_cols = [
        name for name in examples.columns if name not in (*SITE_DAY_KEY, LABEL_COLUMN)
    ]
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        vectors.withColumn("label", F.col(LABEL_COLUMN).cast("double"))
    )
    return RiskModel(
        model.intercept,
        dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
    )


def predict_next_day_flag_risk(
    site_days: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on the examples before ``training_end`` and score those on or after it."""
    examples = checkpoint(build_risk_examples(site_days))
    is_training = F.col("event_date") < training_end
    model = fit_risk_model(examples.filter(is_training))
    return examples.filter(~is_training).select(
        *SITE_DAY_KEY, LABEL_COLUMN, model.risk().alias("risk")
    )
