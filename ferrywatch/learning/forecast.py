"""Forecast each site's daily volume from its day-of-week seasonality and recent level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_KEY, SITE_DAY_KEY
from ferrywatch.operators.incidents import latest_reported_date
from ferrywatch.operators.volume import site_day_volumes

HORIZON_DAYS = 7
LEVEL_DAYS = 21


def backtest_volume(
    daily: DataFrame, horizon_days: int = HORIZON_DAYS, level_days: int = LEVEL_DAYS
) -> DataFrame:
    """Hold out the last ``horizon_days`` and return their forecast and actual volumes.

    The forecast is the site's median volume for that weekday, scaled by the median ratio of volume to
    weekday median over the last ``level_days`` of training data. Medians make the model robust to outages,
    and days without volume are excluded from training. All sites are fitted in a single shuffle of site-days.
    """
    volumes = site_day_volumes(daily)
    age_days = F.datediff(latest_reported_date(volumes), "event_date")
    is_training = F.col("age") >= horizon_days
    site_window = Window.partitionBy(*SITE_KEY)
    weekday_window = Window.partitionBy(*SITE_KEY, F.weekday("event_date"))
    recent_ratio = F.when(
        F.col("age") < horizon_days + level_days, F.col("known") / F.col("usual")
    )
    forecast = F.coalesce("usual", "overall", F.lit(0.0)) * F.coalesce(
        "level", F.lit(1.0)
    )
    return (
        volumes.withColumn("age", age_days)
        .withColumn(
            "known",
            F.when(
                is_training & (F.col("records_received") > 0), F.col("records_received")
            ),
        )
        .withColumns(
            {
                "has_history": F.bool_or(is_training).over(site_window),
                "overall": F.median("known").over(site_window),
            }
        )
        .withColumn("usual", F.median("known").over(weekday_window))
        .withColumn("level", F.median(recent_ratio).over(site_window))
        .filter(F.col("has_history") & ~is_training)
        .select(
            *SITE_DAY_KEY,
            F.col("records_received").alias("actual_received"),
            forecast.alias("forecast_received")
        )
    )
