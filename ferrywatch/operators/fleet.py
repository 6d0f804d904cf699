"""Fleet-level analysis: site reliability, fleet-wide anomalies and error signatures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.columns import FLAG_COLUMNS, SITE_KEY
from ferrywatch.functions.arithmetic import percent
from ferrywatch.functions.kpis import batch_failed
from ferrywatch.functions.logic import explode_records
from ferrywatch.operators.incidents import DIMENSIONS
from ferrywatch.operators.runs import with_run_start

FLEET_WIDE_SIGMAS = 4.0
NO_MESSAGE = "(no message)"


def site_reliability(site_days: DataFrame) -> DataFrame:
    """Compute each site's percentage of healthy days, incident frequency and incident duration."""
    with_day_counts = site_days.withColumn(
        "days_reported", F.count("*").over(Window.partitionBy(*SITE_KEY))
    )
    runs = with_run_start(with_day_counts, [*SITE_KEY, "any_flag"]).groupBy(
        *SITE_KEY, "days_reported", "any_flag", "start_date"
    )
    incident_days = F.when(F.col("any_flag"), F.col("count")).otherwise(0)
    healthy_days = F.col("days_reported") - F.col("days_flagged")
    return (
        runs.count()
        .groupBy(*SITE_KEY, "days_reported")
        .agg(
            F.sum(incident_days).alias("days_flagged"),
            F.count_if("any_flag").alias("incidents"),
            F.max(incident_days).alias("longest_incident_days"),
        )
        .withColumns(
            {
                "healthy_pct": percent(healthy_days, "days_reported"),
                "mean_incident_days": F.try_divide("days_flagged", "incidents"),
                "healthy_days_per_incident": F.try_divide(healthy_days, "incidents"),
            }
        )
    )


def detect_fleet_wide_days(
    site_days: DataFrame, sigmas: float = FLEET_WIDE_SIGMAS
) -> DataFrame:
    """Compare the flagged site count per date and dimension with the count expected at the median flag rate.

    If sites failed independently, the count would be roughly Poisson, with a standard deviation of the square
    root of the expected count. An excess of more than ``sigmas`` standard deviations suggests a shared cause.
    """
    daily_counts = site_days.groupBy("event_date").agg(
        F.count("*").alias("sites_reporting"),
        *[F.count_if(flag).alias(flag) for flag in FLAG_COLUMNS]
    )
    per_dimension = explode_records(
        {"dimension": F.lit(name), "sites_flagged": flag}
        for flag, name in DIMENSIONS.items()
    )
    # Each window partition holds only one row per calendar day.
    median_flag_rate = F.median(F.col("sites_flagged") / F.col("sites_reporting")).over(
        Window.partitionBy("dimension")
    )
    z_score = (F.col("sites_flagged") - F.col("sites_expected")) / F.sqrt(
        F.greatest("sites_expected", F.lit(1.0))
    )
    return (
        daily_counts.select("event_date", per_dimension, "sites_reporting")
        .withColumn("sites_expected", median_flag_rate * F.col("sites_reporting"))
        .withColumns({"excess_sigmas": z_score, "fleet_wide": z_score > sigmas})
    )


def group_failures_by_signature(events: DataFrame) -> DataFrame:
    """Group failed batches by error signature, with the number of affected sites and the time range.

    A signature is the full error message with numbers masked and lines deduplicated, so that
    step numbers and stack trace depth do not split one error into several groups.
    """
    lines = F.split(F.regexp_replace("error_text", "[0-9]+", "#"), r"[\r\n]+")
    message = F.array_join(
        F.array_except(F.transform(lines, lambda line: F.trim(line)), F.lit([""])),
        " | ",
    )
    return (
        events.filter(batch_failed())
        .withColumn("message", message)
        .groupBy(
            F.when(F.col("message") != "", F.col("message"))
            .otherwise(NO_MESSAGE)
            .alias("signature")
        )
        .agg(
            F.count("*").alias("batches_failed"),
            F.count_distinct("site_id").alias("sites"),
            F.min("event_ts_utc").alias("first_seen_ts"),
            F.max("event_ts_utc").alias("last_seen_ts"),
        )
    )
