"""Render the stakeholder report as rows of text and build the time series for its trend chart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import (
    DELIVERY,
    INCIDENT_KEY,
    KPI_COLUMNS,
    LATENCY,
    SITE_DAY_KEY,
    VALID,
)
from ferrywatch.functions.display import (
    format_day,
    format_template,
    format_list,
    format_percent,
    format_seconds,
    format_date_range,
)
from ferrywatch.functions.logic import holds, explode_records, all_not_null
from ferrywatch.operators.incidents import flagged_dimensions
from ferrywatch.operators.relational import skew_aware_join, with_row_numbers, union_all

# Report lines in output order. A name in braces is a placeholder for that section's data lines.
REPORT_TEMPLATE = [
    "# Transfer scorecard",
    "",
    "{week}",
    "",
    "Figures in parentheses are the site's own medians over the whole history.",
    "",
    "| Site | Received | Change on last week | Delivered | Valid | Slowest daily p95 | Failed / retried | Status |",
    "|---|--:|--:|--:|--:|--:|--:|---|",
    "{site}",
    "",
    "{fleet}",
    "",
    "## Incidents",
    "",
    "An incident is a run of flagged days at one site. Volume alone never flags a day.",
    "",
    "{incident}",
]


def _detail_phrase_exprs() -> list[Column]:
    """Return one description expression per incident finding, null when its flag is not set."""
    rule_ids = F.col("breaching_rule_ids")
    all_prefix = F.when(
        F.col("batches_retried") == F.col("batches_total"), "all "
    ).otherwise("")
    delivery_text = format_template(
        "delivery fell to {} (baseline {})",
        format_percent("min_delivery_pct"),
        format_percent(DELIVERY.baseline),
    )
    validity_text = format_template(
        "valid rate fell to {} (baseline {})",
        format_percent("min_valid_pct"),
        format_percent(VALID.baseline),
    )
    latency_text = format_template(
        "worst daily p95 {} (baseline {})",
        format_seconds("worst_p95_seconds"),
        format_seconds(LATENCY.baseline),
    )
    retry_text = F.when(
        F.col("batches_failed") > 0,
        format_template("{} failed batches", "batches_failed"),
    ).otherwise(
        format_template(
            "{}{} batches in the window retried, none failed",
            all_prefix,
            "batches_retried",
        )
    )
    return [
        F.when(F.col("flag_delivery"), delivery_text),
        F.when(F.col("flag_valid"), validity_text),
        F.when(
            rule_ids != "",
            format_template(
                "rules {} breached", F.replace(rule_ids, F.lit(","), F.lit(", "))
            ),
        ),
        F.when(F.col("flag_latency"), latency_text),
        F.when(F.col("flag_retry"), retry_text),
    ]


def build_incident_digest(evidence: DataFrame, *extra_columns: str) -> DataFrame:
    """Describe each incident's date range, dimensions, findings and recovery, passing through ``extra_columns``."""
    recovery_text = F.coalesce(
        format_template("Recovered {}.", format_day("recovered_date")),
        F.lit("Ongoing at window end."),
    )
    return evidence.select(
        *INCIDENT_KEY,
        "days",
        format_date_range("start_date", "end_date").alias("span"),
        format_list(flagged_dimensions()).alias("dimension_label"),
        F.concat_ws("; ", *_detail_phrase_exprs()).alias("details"),
        recovery_text.alias("recovery"),
        *extra_columns,
    )


def _data_line(section: str, line: Column) -> dict[str, Column]:
    return {
        "place": F.lit(REPORT_TEMPLATE.index(f"{{{section}}}")),
        "section": F.lit(section),
        "line": line,
    }


def render_report_lines(
    formatted_scorecard: DataFrame, fleet_summary: DataFrame, incident_digest: DataFrame
) -> DataFrame:
    """Return the Markdown report's lines in order. ``section`` is null for static template lines."""
    static_lines = [
        {
            "place": F.lit(position),
            "section": F.lit(None).cast("string"),
            "line": F.lit(line),
        }
        for position, line in enumerate(REPORT_TEMPLATE)
        if not line.startswith("{")
    ]
    week_line = _data_line("week", format_template("**Week of {}**", "week_label"))
    base_df = fleet_summary.select(
        explode_records(
            [*static_lines, week_line, _data_line("fleet", F.col("fleet_line"))]
        )
    )

    site_line = format_template(
        "| {} |", F.concat_ws(" | ", *formatted_scorecard.columns)
    )
    incident_line = format_template(
        "- **{}, {}** ({}, {} days): {}. {}",
        "site_id",
        "span",
        "dimension_label",
        "days",
        "details",
        "recovery",
    )
    site_lines_df = formatted_scorecard.withColumns(_data_line("site", site_line))
    incident_lines_df = incident_digest.withColumns(
        _data_line("incident", incident_line)
    )
    return (
        union_all([base_df, site_lines_df, incident_lines_df])
        .orderBy("place", "start_date", "site_id")
        .select("section", "line")
    )


def number_data_lines(report_lines: DataFrame) -> DataFrame:
    """Filter the checkpointed output of ``render_report_lines`` to data lines and add ``line_no``."""
    return with_row_numbers(report_lines.filter(all_not_null("section")), "line_no")


def kpi_trend_series(daily_rates: DataFrame, flagged_site_days: DataFrame) -> DataFrame:
    """Unpivot the three daily KPIs and flag the days when the row's site, or any site, had an incident."""
    flagged_df = flagged_site_days.select(
        *SITE_DAY_KEY, F.lit(True).alias("in_incident")
    )
    # At most one row per calendar day, so it is safe to broadcast at any scale.
    incident_dates_df = F.broadcast(
        flagged_df.select("event_date")
        .distinct()
        .withColumn("in_any_incident", F.lit(True))
    )
    unpivoted_kpis = explode_records(
        {"metric": F.lit(name), "value": F.col(name).cast("double")}
        for name in KPI_COLUMNS
    )
    return (
        skew_aware_join(
            daily_rates.filter(all_not_null(*SITE_DAY_KEY)), flagged_df, SITE_DAY_KEY
        )
        .join(incident_dates_df, "event_date", "left")
        .select(
            "site_id",
            "event_date",
            unpivoted_kpis,
            holds("in_incident").alias("in_incident"),
            holds("in_any_incident").alias("in_any_incident"),
        )
    )
