"""Shared column definitions: grain keys, KPIs and column groups."""

from dataclasses import dataclass

SITE_KEY = ["site_id"]
SITE_DAY_KEY = ["event_date", "site_id"]
SITE_WEEK_KEY = ["site_id", "week_start"]
INCIDENT_KEY = ["site_id", "start_date"]

# Record counts in funnel order.
VOLUME_COLUMNS = ["records_received", "records_delivered", "records_valid"]

# Sentinel values: the scope of a fleet-wide release, and the site id of the all-sites rollup row.
FLEET_SCOPE = "FLEET"
ALL_SITES = "ALL"


@dataclass(frozen=True)
class Kpi:
    """A daily metric compared against a per-site baseline, with its value, baseline and flag column names."""

    name: str
    column: str
    baseline: str
    flag: str
    higher_is_worse: bool = False


DELIVERY = Kpi(
    "delivery", "delivery_rate_pct", "baseline_delivery_pct", "flag_delivery"
)
VALID = Kpi("valid", "valid_rate_pct", "baseline_valid_pct", "flag_valid")
LATENCY = Kpi(
    "latency",
    "p95_latency_seconds",
    "baseline_p95_s",
    "flag_latency",
    higher_is_worse=True,
)

KPIS = [DELIVERY, VALID, LATENCY]
RATE_COLUMNS = [DELIVERY.column, VALID.column]
KPI_COLUMNS = [kpi.column for kpi in KPIS]
BASELINE_COLUMNS = [kpi.baseline for kpi in KPIS]
KPI_FLAG_COLUMNS = [kpi.flag for kpi in KPIS]
FLAG_COLUMNS = [*KPI_FLAG_COLUMNS, "flag_retry"]
