"""Alert thresholds and baseline settings for site metrics."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for detecting material changes in site metrics.

    The first four flag a site-day. The last two are informational and never flag one.

    Attributes:
        delivery_drop_pp: maximum allowed drop in delivery rate below baseline, in percentage points.
        valid_drop_pp: maximum allowed drop in valid rate below baseline, in percentage points.
        latency_ratio: maximum allowed ratio of daily p95 latency to its baseline.
        retry_alert: retry count at which a single batch flags its site-day.
        volume_swing_pct: absolute week-over-week percent change in volume that counts as a swing.
        rule_breach_pct: failure rate above which a validation rule is in breach.
    """

    delivery_drop_pp: float = 2.0
    valid_drop_pp: float = 2.0
    latency_ratio: float = 1.5
    retry_alert: int = 2
    volume_swing_pct: float = 15.0
    rule_breach_pct: float = 1.0

    def __post_init__(self) -> None:
        if self.retry_alert < 1:
            raise ValueError(
                "retry_alert must be at least 1, or every batch would flag its day"
            )


DEFAULT_THRESHOLDS = Thresholds()

# Default end date (exclusive) of the reference period used for frozen baselines.
REFERENCE_PERIOD_END = date(2025, 12, 1)
