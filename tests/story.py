"""Test scenario covering four sites over four weeks, each with one incident of a different type."""

from tests.support import (
    timestamp_at,
    change,
    daily,
    make_event,
    make_rule_result,
    make_constant_daily_rows,
)

_DAY_OFFSETS = set(range(28))

SCENARIO_TABLES = {
    "transfer_daily": [
        *make_constant_daily_rows("outage", _DAY_OFFSETS - {9, 10, 16}),
        daily("outage", 9, 5_000, 4_750, p95=744),
        daily("outage", 10, 5_000, 4_800, p95=700),
        daily("outage", 16, 13_000, 12_870),
        *[
            daily("bad-data", offset, delivered=9_899 + offset % 3)
            for offset in _DAY_OFFSETS - {13, 14}
        ],
        daily("bad-data", 13, delivered=9_800, valid=8_820),
        daily("bad-data", 14, delivered=9_800, valid=8_900),
        *make_constant_daily_rows("slow", _DAY_OFFSETS - {26, 27}),
        *make_constant_daily_rows("slow", [26, 27], p95=1_200),
        *make_constant_daily_rows("blip", _DAY_OFFSETS),
    ],
    "transfer_events": [
        make_event("outage", timestamp_at(9, 13), "failed", retries=3),
        make_event("outage", timestamp_at(10, 13), "failed", retries=3),
        make_event("outage", timestamp_at(10, 13.5)),
        make_event("outage", timestamp_at(10, 20), "failed"),
        make_event("slow", timestamp_at(26), retries=2),
        make_event("slow", timestamp_at(27), retries=2),
        make_event("blip", timestamp_at(4), retries=2),
        make_event("blip", timestamp_at(4)),
    ],
    "quality_results": [
        make_rule_result("bad-data", 0, "R-1", 2),
        make_rule_result("bad-data", 1, "R-1", 3),
        make_rule_result("bad-data", 13, "R-1", 60),
        make_rule_result("bad-data", 14, "R-1", 60),
        make_rule_result("bad-data", 14, "R-3", 70),
        make_rule_result("slow", 26, "R-1", 11),
    ],
    "change_log": [
        change("release-1", "FLEET", timestamp_at(9, 14)),
        change("release-2", "FLEET", timestamp_at(13, 1)),
        change("mapping-1", "bad-data", timestamp_at(13, 16)),
        change("trial-1", "slow", timestamp_at(26), environment="staging"),
    ],
}
