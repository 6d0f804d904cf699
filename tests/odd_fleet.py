"""A small test fleet dominated by edge cases. All data, including the malformed text, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

from ferrywatch.sources.landed import EXTRACT_KINDS
from tests.support import (
    timestamp_at,
    change,
    daily,
    make_deployment,
    make_event,
    landed,
    make_rule_result,
)

# IDs that collide with the fleet-level labels, need quoting in CSV, or sort differently in UTF-16.
SITES = [
    "A",
    "a",
    "A ",
    " B",
    "",
    "FLEET",
    "ALL",
    'q"uote,d',
    "two\nlines",
    "cr\rlf\r\n",
    "#x\\",
    "～",
    "\U0001f6a2",
]
RULES = ["R-1", "R-2", "R-10", "r-1", "", "R-3,R-4", "Ω"]
STATUSES = ["success"] * 40 + ["failed"] * 3 + ["FAILED", "failed ", ""]
REASONS = ["timeout", " Timeout ", "REJECTED", "\ttab", "ÜBER", "", "  ", None]
HOURS = [0, 0, 6, 13, 13, 23.5]

# A Wednesday to a Friday, spanning the end of the reference period and New Year; no site reports on day 24.
DAYS = [offset for offset in range(2, 68) if offset != 24]

MALFORMED_VALUES = [
    *["1.0", "+1", " 1", "1 ", "--1", "-", "٣", "1" * 19, "-0", "007"],
    *["2025-02-29", "2024-02-29", "2025-1-05", "2025-13-01", "20251103", "2025-11-03 "],
    *[
        "2025-11-03T24:00:00Z",
        "2025-11-03T10:00:60Z",
        "2025-11-03T10:00:00",
        "2025-11-03 10:00:00Z",
    ],
    *[
        "2025-11-03T10:00:00+18:00",
        "2025-11-03T10:00:00-18:01",
        "2025-11-03T10:00:00+05:60",
        "2025-11-03T10:00:00z",
    ],
]
MALFORMED_LINE_TEMPLATES = ['{}"', '"{}', "{},", ",{}", '{} "x"', " ", "{}\r"]


def generate_edge_case_fleet(seed: int = 7) -> dict[str, list[dict]]:
    """Generate records for all seven source tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "transfer_daily": _inject_nulls_and_duplicates(rng, _generate_daily_rows(rng)),
        "transfer_events": _inject_nulls_and_duplicates(rng, _generate_events(rng)),
        "quality_results": _inject_nulls_and_duplicates(
            rng, _generate_rule_results(rng)
        ),
        "change_log": _inject_nulls_and_duplicates(rng, _generate_changes(rng)),
        "site_deployments": _generate_deployments(rng),
        "daily_updates": _generate_updates(rng),
    }
    return tables | {"extract_files": _generate_extract_files(rng, tables)}


def _inject_nulls(rng: random.Random, record: dict, keep: tuple[str, ...] = ()) -> dict:
    return {
        name: None if name not in keep and rng.random() < 0.02 else value
        for name, value in record.items()
    }


def _inject_nulls_and_duplicates(
    rng: random.Random, records: list[dict], keep: tuple[str, ...] = ()
) -> list[dict]:
    """Set random values to null (except in ``keep`` columns), duplicate some rows and randomize the order."""
    records = [_inject_nulls(rng, record, keep) for record in records]
    records += rng.choices(records, k=len(records) // 15)
    return rng.sample(records, len(records))


def _generate_timestamp(rng: random.Random, offset: int) -> datetime:
    """Return a timestamp within a microsecond of one of ``HOURS``, so ties and boundary cases are common."""
    return timestamp_at(offset, rng.choice(HOURS), rng.choice([0, 0, 0, -1, 1]))


def _generate_daily_row(rng: random.Random, site: str, offset: int) -> dict:
    cycle_day = (offset + 5 * SITES.index(site)) % 23
    received = rng.choice([400] if cycle_day in (3, 4) else [800, 1_000, 1_000, 1_600])
    delivered = received - rng.randint(0, 8) - (60 if cycle_day in (3, 4, 5) else 0)
    valid = delivered - rng.randint(0, 8) - (70 if cycle_day in (10, 11) else 0)
    p95 = rng.randint(295, 305) * (3 if cycle_day in (5, 16, 17) else 1) + (
        offset**2 // 9 if site == "a" else 0
    )
    p95 += 60 if site == "A" and offset >= 35 else 0
    metrics = [received, delivered, valid, p95]
    if rng.random() < 0.06:
        metrics = [rng.choice([0, -1, 5, metric]) for metric in metrics]
    return daily(site, offset, *metrics, workflow=rng.choice(["main"] * 5 + ["lab"]))


def _generate_daily_rows(rng: random.Random) -> list[dict]:
    rows = []
    for site in SITES:
        first_offset = rng.choice([0, 0, 0, 30])
        last_offset = rng.choice([99, 99, 99, 50])
        for offset in DAYS:
            if first_offset <= offset <= last_offset and not (
                site == " B" and 14 <= offset < 21
            ):
                rows += [
                    _generate_daily_row(rng, site, offset)
                    for _ in range(rng.choice([0] + [1] * 12 + [2]))
                ]
    rows += [daily("idle", offset, 0, 0, 0, 0) for offset in DAYS[::2]]
    rows += [daily("blank", offset, None, None, None, None) for offset in DAYS[-3:]]
    rows += [
        daily("backwards", offset, -100, 50, -50, rng.choice([-9, -10, -16]))
        for offset in DAYS[-20:]
    ]
    return [*rows, daily("undated", None)]


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for site in [*SITES, "orphan"]:
        for offset in range(70):
            for _ in range(rng.choice([0, 1, 2, 3])):
                event_ts = _generate_timestamp(rng, offset)
                batch_id = rng.choice([len(rows), -len(rows), len(rows) << 40])
                for _ in range(rng.choice([1] * 8 + [2, 3])):
                    ingestion_delay = timedelta(
                        hours=rng.choice([-1, 0, 1, 24, 240]),
                        microseconds=rng.choice([0, 1]),
                    )
                    overrides = {
                        "transfer_id": batch_id % 50_000_000 - 1_000,
                        "record_count": rng.choice([0, 300, 310, 900]),
                        "latency_seconds": rng.choice(
                            [0, -1, 1, *range(90, 130), 5_000]
                        ),
                        "retry_reason": rng.choice(REASONS),
                        "error_text": rng.choice([None] * 9 + ["größe\nbroke"]),
                        "ingested_ts_utc": event_ts + ingestion_delay,
                    }
                    retries = rng.choice([0] * 30 + [1] * 5 + [2, 3, -1])
                    rows.append(
                        make_event(
                            site, event_ts, rng.choice(STATUSES), retries, **overrides
                        )
                    )
    return rows


def _generate_rule_results(rng: random.Random) -> list[dict]:
    failed_counts = [0, 0, 2, 5, 10, 11, 11, 90, -1]
    evaluated_counts = [1_000] * 9 + [0, 7]
    return [
        make_rule_result(
            site,
            offset,
            rule_id,
            rng.choice(failed_counts),
            rng.choice(evaluated_counts),
        )
        for site in [*SITES, "unlisted"]
        for offset in range(66)
        for rule_id in rng.choices(RULES, k=rng.choice([0, 2, 3, 4]))
    ]


def _generate_changes(rng: random.Random) -> list[dict]:
    releases = [
        change(f"rel-{n % 7}", "FLEET", _generate_timestamp(rng, rng.choice(DAYS)))
        for n in range(9)
    ]
    site_changes = [
        change(
            f"tweak-{n}",
            rng.choice(SITES),
            _generate_timestamp(rng, rng.choice(DAYS)),
            environment,
        )
        for n, environment in enumerate(["production", "Production", "staging"] * 25)
    ]
    return [
        *releases,
        *site_changes,
        change(None, "FLEET", timestamp_at(8)),
        change("unsent", "FLEET", None),
    ]


def _generate_deployments(rng: random.Random) -> list[dict]:
    ids = rng.sample(range(10_000), 700)
    rows = []
    for index, deployment_id in enumerate(ids):
        kind = rng.choice(["rollout", "rollback", "redeploy"])
        candidate_parent_id = rng.choice(
            [ids[index - 1]] * 6 + [rng.choice(ids), deployment_id, -5]
        )
        parent_id = (
            ids[index - 1]
            if 600 < index < 680
            else None if kind == "rollout" or index == 600 else candidate_parent_id
        )
        deployed_ts = _generate_timestamp(rng, rng.randrange(8, 70))
        change_id = f"rel-{rng.randrange(9)}"
        row = make_deployment(
            deployment_id, rng.choice(SITES), deployed_ts, kind, parent_id, change_id
        )
        rows.append(
            _inject_nulls(
                rng, row, keep=("deployment_id", "deploy_kind", "follows_deployment_id")
            )
        )
    cyclic_deployments = [
        make_deployment(
            20_000 + n, "A", timestamp_at(9), "redeploy", 20_000 + (n + 1) % 3
        )
        for n in range(5)
    ]
    return rows + cyclic_deployments


def _generate_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "loaded_ts_utc": timestamp_at(rng.choice([20, 58, 59, 59, 70]), 0),
        }
        | _generate_daily_row(
            rng, rng.choice(SITES[:8]), rng.choice([*range(72), 60, 61, 62])
        )
        for update_id in rng.sample(range(1_000), 250)
    ]
    high_latency_updates = [
        {"update_id": 1_000 + offset, "loaded_ts_utc": timestamp_at(71)}
        | daily("A", offset, p95=900)
        for offset in range(30, 68)
    ]
    new_site_update = {"update_id": 2_000, "loaded_ts_utc": timestamp_at(71)} | daily(
        "new", 69
    )
    return _inject_nulls_and_duplicates(
        rng,
        [*rows, *high_latency_updates, new_site_update],
        keep=("update_id", "loaded_ts_utc"),
    )


def _format_csv_value(rng: random.Random, value: object) -> str:
    if rng.random() < 0.02:
        return rng.choice(MALFORMED_VALUES)
    if isinstance(value, datetime):
        tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
        return value.astimezone(tz).isoformat(timespec="seconds").replace("+00:00", "Z")
    return "" if value is None else str(value)


def _generate_csv_text(
    rng: random.Random, columns: list[str], records: list[dict]
) -> str:
    header = rng.sample(columns, len(columns) - rng.choice([0, 0, 0, 1]))
    header += rng.choice([[], [], ["note"], [header[0]], [header[0].upper()]])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="\n",
    )
    writer.writerow(header)
    writer.writerows(
        [_format_csv_value(rng, record.get(name)) for name in header]
        for record in records
    )
    header_line, *data_lines = buffer.getvalue().split("\n")
    lines = [
        (
            rng.choice(MALFORMED_LINE_TEMPLATES).format(line)
            if rng.random() < 0.05
            else line
        )
        for line in data_lines
    ]
    return rng.choice(["", "", "\ufeff", "\n"]) + rng.choice(
        ["\n", "\r\n", "\n\n"]
    ).join([header_line, *lines])


def _generate_extract_files(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    file_ids = iter(rng.sample(range(1_000), 1_000))
    files = [
        landed(next(file_ids), "invoices", "a,b\n1,2\n3,4"),
        landed(next(file_ids), "Daily", None),
    ]
    for kind in EXTRACT_KINDS:
        columns, records = kind.schema.fieldNames(), tables[kind.source.name]
        csv_texts = [
            _generate_csv_text(rng, columns, records[start::20]) for start in range(20)
        ]
        csv_texts += [None, "", "\ufeff", ",".join(columns), f'"{columns[0]}\nx']
        for text in csv_texts:
            files.append(
                landed(
                    next(file_ids),
                    kind.name,
                    text,
                    f"part-{rng.randrange(30)}.csv",
                    rng.randrange(2),
                )
            )
    return files
