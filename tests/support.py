"""Test helpers for building small source tables and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ferrywatch import Extracts, HealthModel, Thresholds
from ferrywatch.sources.schemas import SOURCES, SourceTable

MONDAY = date(2025, 11, 3)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int | None) -> date | None:
    """Return the date ``offset`` days after ``MONDAY``."""
    return None if offset is None else MONDAY + timedelta(days=offset)


def timestamp_at(
    offset: int | None, hour: float = 12, micros: int = 0
) -> datetime | None:
    """Return a UTC timestamp on ``day(offset)``."""
    if offset is None:
        return None
    midnight = datetime(MONDAY.year, MONDAY.month, MONDAY.day, tzinfo=timezone.utc)
    return midnight + timedelta(days=offset, hours=hour, microseconds=micros)


def daily(
    site, offset, received=10_000, delivered=9_900, valid=None, p95=300, **overrides
) -> dict:
    """Build a daily row. By default, 99% of records are delivered and all delivered records are valid."""
    return {
        "event_date": day(offset),
        "site_id": site,
        "workflow": "main",
        "records_received": received,
        "records_delivered": delivered,
        "records_valid": delivered if valid is None else valid,
        "p95_latency_seconds": p95,
        "bytes_per_record": 1_000,
    } | overrides


def make_constant_daily_rows(site, offsets: Iterable[int], **metrics) -> list[dict]:
    """Build one daily row per day offset, all with the same metrics."""
    return [daily(site, offset, **metrics) for offset in offsets]


def update(update_id, load_offset, site, offset, **metrics) -> dict:
    """Build a daily update row loaded on ``day(load_offset)``."""
    return {"update_id": update_id, "loaded_ts_utc": timestamp_at(load_offset)} | daily(
        site, offset, **metrics
    )


def make_event(site, instant, status="success", retries=0, **overrides) -> dict:
    """Build a batch event, with no ingestion delay by default."""
    return {
        "transfer_id": 1,
        "event_ts_utc": instant,
        "site_id": site,
        "status": status,
        "retry_count": retries,
        "duration_seconds": 60,
        "record_count": 100,
        "latency_seconds": 100,
        "ingested_ts_utc": instant,
    } | overrides


def make_rule_result(site, offset, rule_id, failed, evaluated=1_000) -> dict:
    """Build a data quality rule result."""
    return {
        "event_date": day(offset),
        "site_id": site,
        "rule_id": rule_id,
        "records_evaluated": evaluated,
        "records_failed": failed,
    }


def change(change_id, scope, instant, environment="production") -> dict:
    """Build a change log entry."""
    return {
        "change_ts_utc": instant,
        "change_id": change_id,
        "scope": scope,
        "environment": environment,
    }


def make_deployment(
    deployment_id, site, instant, kind="rollout", follows=None, change_id="c"
) -> dict:
    """Build a deployment record."""
    return {
        "deployment_id": deployment_id,
        "change_id": change_id,
        "site_id": site,
        "deployed_ts_utc": instant,
        "deploy_kind": kind,
        "follows_deployment_id": follows,
    }


def landed(file_id, kind, text, name=None, offset=0) -> dict:
    """Build a landed file record."""
    return {
        "file_id": file_id,
        "file_name": name or f"file-{file_id}.csv",
        "extract_kind": kind,
        "landed_ts_utc": timestamp_at(offset),
        "csv_text": text,
    }


def make_arrow_table(source: SourceTable, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the source's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(source.schema))


def make_source_df(
    spark: SparkSession, source: SourceTable, records: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from the records using the source's schema."""
    return spark.createDataFrame(make_arrow_table(source, records), source.schema)


def make_health_model(
    spark: SparkSession, thresholds: Thresholds | None = None, **tables: list[dict]
) -> HealthModel:
    """Build a ``HealthModel`` from records keyed by table name. Omitted tables are empty."""
    extracts = Extracts(
        lambda source: make_source_df(spark, source, tables.get(source.name, []))
    )
    return HealthModel(extracts, thresholds or Thresholds())


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            make_arrow_table(source, tables.get(source.name, [])),
            folder / f"{source.name}.parquet",
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for source in SOURCES:
        path = Path(folder) / f"{source.name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(source.name)
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls last. Timestamps keep their time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order, nulls last."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def collect_single_row(df: DataFrame) -> dict:
    """Return the DataFrame's only row as a dict."""
    (row,) = df.toArrow().to_pylist()
    return row


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan, excluding the initial plans replaced by adaptive query execution."""
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
        if initial_plan_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture the block's task metrics using a temporary event log. The yielded list is populated on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.io.File(log_dir).toURI(),
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "log").read_bytes().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                tasks.append(metrics)


def count_rows_read(tasks: Iterable[dict]) -> int:
    """Count the input rows read by the tasks captured with ``task_metrics``."""
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


@contextmanager
def shuffle_writes(spark: SparkSession) -> Iterator[Counter]:
    """Measure the block's shuffle write ``rows`` and ``bytes``. The yielded counter is populated on exit."""
    totals = Counter()
    with task_metrics(spark) as tasks:
        yield totals
    for metrics in (task["Shuffle Write Metrics"] for task in tasks):
        totals.update(
            rows=metrics["Shuffle Records Written"],
            bytes=metrics["Shuffle Bytes Written"],
        )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles use a tolerance to allow for summation order."""
    actual, expected = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]
