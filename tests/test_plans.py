"""Physical plan checks that verify the jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch import Extracts, HealthModel, streaming
from ferrywatch.operators import attribution, drilldown
from ferrywatch.operators.relational import broadcast_if_small
from ferrywatch.queries import get_query_catalog
from ferrywatch.sources.landed import EVENT_FILES, get_current_files, parse_lines
from ferrywatch.sources.schemas import DAILY, DEPLOYMENTS, EVENTS, QUALITY
from tests.support import (
    timestamp_at,
    daily,
    make_deployment,
    make_event,
    get_executed_plan,
    make_source_df,
    make_rule_result,
    sample_dir,
)

# Simulate cluster-scale data with a few thousand rows: disable auto-broadcast and lower the skew threshold to a few kB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


def execute_and_get_plan(df: DataFrame) -> str:
    df.toArrow()
    return get_executed_plan(df)


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": 2_000})


@pytest.fixture(scope="module")
def lopsided(spark) -> HealthModel:
    """Return a skewed model in which one site-day holds nearly all rows of every table."""
    records = {
        DAILY: daily("hot", 0),
        EVENTS: make_event("hot", timestamp_at(0), "failed"),
        QUALITY: make_rule_result("hot", 0, "R-1", 1),
        DEPLOYMENTS: make_deployment(1, "hot", timestamp_at(0)),
    }

    def build_skewed_table(source) -> DataFrame:
        template = (
            make_source_df(spark, source, [records[source]])
            .select(F.struct("*"))
            .scalar()
        )
        df = (
            spark.range(40_000, numPartitions=8)
            .select("id", template.alias("row"))
            .select("id", "row.*")
        )
        site = F.when(F.col("id") % 1_000 == 0, F.col("id").cast("string")).otherwise(
            F.col("site_id")
        )
        unique_columns = {
            name: F.col("id")
            for name in ("records_received", "deployment_id")
            if name in source.columns
        }
        return df.withColumns({"site_id": site, **unique_columns}).drop("id")

    return HealthModel(Extracts(build_skewed_table))


@pytest.mark.parametrize(
    ("build", "joins"),
    [
        pytest.param(lambda model: model.core, 2, id="core"),
        pytest.param(lambda model: model.weekly, 2, id="weekly"),
        pytest.param(
            lambda model: drilldown.profile_incident_rules(
                model.incident_days, model.rule_mart
            ),
            1,
            id="rules",
        ),
        pytest.param(
            lambda model: attribution.deployment_attribution(
                model.incident_days, model.extracts.deployments
            ),
            1,
            id="deployments",
        ),
    ],
)
def test_raw_row_joins_split_skewed_partitions(settings, lopsided, build, joins):
    settings(LARGE_DATA_CONF)

    assert execute_and_get_plan(build(lopsided)).count("Join(skew=true)") == joins


def test_incident_windows_push_down_event_filters_and_skip_quality_results(spark):
    plan = execute_and_get_plan(
        get_query_catalog()["incident_windows"](spark, sample_dir("sf0.001"))
    )

    (events_scan,) = find_table_scans(plan, "transfer_events")
    assert "Or(EqualTo(status,failed),GreaterThanOrEqual(retry_count,2))" in events_scan
    assert events_scan.endswith(
        "struct<event_ts_utc:timestamp,site_id:string,status:string,retry_count:bigint>"
    )
    assert not find_table_scans(plan, "quality_results")


@pytest.mark.parametrize(
    "name",
    [
        "site_day_core",
        "site_scorecard",
        "change_correlation",
        "deployment_attribution",
        "threshold_sweep",
        "check_event_and_rule_sources",
        "source_freshness",
        "true_weekly_p95",
        "approx_latency_percentiles",
        "approx_coverage_counts",
    ],
)
def test_events_table_is_scanned_once_with_error_text_pruned(spark, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    (events_scan,) = find_table_scans(
        execute_and_get_plan(get_query_catalog()[name](spark, sample_dir("sf0.001"))),
        "transfer_events",
    )

    assert "error_text" not in events_scan


@pytest.mark.parametrize(
    "name",
    [
        "site_scorecard",
        "site_scorecard_display",
        "complete_week_scorecard",
        "fleet_summary",
    ],
)
def test_scorecard_week_filters_are_pushed_down(spark, name):
    plan = execute_and_get_plan(get_query_catalog()[name](spark, sample_dir("sf0.001")))

    assert (
        "GreaterThanOrEqual(event_date,2025-12-29), LessThan(event_date,2026-01-05)"
        in plan
    )
    assert len(find_table_scans(plan, "transfer_events")) == (name != "fleet_summary")
    for events_scan in find_table_scans(plan, "transfer_events"):
        assert re.search(
            r"GreaterThanOrEqual\(event_ts_utc,2025-12-2.*LessThan\(event_ts_utc,2026-01-0",
            events_scan,
        )


def test_failure_hours_are_pre_aggregated_before_shuffle_or_join(spark):
    plan = execute_and_get_plan(
        get_query_catalog()["incident_failure_hours"](spark, sample_dir("sf0.001"))
    ).splitlines()

    (scan_index,) = [
        index
        for index, line in enumerate(plan)
        if find_table_scans(line, "transfer_events") and "retry_count" not in line
    ]

    assert "partial_count" in next(
        line
        for line in reversed(plan[:scan_index])
        if re.search("Aggregate|Exchange|Join", line)
    )


def test_level_shifts_have_no_sort_window_or_shuffle_after_explode(spark, odd_dir):
    plan = execute_and_get_plan(get_query_catalog()["kpi_level_shifts"](spark, odd_dir))

    assert not re.search(r"\b(Sort|Window|Exchange) ", plan[: plan.rindex("Generate")])


def test_file_audit_scans_csv_text_once(spark):
    plan = execute_and_get_plan(
        get_query_catalog()["extract_file_audit"](spark, sample_dir("sf0.001"))
    )

    assert (
        sum("csv_text" in scan for scan in find_table_scans(plan, "extract_files")) == 1
    )


def test_landed_file_text_is_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    files = HealthModel.from_folder(spark, sample_dir("sf0.001")).extracts.landed_files

    assert not re.search(
        r"\bExchange",
        execute_and_get_plan(parse_lines(get_current_files(files), EVENT_FILES)),
    )


def test_broadcast_if_small_respects_row_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_join_plan(row_limit: int) -> str:
        return execute_and_get_plan(
            spark.range(99).join(broadcast_if_small(spark.range(10), row_limit), "id")
        )

    assert "Broadcast" in get_join_plan(10) and "Broadcast" not in get_join_plan(9)


def test_micro_batches_are_merged_with_adaptive_execution(spark, tmp_path):
    plans = []

    class PlanCapturingStream(streaming.BatchMartStream):
        def apply(self, batch_id: int, batch_df: DataFrame) -> None:
            plans.append(execute_and_get_plan(batch_df.groupBy("site_id").count()))

    PlanCapturingStream(spark, str(tmp_path)).catch_up(sample_dir("sf0.001"))

    assert ["AQEShuffleRead" in plan for plan in plans] == [True]
