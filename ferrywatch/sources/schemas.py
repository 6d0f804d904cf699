"""Schema definitions for the source tables and stored models. All columns are nullable."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Extend ``schema`` with the new fields in ``other``. Shared columns must have the same type."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    for field in other:
        if column_types.get(field.name) not in (None, field.dataType.simpleString()):
            raise TypeError(
                f"column {field.name} was {column_types[field.name]} and now is {field.dataType.simpleString()}"
            )
    return StructType(
        [*schema, *(field for field in other if field.name not in column_types)]
    ).toNullable()


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table definition: its storage name, its schema and the columns that are optional for most jobs."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self.schema.fieldNames()

    @property
    def needed(self) -> list[str]:
        """The required columns, in schema order. An extract missing any of them is rejected."""
        return [name for name in self.columns if name not in self.optional]


# One row per site and UTC day: the source of truth for volume, delivery, validity and latency.
DAILY = SourceTable(
    "transfer_daily",
    build_schema(
        event_date=DATE,
        site_id=STRING,
        workflow=STRING,
        records_received=LONG,
        records_delivered=LONG,
        records_valid=LONG,
        p95_latency_seconds=LONG,
        bytes_per_record=LONG,
    ),
    optional=("workflow", "bytes_per_record"),
)

# The columns that a site reports for a batch; the rest are added during ingestion into the data lake.
REPORTED_EVENT_SCHEMA = build_schema(
    transfer_id=LONG,
    event_ts_utc=TIMESTAMP,
    site_id=STRING,
    status=STRING,
    retry_count=LONG,
    duration_seconds=LONG,
    record_count=LONG,
)

# One row per batch. Used for failure and retry metrics, never for volume.
EVENTS = SourceTable(
    "transfer_events",
    build_schema(
        REPORTED_EVENT_SCHEMA,
        latency_seconds=LONG,
        retry_reason=STRING,
        error_text=STRING,
        ingested_ts_utc=TIMESTAMP,
    ),
    optional=(
        "record_count",
        "latency_seconds",
        "retry_reason",
        "error_text",
        "ingested_ts_utc",
    ),
)

# One row per site, day and validation rule.
QUALITY = SourceTable(
    "quality_results",
    build_schema(
        event_date=DATE,
        site_id=STRING,
        rule_id=STRING,
        records_evaluated=LONG,
        records_failed=LONG,
    ),
)

# One row per change, scoped to a site or to the fleet.
CHANGES = SourceTable(
    "change_log",
    build_schema(
        change_ts_utc=TIMESTAMP,
        change_id=STRING,
        scope=STRING,
        change_type=STRING,
        description=STRING,
        environment=STRING,
    ),
    optional=("change_type", "description", "environment"),
)

# One row per deployment or rollback of a change at a site.
DEPLOYMENTS = SourceTable(
    "site_deployments",
    build_schema(
        deployment_id=LONG,
        change_id=STRING,
        site_id=STRING,
        deployed_ts_utc=TIMESTAMP,
        deploy_kind=STRING,
        follows_deployment_id=LONG,
    ),
)

# Late-arriving and restated daily rows that have not been applied yet.
_VERSION_SCHEMA = build_schema(update_id=LONG, loaded_ts_utc=TIMESTAMP)
UPDATES = SourceTable(
    "daily_updates", build_schema(_VERSION_SCHEMA, DAILY.schema), DAILY.optional
)

# One row per landed CSV file, with its full contents.
LANDED_FILES = SourceTable(
    "extract_files",
    build_schema(
        file_id=LONG,
        file_name=STRING,
        extract_kind=STRING,
        landed_ts_utc=TIMESTAMP,
        csv_text=STRING,
    ),
)

SOURCES = [DAILY, EVENTS, QUALITY, CHANGES, DEPLOYMENTS, UPDATES, LANDED_FILES]

# Schemas of the models that are also persisted as stored tables.
SITE_DAY_SCHEMA = build_schema(event_date=DATE, site_id=STRING)
VOLUME_SCHEMA = build_schema(
    records_received=LONG, records_delivered=LONG, records_valid=LONG
)
RATE_SCHEMA = build_schema(delivery_rate_pct=DOUBLE, valid_rate_pct=DOUBLE)
KPI_FLAG_SCHEMA = build_schema(
    flag_delivery=BOOLEAN, flag_valid=BOOLEAN, flag_latency=BOOLEAN
)

_BATCH_METRICS_SCHEMA = build_schema(
    batches_total=LONG,
    batches_failed=LONG,
    batches_retried=LONG,
    max_retry_count=LONG,
    max_batch_duration_s=LONG,
)
BATCH_MART_SCHEMA = build_schema(SITE_DAY_SCHEMA, _BATCH_METRICS_SCHEMA)

_WORST_RULE_SCHEMA = build_schema(
    dq_worst_rule_fail_pct=DOUBLE, dq_rules_breaching=LONG, dq_worst_rule_id=STRING
)
RULE_SUMMARY_SCHEMA = build_schema(
    SITE_DAY_SCHEMA, _WORST_RULE_SCHEMA, dq_breaching_rule_ids=ArrayType(STRING)
)

CORE_SCHEMA = build_schema(
    DAILY.schema,
    RATE_SCHEMA,
    _BATCH_METRICS_SCHEMA,
    _WORST_RULE_SCHEMA,
    build_schema(dq_breaching_rule_ids=STRING),
    build_schema(
        baseline_delivery_pct=DOUBLE, baseline_valid_pct=DOUBLE, baseline_p95_s=DOUBLE
    ),
    KPI_FLAG_SCHEMA,
    flag_retry=BOOLEAN,
    any_flag=BOOLEAN,
)

WEEKLY_SCHEMA = build_schema(
    build_schema(site_id=STRING, week_start=DATE),
    VOLUME_SCHEMA,
    build_schema(wow_received_pct=DOUBLE, flag_volume_swing=BOOLEAN),
    RATE_SCHEMA,
    worst_daily_p95_seconds=LONG,
    median_daily_p95_seconds=DOUBLE,
    batches_failed=LONG,
    batches_retried=LONG,
    flagged_days=LONG,
)

# Sources whose extra columns pass through to a model, mapped to the column names reserved downstream.
RESERVED_COLUMNS_BY_SOURCE = {
    DAILY: [*CORE_SCHEMA.names, *_VERSION_SCHEMA.names],
    UPDATES: [*CORE_SCHEMA.names, *_VERSION_SCHEMA.names],
    QUALITY: [*QUALITY.columns, "rule_fail_pct"],
}
