"""Streaming job that joins deployments with batch events."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_KEY, SITE_DAY_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.functions.dates import utc_date
from ferrywatch.functions.kpis import batch_failed
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.attribution import (
    count_failures_by_timestamp,
    find_failures_after_deployments,
)
from ferrywatch.operators.relational import union_all
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.schemas import (
    DATE,
    DEPLOYMENTS,
    EVENTS,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from ferrywatch.sources.stored_table import (
    AggregatingTable,
    ReplaceByKeyTable,
    partition_by_week,
)
from ferrywatch.sources.workspace import cached
from ferrywatch.streaming.job import StreamJob

_DEPLOYMENT_SCHEMA = build_schema(
    deployment_id=LONG, site_id=STRING, change_id=STRING, deployed_ts_utc=TIMESTAMP
)


class DeploymentFailureStream(StreamJob):
    """Track deployments followed by a failed batch within a day, regardless of arrival order."""

    @cached_property
    def deployments(self) -> AggregatingTable:
        """Deduplicated deployments with a non-null site and timestamp."""
        path = f"{self.path}/deployments"
        schema = build_schema(_DEPLOYMENT_SCHEMA, event_date=DATE)
        return AggregatingTable(
            self.spark,
            path,
            schema,
            partition_by_week("event_date"),
            combine=lambda df: df.distinct(),
        )

    @cached_property
    def failures(self) -> AggregatingTable:
        """Failed batch counts per site and timestamp."""
        schema = build_schema(
            event_date=DATE, site_id=STRING, event_ts_utc=TIMESTAMP, batches_failed=LONG
        )
        return AggregatingTable(
            self.spark,
            f"{self.path}/failures",
            schema,
            partition_by_week("event_date"),
            combine=_sum_failures,
        )

    @cached_property
    def matches(self) -> ReplaceByKeyTable:
        """One row per deployment with at least one subsequent failure."""
        schema = build_schema(
            _DEPLOYMENT_SCHEMA,
            batches_failed=LONG,
            first_failed_ts=TIMESTAMP,
            event_date=DATE,
        )
        return ReplaceByKeyTable(
            self.spark, f"{self.path}/matches", schema, keys=SITE_DAY_KEY
        )

    def open(self, extracts: ExtractFolder) -> DataFrame:
        deployments_df = extracts.stream(DEPLOYMENTS).filter(
            all_not_null("site_id", "deployed_ts_utc")
        )
        failures_df = extracts.stream(EVENTS).filter(
            batch_failed() & all_not_null("site_id", "event_ts_utc")
        )
        return union_all(
            [
                deployments_df.select(*_DEPLOYMENT_SCHEMA.fieldNames()),
                failures_df.select("site_id", "event_ts_utc", "status"),
            ]
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        # A failure can match a deployment from the same day or the previous day.
        event_date = utc_date(F.coalesce("deployed_ts_utc", "event_ts_utc"))
        affected_dates = F.array_compact(
            F.array(
                event_date,
                F.when(all_not_null("event_ts_utc"), F.date_sub(event_date, 1)),
            )
        )
        with cached(
            batch_df.select(
                *SITE_KEY, F.explode(affected_dates).alias("event_date")
            ).distinct()
        ) as affected_keys_df:
            failure_keys_df = affected_keys_df.withColumn(
                "event_date",
                F.explode(F.array("event_date", F.date_add("event_date", 1))),
            )
            partitions, _, _ = run_concurrently(
                self.spark,
                lambda: self.failures.partitions_of(failure_keys_df),
                lambda: self.deployments.append(
                    batch_id,
                    _with_event_date(
                        batch_df.filter(all_not_null("deployed_ts_utc")),
                        "deployed_ts_utc",
                    ),
                ),
                lambda: self.failures.append(
                    batch_id,
                    _with_event_date(
                        count_failures_by_timestamp(batch_df), "event_ts_utc"
                    ),
                ),
            )
            deployments_df = self.deployments.read(partitions, affected_keys_df)
            failures_df = self.failures.read(partitions, failure_keys_df)
            matched_df = find_failures_after_deployments(
                deployments_df.drop("event_date"), failures_df.drop("event_date")
            )
            self.matches.replace(
                batch_id,
                affected_keys_df,
                _with_event_date(matched_df, "deployed_ts_utc"),
            )

    def result(self) -> DataFrame:
        return self.matches.read().drop("event_date")


def _with_event_date(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("event_date", utc_date(timestamp_col))


def _sum_failures(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SITE_DAY_KEY, "event_ts_utc").agg(
        F.sum("batches_failed").alias("batches_failed")
    )
