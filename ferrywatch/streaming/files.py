"""Streaming job that ingests landed files."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.concurrency import run_concurrently
from ferrywatch.functions.dates import week_start
from ferrywatch.operators.marts import batch_reliability, combine_batch_marts
from ferrywatch.operators.relational import skew_aware_join, union_all
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.landed import (
    EVENT_FILES,
    REJECTED_LINE_SCHEMA,
    parse_lines,
    rejected_lines,
)
from ferrywatch.sources.schemas import (
    BATCH_MART_SCHEMA,
    DATE,
    TIMESTAMP,
    LANDED_FILES,
    LONG,
    STRING,
    build_schema,
)
from ferrywatch.sources.stored_table import (
    AggregatingTable,
    ReplaceByKeyTable,
    StoredTable,
    partition_by_hash,
    partition_by_week,
)
from ferrywatch.sources.workspace import cached
from ferrywatch.streaming.job import StreamJob


class ExtractIngestStream(StreamJob):
    """Maintain the batch mart from event CSV files, replacing a file's rows when it is redelivered.

    A max aggregate cannot be retracted, so partial aggregates are stored per file and the affected
    site-days of the mart are recomputed from them whenever a file lands.
    """

    @cached_property
    def landings(self) -> AggregatingTable:
        """Delivery history per file name: one row per delivery and one per week covered by any delivery."""
        schema = build_schema(
            file_name=STRING, landed_ts_utc=TIMESTAMP, file_id=LONG, week_start=DATE
        )
        path = f"{self.path}/landings"
        return AggregatingTable(
            self.spark,
            path,
            schema,
            partition_by_hash("file_name"),
            combine=lambda df: df.distinct(),
        )

    @cached_property
    def shares(self) -> ReplaceByKeyTable:
        """Partial batch mart aggregates for the latest version of each file."""
        schema = build_schema(BATCH_MART_SCHEMA, file_name=STRING, file_id=LONG)
        return ReplaceByKeyTable(
            self.spark,
            f"{self.path}/shares",
            schema,
            partition_by_week("event_date"),
            keys=["file_name"],
        )

    @cached_property
    def mart(self) -> ReplaceByKeyTable:
        """The batch mart aggregated over the latest versions of all files."""
        return ReplaceByKeyTable(
            self.spark, f"{self.path}/batch_mart", BATCH_MART_SCHEMA, keys=SITE_DAY_KEY
        )

    @cached_property
    def quarantine(self) -> StoredTable:
        """Rejected lines from every file delivery."""
        return StoredTable(self.spark, f"{self.path}/quarantine", REJECTED_LINE_SCHEMA)

    def open(self, extracts: ExtractFolder) -> DataFrame:
        return extracts.stream(LANDED_FILES).filter(
            F.col("extract_kind") == EVENT_FILES.name
        )

    def apply(self, load: int, rows: DataFrame) -> None:
        with cached(parse_lines(rows, EVENT_FILES)) as parsed_df:
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append(load, rejected_lines(parsed_df)),
                lambda: self._replace_shares(
                    load, rows, parsed_df.filter(F.isnull("reason"))
                ),
            )

    def _replace_shares(
        self, load: int, files_df: DataFrame, events_df: DataFrame
    ) -> None:
        partials_df = batch_reliability(events_df, "file_name", "file_id")
        file_weeks_df = partials_df.select(
            "file_name", week_start("event_date").alias("week_start")
        )
        self.landings.append(
            load,
            union_all(
                [
                    files_df.select("file_name", "landed_ts_utc", "file_id"),
                    file_weeks_df,
                ]
            ),
        )

        history_df = self.landings.read(
            self.landings.partitions_of(files_df), files_df.select("file_name")
        )
        weeks = self.shares.partitions_of(
            history_df.select(F.col("week_start").alias("event_date"))
        )
        latest_df = history_df.groupBy("file_name").agg(
            F.max(F.struct("landed_ts_utc", "file_id"))["file_id"].alias("file_id")
        )
        with cached(
            latest_df.join(files_df.select("file_id"), "file_id", "left_semi")
        ) as new_versions_df:
            file_names_df = new_versions_df.select("file_name")
            added_df = skew_aware_join(
                partials_df, new_versions_df, ["file_id"], "left_semi"
            )
            site_days_df = (
                union_all([self.shares.read(weeks, file_names_df), added_df])
                .select(*SITE_DAY_KEY)
                .distinct()
            )
            unchanged_df = skew_aware_join(
                self.shares.read(weeks, site_days_df),
                file_names_df,
                ["file_name"],
                "left_anti",
            )
            # Commit the mart first, while the partial aggregates still record the replaced files' site-days.
            self.mart.replace(
                load,
                site_days_df,
                combine_batch_marts(unchanged_df.unionByName(added_df)),
            )
            self.shares.replace(load, file_names_df, added_df)

    def result(self) -> DataFrame:
        return self.mart.read()
