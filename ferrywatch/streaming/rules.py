"""Streaming job that aggregates data quality rule results."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_KEY, SITE_DAY_KEY
from ferrywatch.functions.arithmetic import sum_columns
from ferrywatch.functions.kpis import rule_fail_rate
from ferrywatch.functions.logic import all_not_null
from ferrywatch.operators.marts import filter_breaching_rules, build_rule_mart
from ferrywatch.operators.relational import union_all
from ferrywatch.sources.extracts import ExtractFolder
from ferrywatch.sources.schemas import DATE, DOUBLE, LONG, QUALITY, STRING, build_schema
from ferrywatch.sources.stored_table import AggregatingTable, partition_by_week
from ferrywatch.streaming.job import StreamJob

RULE_DAY = ["event_date", "rule_id"]
_RECORD_COUNT_COLUMNS = ["records_failed", "records_evaluated"]


class RuleBreachStream(StreamJob):
    """Maintain fleet-wide metrics per rule and day to detect rules that degrade at many sites at once."""

    @cached_property
    def breaching_sites(self) -> AggregatingTable:
        """Distinct breaching sites per rule-day: the minimum state needed for an exact distinct count."""
        schema = build_schema(event_date=DATE, rule_id=STRING, site_id=STRING)
        path = f"{self.path}/breaching_sites"
        return AggregatingTable(
            self.spark,
            path,
            schema,
            partition_by_week("event_date"),
            combine=lambda df: df.distinct(),
        )

    @cached_property
    def rule_days(self) -> AggregatingTable:
        """Metrics per rule-day, including the record counts used to compute the pooled failure rate."""
        schema = build_schema(
            event_date=DATE,
            rule_id=STRING,
            results=LONG,
            sites_breaching=LONG,
            worst_fail_pct=DOUBLE,
            pooled_fail_pct=DOUBLE,
            records_failed=LONG,
            records_evaluated=LONG,
        )
        return AggregatingTable(
            self.spark, f"{self.path}/rule_days", schema, combine=_combine_rule_days
        )

    def open(self, extracts: ExtractFolder) -> DataFrame:
        return build_rule_mart(extracts.stream(QUALITY)).filter(
            all_not_null(*SITE_DAY_KEY, "rule_id", "rule_fail_pct")
        )

    def apply(self, load: int, rows: DataFrame) -> None:
        breaches_df = filter_breaching_rules(rows, self.thresholds).select(
            *RULE_DAY, *SITE_KEY
        )
        self.breaching_sites.append(load, breaches_df)
        weeks = self.breaching_sites.partitions_of(breaches_df)
        known_sites_df = self.breaching_sites.read(
            weeks, breaches_df.select(*RULE_DAY).distinct()
        )
        site_counts_df = known_sites_df.groupBy(*RULE_DAY).agg(
            F.count("*").alias("sites_breaching")
        )

        results_df = rows.withColumns(
            {
                "results": F.lit(1),
                "sites_breaching": F.lit(0),
                "worst_fail_pct": F.col("rule_fail_pct"),
                "pooled_fail_pct": F.col("rule_fail_pct"),
            }
        )
        self.rule_days.append(load, union_all([results_df, site_counts_df]))

    def result(self) -> DataFrame:
        return self.rule_days.read().drop(*_RECORD_COUNT_COLUMNS)


def _combine_rule_days(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates per rule-day. The breaching site count never decreases, so its max is the latest."""
    return (
        parts.groupBy(*RULE_DAY)
        .agg(
            *sum_columns("results", *_RECORD_COUNT_COLUMNS),
            F.max("sites_breaching").alias("sites_breaching"),
            F.max("worst_fail_pct").alias("worst_fail_pct"),
        )
        .withColumn("pooled_fail_pct", rule_fail_rate())
    )
