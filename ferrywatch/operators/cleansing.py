"""Deduplicate source rows and split them into valid and quarantined rows. Values are never repaired."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ferrywatch.columns import SITE_DAY_KEY
from ferrywatch.functions.arithmetic import sum_or_zero
from ferrywatch.functions.logic import named, all_not_null
from ferrywatch.operators.checks import ROW_CHECKS
from ferrywatch.operators.relational import (
    BROADCAST_ROW_LIMIT,
    skew_aware_join,
    broadcast_if_small,
)
from ferrywatch.sources.schemas import DAILY, EVENTS, SourceTable
from ferrywatch.sources.workspace import materialize

MISSING_KEY = "missing_site_or_date"
CONFLICTING_VERSIONS = "conflicting_versions"


@dataclass(frozen=True)
class ClassifiedRows:
    """A table split into unique rows (``alone``), possible duplicates (``alike``) and invalid rows (``faulty``)."""

    alone: DataFrame
    alike: DataFrame
    faulty: DataFrame


def sift(
    rows: DataFrame,
    columns: Sequence[str],
    is_faulty: Column,
    row_limit: int = BROADCAST_ROW_LIMIT,
    seen: Observation | None = None,
) -> ClassifiedRows:
    """Classify rows as unique, possibly duplicated on ``columns``, or invalid, shuffling only their hashes.

    Possible duplicates and invalid rows are materialized in one scan, so reading them needs no rescan. If more
    than ``row_limit`` hashes are duplicated, they are too many to broadcast, and all valid rows are treated
    as possible duplicates. ``seen`` records the input row count.
    """
    row_hash = F.xxhash64(*map(named, columns))
    valid_rows = rows.filter(~is_faulty)
    hash_counts = rows.groupBy(
        F.when(~is_faulty, row_hash).alias("_shared_hash")
    ).count()
    if seen is not None:
        hash_counts = hash_counts.observe(seen, sum_or_zero("count").alias("rows"))
    duplicate_hashes = materialize(
        hash_counts.filter(all_not_null("_shared_hash") & (F.col("count") > 1)).drop(
            "count"
        )
    )
    if duplicate_hashes.count() > row_limit:
        return ClassifiedRows(valid_rows.limit(0), valid_rows, rows.filter(is_faulty))

    lookup = F.broadcast(duplicate_hashes)
    hash_matches = row_hash == F.col("_shared_hash")
    joined = rows.join(lookup, hash_matches, "left")
    suspect_rows = materialize(
        joined.filter(is_faulty | all_not_null("_shared_hash")).drop("_shared_hash")
    )
    return ClassifiedRows(
        valid_rows.join(lookup, hash_matches, "left_anti"),
        suspect_rows.filter(~is_faulty),
        suspect_rows.filter(is_faulty),
    )


def deduplicate_rows(
    rows: DataFrame | ClassifiedRows, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Return the distinct rows of a DataFrame, or the distinct valid rows of a ``ClassifiedRows``.

    Only rows with a duplicate hash are shuffled. They are compared in full, so a hash collision loses no data.
    """
    classified = (
        rows
        if isinstance(rows, ClassifiedRows)
        else sift(rows, rows.columns, F.lit(False), row_limit)
    )
    return classified.alone.union(classified.alike.distinct())


def split_valid_and_quarantined(
    source: SourceTable, rows: DataFrame, seen: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a source into valid and quarantined rows, tagging the latter with source table and reason.

    Rows that fail a row-level check or have a null key are quarantined first, and the rest are
    deduplicated. Daily rows that still share a site-day conflict, and all are quarantined because
    there is no way to tell which is correct. ``seen`` records the input row count.
    """
    keys = ["event_ts_utc", "site_id"] if source is EVENTS else SITE_DAY_KEY
    failure_reasons = [
        F.when(check.row_fails(), check.name) for check in ROW_CHECKS[source]
    ]
    failure_reasons.append(F.when(~all_not_null(*keys), MISSING_KEY))
    is_faulty = F.coalesce(*failure_reasons).isNotNull()

    # Exact duplicates of a daily row also share its site-day, so one pass finds both duplicates and conflicts.
    classified = sift(
        rows, SITE_DAY_KEY if source is DAILY else rows.columns, is_faulty, seen=seen
    )
    quarantined_rows = classified.faulty.withColumn(
        "reason", F.concat_ws(",", *failure_reasons)
    )
    valid_rows = deduplicate_rows(classified)
    if source is DAILY:
        versions = classified.alike.distinct()
        duplicate_keys = (
            versions.groupBy(*SITE_DAY_KEY).count().filter("count > 1").drop("count")
        )
        conflicting_keys = broadcast_if_small(materialize(duplicate_keys))
        valid_rows = skew_aware_join(
            valid_rows, conflicting_keys, SITE_DAY_KEY, "left_anti"
        )
        conflicting_rows = skew_aware_join(
            versions, conflicting_keys, SITE_DAY_KEY, "left_semi"
        )
        quarantined_rows = quarantined_rows.unionByName(
            conflicting_rows.withColumn("reason", F.lit(CONFLICTING_VERSIONS))
        )
    return valid_rows, quarantined_rows.withColumn("source_table", F.lit(source.name))
