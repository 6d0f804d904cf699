"""Incrementally loaded Parquet tables whose write cost scales with the load size, not the table size.

A load never rewrites existing rows. It writes its rows to a new directory (a segment), then publishes a
commit file listing the table's segments. Readers see the previous snapshot until the commit, and retrying
a committed load is a no-op. Segments are merged on read. Only one writer at a time is supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import count
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrywatch.concurrency import run_concurrently
from ferrywatch.functions.dates import week_start
from ferrywatch.functions.logic import ColumnOrName, holds
from ferrywatch.operators.relational import (
    skew_aware_join,
    broadcast_if_small,
    conform_to_schema,
    compute_checksum,
)
from ferrywatch.sources.filesystem import Folder
from ferrywatch.sources.schemas import DATE, STRING, build_schema, merge_schemas

LoadId = int | str

DEFAULT_BUCKETS = 8
# Compact the newest segments once there are at least this many and none is larger than the others combined.
# Small loads therefore leave large segments untouched, and a row is rewritten only when its segment doubles in size.
SEGMENTS_PER_FOLD = 8

_SEGMENT, _PART = "stored_segment", "stored_part"


def partition_by_week(date_col: ColumnOrName) -> Column:
    """Partition by the week of a date, so that a load can skip older weeks."""
    return week_start(date_col)


def partition_by_hash(key: ColumnOrName, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Partition by a hash of the key, so that a load reads only the buckets containing its keys."""
    return F.pmod(F.hash(key), F.lit(buckets))


class LoadConflictError(ValueError):
    """Raised when a load ID is reused with different content."""


class StoredTable:
    """A table with atomic, idempotent appends identified by load ID.

    ``partition`` must have low cardinality, like the ``partition_by_...`` expressions. ``keeps_further_columns``
    enables schema evolution: a load's extra columns are added to the table. Disabling ``clustered`` avoids
    a shuffle on write, at the cost of one file per task and partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
        keeps_further_columns: bool = False,
        clustered: bool = True,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._declared = schema
        self._keeps_further = keeps_further_columns
        # Keep the native type, because the writer sorts numbers and dates much faster than strings.
        self._partition = F.lit("all") if partition is None else partition
        self._clustered = clustered
        self._clustering = [] if partition is None else [_PART]

    def read(
        self,
        partitions: Collection[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``partitions`` and semi-joined with ``matching``.

        The columns of ``matching`` must be a subset of the keys used to aggregate or replace rows.
        """
        state = self._state()
        rows = self._scan(
            "rows", state["segments"], StructType.fromJson(state["schema"]), partitions
        )
        if matching is not None:
            rows = skew_aware_join(rows, matching, matching.columns, "left_semi")
        return self._resolve(rows, state["segments"])

    def append(self, load: LoadId, rows: DataFrame, origin: str | None = None) -> bool:
        """Append a load, or return False if already applied. Raises ``LoadConflictError`` if a retry's rows differ.

        ``origin`` is a checksum of the load's source data. A retry with the same ``origin`` skips computing the rows.
        """
        rows = conform_to_schema(rows, self._declared, self._keeps_further)
        if load_metadata := self._receipt(load):
            same_origin = origin is not None and origin == load_metadata.get("origin")
            if not same_origin and load_metadata["digest"] != compute_checksum(rows):
                raise LoadConflictError(
                    f"{self._folder.path} has taken other rows as load {load}; give these a new name"
                )
            return False
        segment = self._write({"rows": rows})
        written_df = self._scan("rows", [segment], rows.schema).drop(_SEGMENT)
        self._commit_load(
            load, segment, rows.schema, compute_checksum(written_df), origin
        )
        return True

    def digest_of(self, rows: DataFrame) -> str:
        """Compute a checksum over the columns that the table stores, for use as a load's ``origin``."""
        return compute_checksum(
            conform_to_schema(rows, self._declared, self._keeps_further)
        )

    def has_load(self, load: LoadId) -> bool:
        """Return whether the load has been applied."""
        return self._receipt(load) is not None

    def last_load(self) -> str | None:
        """Return the latest load ID, or None if no load has been applied."""
        return self._state()["load"]

    def loads(self) -> set[str]:
        """Return the IDs of all applied loads."""
        encoded_ids = [
            name.removeprefix("load-").removesuffix(".json")
            for name in self._folder.names_in("_loads")
        ]
        return {*map(unquote, encoded_ids), self.last_load()} - {None}

    def written_by(self, load: LoadId) -> DataFrame | None:
        """Return the rows written by a load, or None if another load or a compaction has followed it."""
        state = self._state()
        previous_state = (
            self._folder.read_note(f"_commits/{state['commits'] - 1}.json") or {}
        )
        if state["load"] != str(load) or previous_state.get("load") == str(load):
            return None
        return self._scan(
            "rows", state["segments"][-1:], StructType.fromJson(state["schema"])
        ).drop(_SEGMENT)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of the given rows."""
        partitions_df = rows.select(F.concat_ws("", self._partition.cast("string")))
        return {name for (name,) in partitions_df.distinct().collect()}

    def compact(self) -> None:
        """Compact the whole table into one segment, so that reads need no merge."""
        if len(segments := self._state()["segments"]) > 1:
            self._fold(segments)

    def obsolete_folders(self) -> list[str]:
        """List directories orphaned by compactions and aborted loads, for a retention job to delete between loads."""
        active_dirs = {
            f"{_SEGMENT}={segment['name']}" for segment in self._state()["segments"]
        }
        existing_dirs = [
            (kind, name)
            for kind in ("rows", "keys")
            for name in self._folder.names_in(kind)
        ]
        return [
            self._folder / f"{kind}/{name}"
            for kind, name in existing_dirs
            if name not in active_dirs
        ]

    def _resolve(self, rows: DataFrame, segments: list[dict]) -> DataFrame:
        """Merge the stored rows of the given segments into the current rows."""
        return rows.drop(_SEGMENT)

    def _folded(
        self, segments: list[dict], state: dict[str, Any]
    ) -> dict[str, DataFrame]:
        """Return the contents of the compacted segment that replaces ``segments``."""
        return {
            "rows": self._resolve(
                self._scan("rows", segments, StructType.fromJson(state["schema"])),
                segments,
            )
        }

    def _scan(
        self,
        kind: str,
        segments: list[dict],
        schema: StructType,
        partitions: Collection | None = None,
    ) -> DataFrame:
        read_schema = build_schema(schema, **{_SEGMENT: STRING, _PART: STRING})
        if not segments:
            return (
                conform_to_schema(self.spark.range(0).drop("id"), read_schema)
                .drop(_PART)
                .limit(0)
            )
        paths = [
            self._folder / f"{kind}/{_SEGMENT}={segment['name']}"
            for segment in segments
        ]
        rows = self.spark.read.load(
            paths, "parquet", read_schema, basePath=self._folder / kind
        )
        return (
            rows if partitions is None else rows.filter(F.col(_PART).isin(*partitions))
        ).drop(_PART)

    def _write(self, dfs_by_kind: dict[str, DataFrame]) -> dict:
        """Write a segment whose name sorts after all earlier ones. If clustered, its file count scales with its size."""
        segment_name = f"{self._state()['commits']:010d}-{uuid.uuid4().hex}"

        def write_dataset(kind: str) -> None:
            partition, clustering_cols = (
                (self._partition, self._clustering)
                if kind == "rows"
                else (F.lit("all"), [])
            )
            rows = dfs_by_kind[kind].withColumn(_PART, partition)
            if self._clustered:
                rows = rows.hint("rebalance", *clustering_cols)
            rows.write.partitionBy(_PART).parquet(
                self._folder / f"{kind}/{_SEGMENT}={segment_name}"
            )

        run_concurrently(
            self.spark, *[partial(write_dataset, kind) for kind in dfs_by_kind]
        )
        return {
            "name": segment_name,
            "bytes": sum(
                self._folder.size_of(f"{kind}/{_SEGMENT}={segment_name}")
                for kind in dfs_by_kind
            ),
        }

    def _state(self) -> dict[str, Any]:
        """Return the latest commit. Versions are contiguous, so exponential search avoids listing the commit log."""

        def is_uncommitted(version: int) -> bool:
            return not self._folder.holds(f"_commits/{version}.json")

        latest_version = bisect_left(
            range(1, next(2**power for power in count() if is_uncommitted(2**power))),
            True,
            key=is_uncommitted,
        )
        initial_state = {
            "commits": 0,
            "segments": [],
            "schema": self._declared.jsonValue(),
            "load": None,
        }
        return (
            self._folder.read_note(f"_commits/{latest_version}.json")
            if latest_version
            else initial_state
        )

    def _receipt(self, load: LoadId) -> dict[str, Any] | None:
        state = self._state()
        return (
            state
            if state["load"] == str(load)
            else self._folder.read_note(get_load_metadata_name(load))
        )

    def _commit(self, state: dict[str, Any], **changes: Any) -> None:
        version = state["commits"] + 1
        self._folder.publish_note(
            f"_commits/{version}.json", state | changes | {"commits": version}
        )

    def _commit_load(
        self,
        load: LoadId,
        segment: dict,
        schema: StructType,
        digest: str | None,
        origin: str | None = None,
    ) -> None:
        state = self._state()
        # A commit records only the latest load, so first save the previous load's metadata to its own file.
        if state["load"] is not None:
            load_metadata = {"digest": state["digest"], "origin": state.get("origin")}
            self._folder.settle_note(
                get_load_metadata_name(state["load"]), lambda: load_metadata
            )
        merged_schema = merge_schemas(
            StructType.fromJson(state["schema"]), schema
        ).jsonValue()
        segments = [*state["segments"], segment]
        self._commit(
            state,
            load=str(load),
            digest=digest,
            origin=origin,
            schema=merged_schema,
            segments=segments,
        )
        for start in range(len(segments) - SEGMENTS_PER_FOLD + 1):
            sizes = [segment["bytes"] for segment in segments[start:]]
            if 2 * max(sizes) <= sum(sizes):
                self._fold(segments[start:])
                break

    def _fold(self, latest_segments: list[dict]) -> None:
        state = self._state()
        compacted_segment = self._write(self._folded(latest_segments, state))
        self._commit(
            state,
            segments=[*state["segments"][: -len(latest_segments)], compacted_segment],
        )


class AggregatingTable(StoredTable):
    """A table that aggregates all loads with ``combine``, e.g. into sums, maxima or latest versions.

    ``combine`` must be associative and must never combine rows across partitions. This lets each load
    store only its own partial aggregates without reading existing data.
    """

    def __init__(
        self, *args: Any, combine: Callable[[DataFrame], DataFrame], **kwargs: Any
    ) -> None:
        super().__init__(*args, **kwargs)
        self._combine = combine

    def append(self, load: LoadId, rows: DataFrame, origin: str | None = None) -> bool:
        return super().append(
            load,
            self._combine(conform_to_schema(rows, self._declared, self._keeps_further)),
            origin,
        )

    def _resolve(self, rows: DataFrame, segments: list[dict]) -> DataFrame:
        rows = rows.drop(_SEGMENT)
        return (
            conform_to_schema(self._combine(rows), rows.schema)
            if len(segments) > 1
            else rows
        )


class ReplaceByKeyTable(StoredTable):
    """A table in which a load replaces or deletes all existing rows with the given ``keys``."""

    def __init__(self, *args: Any, keys: Sequence[str], **kwargs: Any) -> None:
        super().__init__(*args, **kwargs)
        self._key_schema = StructType([self._declared[key] for key in keys])

    def replace(self, load: LoadId, keys: DataFrame, rows: DataFrame) -> None:
        """Write ``rows`` and the ``keys`` they replace, unless the load has already been applied.

        Retries are not checked for conflicts: the rows are assumed to derive from tables that may have changed since.
        """
        if not self.has_load(load):
            rows = conform_to_schema(rows, self._declared, self._keeps_further)
            segment = self._write(
                {"rows": rows, "keys": conform_to_schema(keys, self._key_schema)}
            )
            self._commit_load(load, segment, rows.schema, digest=None)

    def _keys_in(self, segments: list[dict]) -> DataFrame:
        segments_with_keys = [
            segment
            for segment in segments
            if self._folder.holds(f"keys/{_SEGMENT}={segment['name']}")
        ]
        return self._scan("keys", segments_with_keys, self._key_schema)

    def _replaced_keys(self, segments: list[dict]) -> DataFrame:
        """Return each key replaced in ``segments``, with the latest segment that replaces it."""
        return (
            self._keys_in(segments)
            .groupBy(*self._key_schema.names)
            .agg(F.max(_SEGMENT).alias("replaced_in"))
        )

    def _resolve(self, rows: DataFrame, segments: list[dict]) -> DataFrame:
        """Drop replaced rows. Only candidates are joined: rows in older segments, on dates affected by later loads."""
        if len(segments) < 2:
            return rows.drop(_SEGMENT)
        replaced_keys_df = self._replaced_keys(segments[1:])
        is_candidate = F.col(_SEGMENT) < segments[-1]["name"]
        if date_col := next(
            (key.name for key in self._key_schema if key.dataType == DATE), None
        ):
            # At most one row per calendar day, so it is safe to collect at any scale.
            affected_days = (
                self._keys_in(segments[1:])
                .select(F.unix_date(date_col))
                .dropna()
                .distinct()
                .collect()
            )
            is_candidate &= F.col(date_col).isin(
                [
                    F.date_from_unix_date(F.lit(epoch_day))
                    for (epoch_day,) in affected_days
                ]
            )
        else:
            replaced_keys_df = broadcast_if_small(replaced_keys_df)
        candidates_df = skew_aware_join(
            rows.filter(is_candidate), replaced_keys_df, self._key_schema.names
        )
        retained_df = candidates_df.filter(
            ~holds(F.col(_SEGMENT) < F.col("replaced_in"))
        ).drop("replaced_in")
        return rows.filter(~holds(is_candidate)).unionByName(retained_df).drop(_SEGMENT)

    def _folded(
        self, segments: list[dict], state: dict[str, Any]
    ) -> dict[str, DataFrame]:
        tombstone_segments = segments if len(segments) < len(state["segments"]) else []
        return super()._folded(segments, state) | {
            "keys": self._replaced_keys(tombstone_segments).drop("replaced_in")
        }


def get_load_metadata_name(load: LoadId) -> str:
    """Return the relative path of a load's metadata file."""
    return f"_loads/load-{quote(str(load), safe='')}.json"
