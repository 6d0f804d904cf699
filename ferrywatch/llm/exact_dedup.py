"""Exact deduplication by Grace hashing, with every match verified byte for byte.

1. Each input partition is deduplicated map-side with an open-addressing hash table, so only its distinct
   texts are written to the first spill files, however many duplicates it contains.
2. The spilled records are hash-partitioned into buckets, and each bucket streams through its own table.
3. If a bucket exceeds the table's capacity, the overflow is spilled again and recursively repartitioned
   with a new hash until every bucket fits.

Later joins use only row ids, so each distinct text is shuffled about once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.llm.staging import Stage, keep, staging
from ferrywatch.llm.tasks import Columns, map_groups, map_partitions, iter_text_blocks
from ferrywatch.operators.relational import skew_aware_join, union_all

MAX_HASH_TABLE_BYTES = 2**25

_ENTRY_BYTES = 256
_FAN_OUT = 8


class ContentHashTable:
    """An open-addressing hash table with linear probing that stores full texts, up to ``capacity`` bytes."""

    def __init__(self, capacity: int) -> None:
        self._slots: list[tuple[int, bytes, int] | None] = [None] * (
            2 * (capacity // _ENTRY_BYTES + 1)
        )
        self._capacity, self._used = capacity, 0

    def leader(self, hash_code: int, content: bytes, row_id: int) -> int | None:
        """Insert the content if absent and return its first row id, or None if it is new and does not fit.

        Equal hash codes alone never count as a match. An empty table accepts a text of any size.
        """
        slot = hash_code % len(self._slots)
        while (entry := self._slots[slot]) is not None:
            if entry[0] == hash_code and entry[1] == content:
                return entry[2]
            slot = (slot + 1) % len(self._slots)
        entry_size = len(content) + _ENTRY_BYTES
        if self._used and self._used + entry_size > self._capacity:
            return None
        self._slots[slot] = hash_code, content, row_id
        self._used += entry_size
        return row_id


def _iter_records(block: pa.RecordBatch) -> Iterator[tuple[int, bytes, int]]:
    return zip(*(block[name].to_pylist() for name in ("code", "text", "row")))


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[Columns]:
    """Map each row to a leader with identical text in the same partition, emitting text only for leaders."""
    table = ContentHashTable(table_bytes)
    for block in iter_text_blocks(batches):
        leaders, texts = [], []
        for hash_code, content, row_id in _iter_records(block):
            while (leader := table.leader(hash_code, content, row_id)) is None:
                table = ContentHashTable(table_bytes)
            leaders.append(leader)
            texts.append(content if leader == row_id else None)
        yield block["row"], block["doc_id"], block["text_sha256"], block[
            "cost"
        ], leaders, texts


def _probe_bucket(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[Columns]:
    """Assign a leader to each record in a bucket; overflow records keep their text for the next pass instead."""
    table = ContentHashTable(table_bytes)
    for block in iter_text_blocks(batches):
        probed = [
            (table.leader(hash_code, content, row_id), content)
            for hash_code, content, row_id in _iter_records(block)
        ]
        overflow = [content if leader is None else None for leader, content in probed]
        yield block["row"], block["bucket"], [leader for leader, _ in probed], overflow


def _partition_until_fit(
    records: DataFrame, table_bytes: int, buckets: int | None, spill: Stage
) -> DataFrame:
    """Repartition until every bucket fits, mapping each spilled ``leader`` to its duplicate ``group``."""
    fan_out = buckets or max(
        _FAN_OUT, 2 * (records.agg(F.sum("cost")).first()[0] or 0) // table_bytes
    )
    records = records.withColumn("bucket", F.lit(0))
    resolved = []
    for level in count():
        child_bucket = F.xxhash64(
            "bucket", F.pmod(F.xxhash64(F.lit(level), "text"), F.lit(fan_out))
        )
        bucketed = records.select(
            "row",
            "text",
            child_bucket.alias("bucket"),
            F.xxhash64("text").alias("code"),
        )
        probe = partial(_probe_bucket, table_bytes=table_bytes)
        probed = spill(
            map_groups(
                bucketed,
                "bucket",
                probe,
                "row long, bucket long, group long, text binary",
            )
        )
        resolved.append(
            probed.filter(F.col("group").isNotNull()).select(
                F.col("row").alias("leader"), "group"
            )
        )
        records = probed.filter(F.col("group").isNull())
        fan_out = _FAN_OUT
        if records.isEmpty():
            return union_all(resolved)


def _text_as_binary(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def find_exact_duplicates(
    docs: DataFrame, table_bytes: int = MAX_HASH_TABLE_BYTES, buckets: int | None = None
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are not normalized, except that null is treated as empty. Null ids sort lowest. Duplicate rows
    all count towards the group size, and exactly one row per group is kept. Other columns are ignored, and
    empty input produces empty output. ``table_bytes`` caps each task's hash table, unless a single text
    exceeds it. ``buckets`` is the initial bucket count; by default, an average bucket fills half a table.
    """
    content = _text_as_binary(F.col("text"))
    records = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.sha2(content, 256).alias("text_sha256"),
        (F.length(content).cast("long") + _ENTRY_BYTES).alias("cost"),
        F.xxhash64(content).alias("code"),
        content.alias("text"),
    )
    with staging(docs.sparkSession, "grace-hash") as spill:
        schema = "row long, doc_id long, text_sha256 string, cost long, leader long, text binary"
        combined = spill(
            map_partitions(
                records,
                partial(_deduplicate_partition, table_bytes=table_bytes),
                schema,
            )
        )
        groups = _partition_until_fit(
            combined.filter(F.col("row") == F.col("leader")),
            table_bytes,
            buckets,
            spill,
        )
        members = skew_aware_join(combined.drop("text"), groups, ["leader"], "inner")
        group_stats = members.groupBy("group").agg(
            F.max(F.struct("doc_id", "row")).alias("winner"),
            F.count("*").alias("group_size"),
        )
        return keep(
            skew_aware_join(members, group_stats, ["group"], "inner").select(
                "doc_id",
                F.col("winner.doc_id").alias("keep_id"),
                "group_size",
                (F.col("row") == F.col("winner.row")).alias("kept"),
                "text_sha256",
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, table_bytes: int = MAX_HASH_TABLE_BYTES
) -> DataFrame:
    """Return the full rows that ``find_exact_duplicates`` keeps, breaking ties on id and text arbitrarily."""
    canonical = find_exact_duplicates(docs, table_bytes).filter("kept")
    join_key = F.concat_ws(":", "doc_id", F.sha2(_text_as_binary(F.col("text")), 256))
    keyed = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    matched = keyed.join(
        canonical.select(F.concat_ws(":", "doc_id", "text_sha256").alias("identity")),
        "identity",
        "semi",
    )
    return matched.dropDuplicates(["identity"]).select("row.*")
