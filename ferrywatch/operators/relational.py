"""Join, aggregation and row-numbering helpers that stay distributed under data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrywatch.columns import ALL_SITES
from ferrywatch.functions.logic import named, all_not_null

# Maximum row count at which a narrow DataFrame is worth broadcasting.
BROADCAST_ROW_LIMIT = 2_000_000

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join raw rows to an aggregate on its grouping keys while allowing Spark to split skewed partitions.

    With plain equality, Spark would run the join in the aggregate's stage, where adaptive query execution
    (AQE) cannot split a skewed partition. Null-safe equality forces a separate exchange on the small side,
    so rows with a hot or null key are spread over many tasks. Null keys still never match because they
    are filtered out of the lookup. The lookup is broadcast if its measured size is small enough.

    Two consecutive joins on the same keys share a stage, which also prevents splitting; combine their
    lookups first, or checkpoint between them.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    aliased_lookup = lookup.filter(all_not_null(*keys)).withColumnsRenamed(key_aliases)
    return df.join(aliased_lookup, join_conditions, how).drop(*key_aliases.values())


def join_copartitioned(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates already partitioned by the join keys, without shuffling either.

    The merge hint stops Spark from choosing a broadcast based on size estimates, which would only add overhead.
    """
    return left.join(right.hint("merge"), keys, how)


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is within ``row_limit``. It should be narrow and cheap to scan."""
    return F.broadcast(df) if df.count() <= row_limit else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key, ordered by ``order_by`` and then the remaining columns, with nulls lowest.

    Uses an aggregate instead of a ranking window, so duplicates are combined map-side before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduplicated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *map(named, other_columns))).alias("winner")
    )
    return deduplicated.select(
        *[
            name if name in keys else F.col("winner")[name].alias(name)
            for name in df.columns
        ]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_extra_columns: bool = False
) -> DataFrame:
    """Cast and order columns to match ``schema``, filling missing ones with null and optionally appending extras."""
    input_columns = df.columns
    schema_columns = [
        (named(field.name) if field.name in input_columns else F.lit(None)).cast(
            field.dataType
        )
        for field in schema
    ]
    extra_columns = [
        named(name)
        for name in input_columns
        if keep_extra_columns and name not in schema.names
    ]
    return df.select(
        *(column.alias(name) for column, name in zip(schema_columns, schema.names)),
        *extra_columns,
    )


def compute_checksum(df: DataFrame) -> str:
    """Compute a checksum that is independent of row order and partitioning."""
    columns = [named(name) for name in df.columns]
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    return str(df.agg(F.sum(row_hash.cast("decimal(38)"))).collect()[0][0] or 0)


def aggregate_by_site_and_fleet(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate per site and across all sites in one pass; ``level`` identifies the grouping set."""
    level = F.when(F.grouping("site_id") == 1, "fleet").otherwise("site").alias("level")
    grouped = df.groupingSets([["site_id", *keys], [*keys]], "site_id", *keys).agg(
        level, *measures
    )
    other_columns = [
        name for name in grouped.columns if name not in ("level", "site_id")
    ]
    site_id = F.when(F.col("level") == "fleet", ALL_SITES).otherwise(F.col("site_id"))
    return grouped.select("level", site_id.alias("site_id"), *other_columns)


def with_row_numbers(sorted_df: DataFrame, column_name: str) -> DataFrame:
    """Number rows from 1 in their current order, without moving them to a single partition.

    Each partition's row numbers are offset by the row count of the preceding partitions. The input is
    evaluated twice, so it must be checkpointed.
    """
    partition_sizes = dict(
        sorted_df.groupBy(F.spark_partition_id().alias("partition")).count().collect()
    )
    partition_offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return sorted_df.select(
        (F.lit(list(partition_offsets))[F.spark_partition_id()] + position).alias(
            column_name
        ),
        "*",
    )
