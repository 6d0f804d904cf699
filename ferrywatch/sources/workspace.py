"""Persist intermediate results to storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.sources.filesystem import Folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_MATERIALIZE_INTERVAL = 8


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="ferrywatch-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Local sessions fall back to a temporary directory. A cluster must configure a shared one, because
    executors cannot access each other's temporary directories.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = _get_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary subdirectory of the checkpoint directory."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder(prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that readers of wide DataFrames benefit from column pruning."""
    path = make_unique_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_iteration(rows: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage of an unbounded loop's state after the given iteration.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. Self-joining the state
    doubles the number of digits in the estimate on every iteration, until query planning stalls.
    Materializing the state as Parquet every few iterations resets the estimate to the measured size.
    """
    return (
        materialize(rows)
        if iteration % _MATERIALIZE_INTERVAL == 0
        else checkpoint(rows)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
