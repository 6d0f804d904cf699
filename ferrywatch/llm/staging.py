"""Staging tables between operator steps, written to shared storage so that executor loss reruns only one step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.sources.workspace import make_unique_path, scratch_dir

Stage = Callable[[DataFrame], DataFrame]

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark configuration is session-wide, so only one write at a time may override it.
_CONF_LOCK = Lock()


@contextmanager
def _override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Shuffle cleanup is enabled because the upstream shuffle files are not reused. Compressed file sizes
    greatly underestimate table sizes, so automatic broadcast joins are left to AQE's runtime statistics.
    """
    spark = rows.sparkSession
    with _CONF_LOCK:
        threshold = spark.conf.get(
            _AQE_BROADCAST_THRESHOLD_KEY, None
        ) or spark.conf.get(_BROADCAST_THRESHOLD_KEY)
        with _override_spark_conf(
            spark,
            {
                _SHUFFLE_CLEANUP_KEY: "true",
                _BROADCAST_THRESHOLD_KEY: "-1",
                _AQE_BROADCAST_THRESHOLD_KEY: threshold,
            },
        ):
            rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Materialise a result so that it remains readable after the operator returns."""
    return write_table(rows, make_unique_path(rows.sparkSession, "result"))


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that materialises intermediate tables, which are deleted when the context exits."""
    table_ids = count()
    with scratch_dir(spark, purpose) as staging_dir:
        yield lambda rows: write_table(rows, f"{staging_dir}/{next(table_ids)}")
