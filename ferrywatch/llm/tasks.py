"""Helpers for running vectorised code on size-bounded blocks in Spark tasks and shipping this package to executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferrywatch.llm.arrays import slice_by_size
from ferrywatch.llm.texts import Texts
from ferrywatch.sources.filesystem import Folder
from ferrywatch.sources.workspace import make_unique_path

# Bytes of text per block. Working memory is a few dozen times the larger of this and the longest text.
BLOCK_BYTES = 2**21

Columns = Sequence[Any]

_contexts_with_package: WeakSet = WeakSet()


def _iter_python_files(folder: Any, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_python_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors via shared storage, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_python_files(files("ferrywatch"), "ferrywatch"):
            archive.writestr(name, source)
    folder = Folder(spark, make_unique_path(spark, "package"))
    folder.write_bytes("ferrywatch-tasks.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder / "ferrywatch-tasks.zip")
    _contexts_with_package.add(spark.sparkContext)


def _make_batch_factory(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def _block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to bound the size of a string or binary column in each block."""
    for batch in batches:
        for row_slice in _block_slices(batch[column], block_bytes):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns in ``schema`` order."""
    ship_package(df.sparkSession)
    to_batch = _make_batch_factory(schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows. ``df`` must have a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and stream each group through ``func`` in batches."""
    ship_package(df.sparkSession)
    to_batch = _make_batch_factory(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(to_batch, func(batches))

    return df.groupBy(key).applyInArrow(apply, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[Texts], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that computes one value per text, so the other columns stay in the JVM."""
    ship_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(Texts.of(texts[row_slice]))
                for row_slice in _block_slices(texts, BLOCK_BYTES)
            ]
        )

    return F.arrow_udf(apply, return_type)


def group_records_by_text(
    text_idx: np.ndarray, num_texts: int, **fields: Any
) -> pa.Array:
    """Group records into one list for each of ``num_texts`` texts. Records must be sorted by text index."""
    offsets = np.searchsorted(text_idx, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
