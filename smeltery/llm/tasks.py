"""Helpers for running this package's code on executors over size-bounded Arrow batch slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import smeltery
from smeltery.storage.scratch import scratch_folder

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Small enough that the arrays derived from a slice still fit in the CPU cache.
SLICE_BYTES = 1 << 19

_LIBRARY_ARCHIVE_NAME = "smeltery-tasks.zip"
_distribution_lock = Lock()


def batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create a scalar Arrow UDF that applies `func` to slices of a single column."""
    _distribute_library(spark)

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(chunk) for array in arrays for chunk in slice_batch(array, slice_bytes)
        )

    return arrow_udf(apply_to_slices, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of record batch slices."""
    _distribute_library(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            chunk for batch in batches for chunk in slice_batch(batch, slice_bytes)
        )

    return df.mapInArrow(apply_to_slices, schema)


def slice_batch(batch: Batch, max_bytes: int) -> Iterator[Batch]:
    """Yield consecutive slices of at most `max_bytes`. An oversized row gets its own slice."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
    else:
        yield from slice_batch(batch[: len(batch) // 2], max_bytes)
        yield from slice_batch(batch[len(batch) // 2 :], max_bytes)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group batches sorted by `keys`, yielding each key with an iterator over its batches."""

    def iter_key_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            row_keys = list(zip(*(batch[key].to_pylist() for key in keys)))
            starts = [
                i
                for i, row_key in enumerate(row_keys)
                if i == 0 or row_key != row_keys[i - 1]
            ]
            for start, end in pairwise([*starts, len(row_keys)]):
                yield row_keys[start], batch[start:end]

    for key, runs in groupby(iter_key_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), runs)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those that start later."""
    sc = spark.sparkContext
    package_dir = Path(smeltery.__file__).parent
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            file.endswith(_LIBRARY_ARCHIVE_NAME) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.write(file, file.relative_to(package_dir.parent))
        archive_path = scratch_folder(spark, "code") / _LIBRARY_ARCHIVE_NAME
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.path)
