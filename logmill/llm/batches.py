"""Executor-side helpers for processing Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Vectorized code uses tens of bytes of memory per byte of text, so batches are split into chunks of about this size.
CHUNK_BYTES = 1 << 19
BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 512


class WorkerSingleton:
    """An expensive object, built once per Python worker from broadcast arguments and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._state.value
        if "instance" not in state:
            state["instance"] = self._build(*state["arguments"])
        return state["instance"]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert sizes to boundary offsets: their prefix sums, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Partition a sequence into contiguous slices of about ``target_size`` each, without splitting any element."""
    splits = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[1:] // target_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(sizes)])
        if stop > start
    ]


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group whole texts into chunks of about ``chunk_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized function to a text column in chunks. Other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_texts(texts)])

    return F.arrow_udf(apply, return_type)(text.cast("string"))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples, converting one slice at a time to limit memory use."""
    for batch in batches:
        step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, transferring rows in Arrow batches of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(
            func(iter_rows(batches)), _estimate_row_size, BATCH_BYTES
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return df.mapInArrow(apply, schema_ddl)


def batch_by_size(
    items: Iterable, size_func: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches with a total size of about ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_func(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _estimate_row_size(row: tuple) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        len(value)
        for value in row
        if isinstance(value, str | bytes | list | np.ndarray)
    )
