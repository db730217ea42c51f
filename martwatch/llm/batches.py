"""Helpers for applying Python functions to size-bounded Arrow batches."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

import martwatch.llm
from martwatch.llm.columns import passthrough_columns

# Serialize this package's code with each task, so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(martwatch.llm)

SLICE_SIZE = 1 << 20


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into (offset, length) slices whose total size, excluding the last item, is below `limit`."""
    _, offsets, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // limit, return_index=True, return_counts=True
    )
    return zip(offsets.tolist(), lengths.tolist())


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have size 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `column`, without a shuffle.

    Each slice holds about `slice_size` bytes or list elements, so large values don't exhaust worker memory.
    Invalid UTF-8 bytes in a string input column are replaced with U+FFFD.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.select(*passthrough_columns(df, added_schema.names)).schema
    passthrough_idx = [
        idx for idx, name in enumerate(df.columns) if name in passthrough_schema.names
    ]
    col_idx = list(map(str.lower, df.columns)).index(column)
    names = [*passthrough_schema.names, *added_schema.names]

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for offset, length in split_by_size(value_sizes(batch[col_idx]), slice_size):
            chunk = batch.slice(offset, length)
            yield pa.RecordBatch.from_arrays(
                [*chunk.select(passthrough_idx).columns, *compute(chunk[col_idx])],
                names,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(map(process_batch, batches))
        _release_memory()

    # Use positional column names, because `mapInArrow` treats a dot in a name as nested field access.
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    if isinstance(df.schema[col_idx].dataType, StringType):
        positional_df = positional_df.withColumn(
            str(col_idx), F.make_valid_utf8(str(col_idx))
        )
    return positional_df.mapInArrow(
        process_partition, StructType([*passthrough_schema, *added_schema])
    )
