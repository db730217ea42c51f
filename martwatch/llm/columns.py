"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 128


def passthrough_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the backtick-quoted names of all columns not in `exclude` (case-insensitive)."""
    excluded_names = {name.lower() for name in exclude}
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def pack_passthrough_columns(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack the `passthrough_columns` into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(*passthrough_columns(df, exclude)).alias("row")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def scan_array(column: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an integer array, starting from 0. Works in chunks, as each append copies the array."""

    def scan_chunk(scanned_chunks: Column, chunk: Column) -> Column:
        carry = F.slice(F.element_at(scanned_chunks, -1), -1, 1)
        prefixes = F.aggregate(
            chunk,
            carry,
            lambda acc, x: F.array_append(acc, merge(F.element_at(acc, -1), x)),
        )
        return F.array_append(scanned_chunks, F.slice(prefixes, 2, _SCAN_CHUNK_SIZE))

    def scan_in_chunks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        chunks = F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_CHUNK_SIZE)
        )
        initial_value = F.array(F.array(F.lit(0))).cast("array<array<int>>")
        return F.slice(
            F.flatten(F.aggregate(chunks, initial_value, scan_chunk)), 2, F.size(values)
        )

    return bind_once(column, scan_in_chunks)


def held_out(num_folds: int, holdout_fold: int) -> Column:
    """Check whether a document is in the holdout fold, based on the CRC-32 of its `doc_id`."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
        == holdout_fold
    )
