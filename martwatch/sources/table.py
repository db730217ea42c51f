"""Parquet tables with atomic commits.

Plain Parquet has no UPDATE or MERGE, and overwriting a folder exposes partial writes. Each write
therefore goes to a new `segment=...` folder, followed by a small commit file listing the table's
active segments. A job that stops before committing leaves the table unchanged. The commit also
stores the job's progress, such as the last batch applied, so data and progress stay consistent.

Files are never overwritten or deleted. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwatch.operators.joins import filter_by_keys
from martwatch.sources.commits import CommitLog, list_child_names

# Number of same-generation segments compacted into one segment of the next generation. For a
# stream, this keeps both the active segment count and the write amplification logarithmic.
SEGMENTS_PER_COMPACTION = 8

# Parquet write options that let key lookups on sorted files skip most non-matching rows.
LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types don't match the table schema."""


def validate_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise `SchemaMismatchError` if column names or types differ, ignoring column order."""
    found, required = (
        {column.simpleString() for column in schema} for schema in (actual, expected)
    )
    if found != required:
        raise SchemaMismatchError(
            f"{table}: missing {sorted(required - found)}, unexpected {sorted(found - required)}"
        )


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict = field(default_factory=dict)
    generations: dict[str, int] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Table:
    """A persistent table supporting atomic replace and append. Each file is sorted by the `sort_by` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._sort_by = sort_by
        self._commits = CommitLog(spark, f"{path}/_commits")
        self._known = _Commit()

    def exists(self) -> bool:
        """Return whether the table has any commit, even a schema-only one."""
        return self._head().number > 0

    def schema(self) -> StructType:
        """Return the table schema. The table must exist."""
        return StructType.fromJson(self._existing_head().schema)

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the last committed progress value for `name`, or `default` if unset."""
        return self._head().progress.get(name, default)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table; later writes don't affect the result."""
        head = self._existing_head()
        return self._read(head, list(head.generations))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.exists():
            self._commit(_Commit(), schema.jsonValue(), {}, {})

    def replace(self, df: DataFrame, **progress: Any) -> DataFrame:
        """Replace the table contents with `df`, discard earlier progress and return the new snapshot."""
        self._commit(
            self._head(), df.schema.jsonValue(), {self._write(df): 0}, progress
        )
        return self.read()

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append `df`, creating the table if it doesn't exist."""
        head = self._compact(self._head())
        if head.number:
            validate_schema(df.schema, StructType.fromJson(head.schema), self.path)
        generations = {**head.generations, self._write(df): 0}
        self._commit(
            head,
            head.schema or df.schema.jsonValue(),
            generations,
            {**head.progress, **progress},
        )

    def unused_segments(self) -> list[str]:
        """List superseded and uncommitted segments, which can be deleted once no job is using them."""
        active_segments = self._head().generations
        segments = (
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith("segment=")
        )
        return [name for name in segments if name not in active_segments]

    def _head(self) -> _Commit:
        version = self._commits.last_number(self._known.number)
        if version != self._known.number:
            self._known = _Commit(**self._commits.read(version))
        return self._known

    def _existing_head(self) -> _Commit:
        head = self._head()
        if not head.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return head

    def _commit(
        self, parent: _Commit, schema: dict, generations: dict[str, int], progress: dict
    ) -> _Commit:
        commit = _Commit(parent.number + 1, schema, generations, progress)
        self._commits.write(commit.number, asdict(commit))
        self._known = commit
        return commit

    def _write(self, df: DataFrame) -> str:
        segment = f"segment={uuid.uuid4()}"
        writer = df.write
        if self._sort_by:
            bloom_filter_options = {
                f"parquet.bloom.filter.enabled#{key}": True for key in self._sort_by
            }
            sorted_df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
            writer = sorted_df.write.options(**LOOKUP_OPTIONS, **bloom_filter_options)
        writer.parquet(f"{self.path}/{segment}", partitionBy=self._partition_by or None)
        return segment

    def _read(self, head: _Commit, segments: list[str]) -> DataFrame:
        schema = StructType.fromJson(head.schema)
        if not segments:
            return self.spark.range(0).select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{segment}" for segment in segments)).to(
            schema.toNullable()
        )

    def _compact(self, head: _Commit) -> _Commit:
        candidates = list(head.generations)[-SEGMENTS_PER_COMPACTION:]
        generations = {head.generations[segment] for segment in candidates}
        if len(candidates) < SEGMENTS_PER_COMPACTION or len(generations) > 1:
            return head
        active_segments = {
            name: head.generations[name]
            for name in head.generations
            if name not in candidates
        }
        active_segments[self._write(self._read(head, candidates))] = (
            generations.pop() + 1
        )
        return self._compact(
            self._commit(head, head.schema, active_segments, head.progress)
        )


class KeyedTable(Table):
    """A merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    An upsert writes only the incoming rows. `merge` reduces the rows from multiple upserts to one
    row per key. It runs on both read and compaction, so it must be associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by, sort_by)
        self.merge = merge

    def upsert(self, df: DataFrame, **progress: Any) -> None:
        """Insert new keys and merge into existing ones. `df` must already be merged to one row per key."""
        self.append(df, **progress)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, filtering before the merge to avoid shuffling other rows."""
        head = self._existing_head()
        return self.merge(
            filter_by_keys(super()._read(head, list(head.generations)), keys)
        )

    def _read(self, head: _Commit, segments: list[str]) -> DataFrame:
        df = super()._read(head, segments)
        return self.merge(df).select(df.columns) if len(segments) > 1 else df
