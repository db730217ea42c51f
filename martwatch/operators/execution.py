"""Utilities for reusing intermediate results and controlling parallelism."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwatch.sources.workspace import get_checkpoint_folder

Result = TypeVar("Result")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result can be reused and survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def reuse_shuffle(rows: DataFrame, clustered_by: Sequence[str] = ()) -> DataFrame:
    """Add an optimizer barrier so all branches of a plan reuse the shuffle that produces `rows`.

    Spark only reuses identical exchanges, and predicate pushdown and column pruning make them differ
    between branches. A generator blocks both optimizations. The `clustered_by` columns bypass the
    generator so that Spark still recognizes the partitioning.
    """
    packed_columns = ", ".join(
        f"`{column}`" for column in rows.columns if column not in clustered_by
    )
    return rows.selectExpr(f"inline(array(struct({packed_columns})))", *clustered_by)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan before expensive parsing if it would use fewer than half of the cores.

    Text compresses well, so even a single-partition file can take many seconds to process.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
