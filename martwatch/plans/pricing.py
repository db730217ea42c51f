"""Pricing for the managed Spark service, which measures capacity in data processing units (DPUs)."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service's list price.
USD_PER_DPU_HOUR = 0.44


class WorkerSize(NamedTuple):
    """The capacity of one worker."""

    dpu_per_worker: float
    memory_gb: int
    vcpus: int


# The service's worker types. Unknown types are billed as the default type.
WORKER_SIZES = {
    "G.025X": WorkerSize(0.25, 2, 2),
    "G.1X": WorkerSize(1.0, 16, 4),
    "G.2X": WorkerSize(2.0, 32, 8),
    "Z.2X": WorkerSize(2.0, 64, 8),
}
DEFAULT_WORKER_TYPE = "G.1X"


def resolve_billed_worker(worker_type: Column) -> Column:
    """Map a reported worker type to a struct of its `billed_type` and `WorkerSize` fields."""

    def build_worker_struct(name: str) -> Column:
        fields = {"billed_type": name, **WORKER_SIZES[name]._asdict()}
        return F.struct(*(F.lit(value).alias(field) for field, value in fields.items()))

    cases = (
        F.when(worker_type == name, build_worker_struct(name)) for name in WORKER_SIZES
    )
    return F.coalesce(*cases, build_worker_struct(DEFAULT_WORKER_TYPE))
