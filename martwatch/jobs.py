"""Every ready-made job by name. Each takes a session and a folder of inputs, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwatch.plans.flows import queries as flows
from martwatch.plans.lineage import queries as lineage
from martwatch.plans.metrics import queries as metrics
from martwatch.plans.runs import queries as runs
from martwatch.plans.warehouse import queries as warehouse
from martwatch.plans.workflows import queries as workflows
from martwatch.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (warehouse, runs, workflows, metrics, lineage, flows, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
