"""Command-line interface: `python -m martwatch JOB SOURCE [options]`. Job parameters are exposed as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from martwatch.functions.times import TimeWindow
from martwatch.jobs import JOBS
from martwatch.plans.metrics.series import SessionNaming
from martwatch.session import build_session, create_local_session
from martwatch.sources.text_files import write_csv, write_json_lines

Jobs = Mapping[str, Callable[..., DataFrame]]

OUTPUT_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv,
    "json": write_json_lines,
}


def time_window(text: str) -> TimeWindow:
    """Parse `START/END` into a time window. Either bound may be empty."""
    try:
        start, end = (
            datetime.fromisoformat(bound) if bound else None
            for bound in text.split("/")
        )
        return TimeWindow(start, end)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected START/END as ISO-8601 instants: {error}"
        ) from error


def _get_argument_options(kind: type) -> dict:
    """Return the `add_argument` keyword arguments for a parameter of the given type."""
    if isinstance(kind, UnionType):
        (kind,) = set(typing.get_args(kind)) - {NoneType}
    if typing.get_origin(kind) in (Collection, Sequence):
        return {"nargs": "*"}
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if kind is TimeWindow:
        return {"type": time_window, "metavar": "START/END"}
    if kind is SessionNaming:
        return {
            "type": lambda text: SessionNaming(*text.split(",")),
            "metavar": "PREFIX[,LEGACY_PREFIX]",
        }
    return {"type": datetime.fromisoformat if kind is datetime else kind}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="martwatch", description="Run a job on a folder of inputs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("source", help="the folder of inputs")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, its first rows are shown",
        )
        subparser.add_argument(
            "--output-format", choices=OUTPUT_WRITERS, default="parquet"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many cores of this machine"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=parameter.default,
                **_get_argument_options(parameter.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, output_format, cores = map(
        options.pop, ("job", "output", "output_format", "local_cores")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("martwatch").setLevel(logging.INFO)
    result_df: DataFrame = jobs[job_name](
        create_local_session(cores) if cores else build_session(), **options
    )
    if output_path:
        OUTPUT_WRITERS[output_format](result_df, output_path)
    else:
        result_df.show(truncate=60)
