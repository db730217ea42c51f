"""Builders for small test inputs. All names, addresses and log lines are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwatch.sources.schemas import INPUT_SCHEMAS

NOW = datetime(2025, 3, 15)


def ago(**duration):
    """Return NOW minus the given duration, as a naive UTC datetime."""
    return NOW - timedelta(**duration)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (which may omit columns). `schema` is a DDL string or input name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from a schema and rows as accepted by `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(folder, **inputs):
    """Write each named input to a Parquet file in `folder` and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, rows in inputs.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_event(
    code, node=None, *, invocation="run-1", status=None, kind=None, data=None, **info
):
    """Return the JSON log line for a build event. Extra keyword arguments are added to its `info` object."""
    node_info = {"unique_id": node, "node_status": status, "resource_type": kind}
    if isinstance(info.get("ts"), datetime):
        info["ts"] = f"{info['ts'].isoformat()}Z"
    return json.dumps(
        {
            "data": {"node_info": node_info, **(data or {})},
            "info": {"code": code, "invocation_id": invocation, **info},
        }
    )


def container_start(**settings):
    """Return the JSON log line for a container start event."""
    return json.dumps({"event": "container_start", **settings})


def make_log_rows(messages):
    """Build log rows one second apart, starting ten minutes before NOW. A dict message overrides column defaults."""
    rows = []
    for index, message in enumerate(messages):
        timestamp = ago(minutes=10) + timedelta(seconds=index)
        defaults = {
            "event_id": index,
            "logged_at": timestamp,
            "ingested_at": timestamp,
            "log_stream": "stream-1",
        }
        rows.append(
            defaults | (message if isinstance(message, dict) else {"message": message})
        )
    return rows


def make_log_lines(spark, messages):
    """Return the output of `make_log_rows` as a DataFrame."""
    return make_df(spark, "run_log_lines", make_log_rows(messages))


def project_files(spark, *files):
    """Build a DataFrame from (project, name, content) tuples, with IDs from 1. Dict content is serialized as JSON."""
    rows = [
        (
            file_id,
            project,
            name,
            NOW,
            json.dumps(content) if isinstance(content, dict) else content,
        )
        for file_id, (project, name, content) in enumerate(files, 1)
    ]
    return make_df(spark, "project_files", rows)
