"""Reference SQL for the jobs, used as documentation and to validate results on small datasets.

The statements are stored in the `sql` directories next to the jobs. They use the DuckDB dialect, reference
input tables by name, return timestamps in UTC, and omit surrogate keys and descriptions.
"""

import functools
import re
from pathlib import Path


@functools.cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name. A statement may reference others by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements()[name])
        if table in statements()
    ]
    return [
        *(upstream for dep in deps for upstream in _resolve_dependencies(dep)),
        name,
    ]


def definition(name: str) -> str:
    """Build a standalone query for the named statement, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{statements()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
