"""Column expressions for cleaning, splitting and matching strings."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def coalesce_or_empty(*columns: Column | str) -> Column:
    """Return the first non-null value, or an empty string if all are null."""
    return F.coalesce(*columns, F.lit(""))


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first non-null, non-empty string, or null if there is none."""
    empty = F.lit("")
    return F.coalesce(*(F.nullif(text, empty) for text in columns))


def substring_after_last(text: Column | str, separator: str = ".") -> Column:
    """Return the substring after the last separator, or the whole string if there is no separator."""
    return F.substring_index(text, separator, -1)


def comma_tokens(text: Column | str) -> Column:
    """Split on commas into trimmed, non-empty tokens, keeping duplicates. Null yields an empty array."""
    tokens = F.transform(
        F.split(coalesce_or_empty(text), ","), lambda token: strip(token)
    )
    return F.array_remove(tokens, "")


def concat_sorted_distinct(column: Column | str) -> Column:
    """Aggregate a group's distinct values into a comma-separated string, sorted by code point."""
    return F.array_join(F.sort_array(F.collect_set(column)), ", ")


def matches_glob(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a glob pattern. Only the `*` wildcard is supported."""
    escaped = re.sub(r"([\\%_])", r"\\\1", pattern)
    return F.like(text, F.lit(escaped.replace("*", "%")))


def is_selected(value: Column | str, allowed_values: Collection[str]) -> Column:
    """Check whether the value is in `allowed_values`. An empty collection matches everything."""
    column = F.col(value) if isinstance(value, str) else value
    return column.isin(list(allowed_values)) if allowed_values else F.lit(True)
