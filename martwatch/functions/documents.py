"""Column expressions for parsing JSON and CSV strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV field: an optional quoted section (quotes are escaped by doubling), followed by unquoted characters.
_CSV_CELL = r'(?:"(?:[^"]++|"")*+"?)?[^,\r\n]*+'
_CSV_RECORD = rf"(?=[^\r\n]){_CSV_CELL}(?:,{_CSV_CELL})*+"


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse text that is exactly one complete JSON object; any other text gives null.

    On its own, `from_json` returns the leading fields of a cut-off object and overlooks trailing
    text. Here the text is parsed as the first item of a list that has to end in a marker, which
    only a complete value allows. A field of an unexpected type is null, as is a list or map with
    such an item, and the other fields are kept. To keep the other items, declare them as strings,
    which take any JSON as text, and parse each by itself.

    The result is a one-row generator, to be used directly in a `select`. That keeps the optimizer
    from copying the parse into every filter on one of its fields.
    """
    wrapped_json = F.concat(F.lit("["), text, F.lit(",null]"))
    items = F.from_json(
        wrapped_json, f"array<struct<{schema}>>", {"allowSingleQuotes": "false"}
    )

    def unwrap_object(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & F.get(parsed, 1).isNull(), F.get(parsed, 0)
        )

    return F.explode(F.transform(F.array(items), unwrap_object))


def csv_records(text: Column | str) -> Column:
    """Split CSV text into non-empty records, preserving order. Line breaks inside quotes don't end a record."""
    return F.regexp_extract_all(text, F.lit(_CSV_RECORD), 0)
