"""Extract tables, views and columns from catalog documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.plans.lineage.documents import COLUMN_SCHEMA, explode_entries


def _parse_bigint(value: Column) -> Column:
    """Cast a JSON value to bigint, returning null unless it is a whole number."""
    number = F.to_json(value).try_cast("decimal(38,18)")
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def _sort_columns(columns: Column) -> Column:
    """Sort an entity's columns by index, nulls last, breaking ties by document order."""

    def with_sort_key(entry: Column, position: Column) -> Column:
        column = entry["value"]
        metadata = F.struct(
            column["index"].alias("index"),
            F.coalesce(column["name"], entry["key"]).alias("name"),
            column["type"].alias("type"),
            column["comment"].alias("comment"),
        )
        return F.struct(
            column["index"].isNull(),
            column["index"],
            position,
            metadata.alias("column"),
        )

    parsed = F.transform_values(
        columns, lambda _, text: F.from_json(text, COLUMN_SCHEMA)
    )
    sorted_columns = F.sort_array(F.transform(F.map_entries(parsed), with_sort_key))[
        "column"
    ]
    return F.coalesce(sorted_columns, F.array())


def parse_catalog_entities(catalogs: DataFrame) -> DataFrame:
    """Return one row per table or view, with its `columns` as a sorted array."""
    return explode_entries(catalogs).select(
        "project_id",
        F.col("section").alias("kind"),
        "unique_id",
        F.col("entry.metadata.type").alias("entity_type"),
        F.col("entry.metadata.database").alias("database_name"),
        F.col("entry.metadata.schema").alias("schema_name"),
        "entry.metadata.name",
        "entry.metadata.owner",
        _parse_bigint(F.col("entry.stats.row_count.value")).alias("row_count"),
        F.coalesce(F.array_size(F.map_keys("entry.columns")), F.lit(0)).alias(
            "column_count"
        ),
        "entry.metadata.comment",
        _sort_columns(F.col("entry.columns")).alias("columns"),
    )


def drop_nested_columns(entities: DataFrame) -> DataFrame:
    """Drop the `columns` array from the output of `parse_catalog_entities`."""
    return entities.drop("columns")


def explode_columns(entities: DataFrame) -> DataFrame:
    """Explode the output of `parse_catalog_entities` to one row per column, numbered within its entity."""
    return entities.selectExpr(
        "project_id", "kind", "unique_id", "name", "posexplode(columns)"
    ).selectExpr(
        "project_id",
        "kind",
        "unique_id AS entity_unique_id",
        "pos + 1 AS position",
        "name AS entity_name",
        "col.index AS column_index",
        "col.name AS column_name",
        "col.type AS column_type",
        "col.comment AS column_comment",
    )


def detect_column_changes(catalogs: DataFrame) -> DataFrame:
    """Return the columns added, removed or retyped between the catalogs from `get_last_two_documents`.

    Columns are matched by key. All columns of an added or removed entity are included, and a change
    to or from a null type counts as a type change.
    """
    columns = explode_entries(catalogs, "is_new").selectExpr(
        "*", "explode(entry.columns) AS (column_name, described)"
    )
    is_new = F.col("is_new")
    column_type = F.from_json("described", COLUMN_SCHEMA)["type"]
    change = (
        F.when(F.bool_and(is_new), "added")
        .when(F.bool_or(is_new), "retyped")
        .otherwise("removed")
    )
    diff = columns.groupBy("project_id", "unique_id", "column_name").agg(
        change.alias("change"),
        F.max(F.when(~is_new, column_type)).alias("old_type"),
        F.max(F.when(is_new, column_type)).alias("new_type"),
    )
    return diff.filter("change != 'retyped' OR NOT old_type <=> new_type")
