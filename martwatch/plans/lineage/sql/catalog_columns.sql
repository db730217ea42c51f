-- The columns of the catalogs' tables and views.
WITH members AS (
    SELECT project_id, section AS kind, unique_id AS entity_unique_id, entry ->> '$.metadata.name' AS entity_name,
           unnest(map_keys(listed)) AS column_key, unnest(map_values(listed)) AS c,
           generate_subscripts(map_keys(listed), 1) AS column_place
    FROM (SELECT *, try_cast(entry -> '$.columns' AS MAP(VARCHAR, JSON)) AS listed FROM document_entries)
    WHERE file_name = 'catalog.json'
)
SELECT project_id, kind, entity_unique_id,
       (row_number() OVER (PARTITION BY project_id, kind, entity_unique_id
                           ORDER BY (c ->> 'index')::INT NULLS LAST, column_place))::INT AS position,
       entity_name, (c ->> 'index')::INT AS column_index, coalesce(c ->> 'name', column_key) AS column_name,
       c ->> 'type' AS column_type, c ->> 'comment' AS column_comment
FROM members
