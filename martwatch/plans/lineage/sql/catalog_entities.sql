-- The tables and views of the catalogs.
SELECT project_id, section AS kind, unique_id, entry ->> '$.metadata.type' AS entity_type,
       entry ->> '$.metadata.database' AS database_name, entry ->> '$.metadata.schema' AS schema_name,
       entry ->> '$.metadata.name' AS name, entry ->> '$.metadata.owner' AS owner,
       try_cast(regexp_extract((entry -> '$.stats.row_count.value')::VARCHAR, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)
           AS row_count,
       coalesce(len(json_keys(entry, '$.columns')), 0)::INT AS column_count,
       entry ->> '$.metadata.comment' AS comment
FROM document_entries
WHERE file_name = 'catalog.json'
