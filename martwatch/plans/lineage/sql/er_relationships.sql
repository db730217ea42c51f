-- The lineage edges and foreign keys of the manifests.
WITH declared AS (
    SELECT *, entry ->> 'resource_type' AS resource_type FROM document_entries WHERE file_name = 'manifest.json'
), tests AS (
    SELECT project_id, place, entry ->> 'attached_node' AS from_id,
           coalesce(nullif(entry ->> '$.test_metadata.kwargs.column_name', ''), entry ->> 'column_name')
               AS from_column,
           entry ->> '$.test_metadata.kwargs.field' AS to_column,
           if(json_array_length(entry, '$.refs') > 0,
              [coalesce(entry ->> '$.refs[0].name', entry ->> '$.refs[0][#-1]')],
              [entry ->> '$.sources[0][0]', entry ->> '$.sources[0][1]']) AS called
    FROM declared
    WHERE section = 'node' AND resource_type = 'test' AND (entry ->> '$.test_metadata.name') = 'relationships'
), targets AS (
    SELECT project_id, arg_min(unique_id, place) AS to_id,
           if(section = 'node', [entry ->> 'name'], [entry ->> 'source_name', entry ->> 'name']) AS called
    FROM declared WHERE section = 'source' OR resource_type = 'model' GROUP BY project_id, called
)
SELECT project_id, 'lineage' AS kind, unnest(entry ->> '$.depends_on.nodes[*]') AS from_id,
       NULL::VARCHAR AS from_column, unique_id AS to_id, NULL::VARCHAR AS to_column
FROM declared WHERE section = 'node' AND resource_type IN ('model', 'seed', 'snapshot')
UNION ALL
SELECT project_id, 'foreign_key', from_id, from_column, to_id, to_column
FROM tests JOIN targets USING (project_id, called)
WHERE from_id <> '' AND list_count(called) = len(called)
