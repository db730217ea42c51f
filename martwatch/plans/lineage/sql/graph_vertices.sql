-- The models, seeds, snapshots and sources of the manifests.
SELECT project_id, unique_id, if(section = 'source', 'source', entry ->> 'resource_type') AS kind,
       entry ->> 'name' AS name, entry ->> 'schema' AS schema_name,
       (entry ->> 'package_name') = project_name AS own_package, entry ->> '$.depends_on.nodes[*]' AS parents
FROM document_entries
WHERE file_name = 'manifest.json' AND (section = 'source' OR kind IN ('model', 'seed', 'snapshot'))
