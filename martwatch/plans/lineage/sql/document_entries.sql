-- The members of the nodes and sources of catalogs and manifests, in document order.
SELECT project_id, file_name, project_name, section,
       unnest(map_keys(members)) AS unique_id, unnest(map_values(members)) AS entry,
       generate_subscripts(map_keys(members), 1) AS place
FROM (
    SELECT project_id, file_name, document ->> '$.metadata.project_name' AS project_name,
           unnest(['node', 'source']) AS section,
           try_cast(unnest([document -> '$.nodes', document -> '$.sources']) AS MAP(VARCHAR, JSON)) AS members
    FROM newest_documents
)
