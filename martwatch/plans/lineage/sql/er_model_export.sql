-- The size of each project's entity-relationship model.
SELECT project_id,
       project_id IN (SELECT project_id FROM newest_documents WHERE file_name = 'manifest.json') AS has_manifest,
       count(*) FILTER (kind = 'node') AS node_entities, count(*) FILTER (kind = 'source') AS source_entities,
       count(*) FILTER (kind = 'column') AS column_count, count(*) FILTER (kind = 'lineage') AS lineage_edges,
       count(*) FILTER (kind = 'foreign_key') AS foreign_key_edges
FROM newest_documents
LEFT JOIN (
    SELECT project_id, kind FROM catalog_entities
    UNION ALL SELECT project_id, 'column' FROM catalog_columns
    UNION ALL SELECT project_id, kind FROM er_relationships
) USING (project_id)
WHERE file_name = 'catalog.json'
GROUP BY project_id
