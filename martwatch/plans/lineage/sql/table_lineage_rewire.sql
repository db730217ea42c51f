-- The edges between sources and base tables, following lineage through everything else.
WITH RECURSIVE kept AS (
    SELECT project_id, unique_id FROM catalog_entities WHERE kind = 'source' OR upper(entity_type) = 'BASE TABLE'
), leaving AS (
    SELECT r.* FROM er_relationships r SEMI JOIN kept k ON k.project_id = r.project_id AND k.unique_id = r.from_id
), paths AS (
    SELECT project_id, from_id, to_id FROM leaving WHERE kind = 'lineage'
    UNION
    SELECT p.project_id, p.from_id, r.to_id
    FROM paths p
    JOIN er_relationships r ON r.kind = 'lineage' AND r.project_id = p.project_id AND r.from_id = p.to_id
    ANTI JOIN kept k ON k.project_id = p.project_id AND k.unique_id = p.to_id
)
SELECT e.*
FROM (
    SELECT * FROM leaving WHERE kind = 'foreign_key'
    UNION ALL BY NAME SELECT 'lineage' AS kind, * FROM paths WHERE from_id <> to_id
) e
SEMI JOIN kept k ON k.project_id = e.project_id AND k.unique_id = e.to_id
