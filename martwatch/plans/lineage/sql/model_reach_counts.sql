-- The numbers of other vertices up- and downstream of each vertex.
WITH pairs AS (
    SELECT p.*, v.kind FROM graph_paths p JOIN graph_vertices v ON v.project_id = p.project_id AND unique_id = from_id
    WHERE from_id <> to_id
)
SELECT project_id, unique_id,
       (SELECT count(*) FROM pairs p WHERE p.project_id = v.project_id AND to_id = unique_id) AS upstream_count,
       (SELECT count(*) FROM pairs p WHERE p.project_id = v.project_id AND from_id = unique_id) AS downstream_count,
       (SELECT count(*) FROM pairs p WHERE p.project_id = v.project_id AND to_id = unique_id AND p.kind = 'source')
           AS source_count
FROM graph_vertices v
