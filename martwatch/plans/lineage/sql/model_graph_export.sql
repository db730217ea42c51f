-- The distinct edges between vertices.
SELECT DISTINCT project_id, unique_id AS from_id, name AS from_name, to_id, to_name
FROM graph_vertices
JOIN (
    SELECT project_id, unnest(parents) AS unique_id, v.unique_id AS to_id, name AS to_name
    FROM graph_vertices v WHERE kind <> 'source'
) USING (project_id, unique_id)
