-- Each vertex's longest path from a vertex without parents, unless a cycle leads to it.
WITH RECURSIVE cyclic AS (
    SELECT project_id, from_id FROM graph_paths WHERE from_id = to_id
), stuck AS (
    SELECT project_id, to_id AS unique_id, if(bool_or(from_id = to_id), 'cycle', 'blocked') AS status
    FROM graph_paths JOIN cyclic USING (project_id, from_id) GROUP BY project_id, to_id
), steps AS (
    SELECT project_id, unique_id, 0 AS wave FROM graph_vertices ANTI JOIN stuck USING (project_id, unique_id)
    UNION
    SELECT e.project_id, to_id, wave + 1
    FROM steps s JOIN model_graph_export e ON e.project_id = s.project_id AND e.from_id = s.unique_id
    ANTI JOIN stuck ON stuck.project_id = e.project_id AND stuck.unique_id = e.to_id
)
SELECT project_id, unique_id, kind, coalesce(status, 'buildable') AS status, max(wave) AS wave
FROM graph_vertices LEFT JOIN stuck USING (project_id, unique_id) LEFT JOIN steps USING (project_id, unique_id)
GROUP BY ALL
