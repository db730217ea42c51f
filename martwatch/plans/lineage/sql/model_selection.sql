-- The vertices that the selector +dim_*+ picks.
WITH named AS (
    SELECT project_id, unique_id, name, coalesce(kind = 'model' AND starts_with(name, 'dim_'), false) AS "matched"
    FROM graph_vertices
), flagged AS (
    SELECT *,
        EXISTS (SELECT 1 FROM graph_paths p JOIN named m ON m.project_id = p.project_id AND m.unique_id = p.to_id
                WHERE m.matched AND p.project_id = v.project_id AND p.from_id = v.unique_id) AS upstream,
        EXISTS (SELECT 1 FROM graph_paths p JOIN named m ON m.project_id = p.project_id AND m.unique_id = p.from_id
                WHERE m.matched AND p.project_id = v.project_id AND p.to_id = v.unique_id) AS downstream
    FROM named v
)
SELECT * FROM flagged WHERE "matched" OR upstream OR downstream
