-- Every pair of vertices with a path of one or more edges between them.
WITH RECURSIVE paths AS (
    SELECT project_id, from_id, to_id FROM model_graph_export
    UNION
    SELECT p.project_id, p.from_id, e.to_id
    FROM paths p JOIN model_graph_export e ON e.project_id = p.project_id AND e.from_id = p.to_id
)
SELECT * FROM paths
