-- The ten vertices of each project with the most edges.
SELECT project_id, (row_number() OVER (PARTITION BY project_id ORDER BY count(*) DESC, unique_id))::INT AS position,
       unique_id, name, count(*) AS degree
FROM (
    SELECT project_id, from_id AS unique_id, from_name AS name FROM model_graph_export
    UNION ALL SELECT project_id, to_id, to_name FROM model_graph_export
)
GROUP BY project_id, unique_id, name
QUALIFY position <= 10
