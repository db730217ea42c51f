-- The degrees of the vertices within each project's own package.
WITH own AS (
    SELECT * FROM graph_vertices WHERE own_package
), inside AS (
    SELECT e.* FROM model_graph_export e
    SEMI JOIN own a ON a.project_id = e.project_id AND a.unique_id = e.from_id
    SEMI JOIN own b ON b.project_id = e.project_id AND b.unique_id = e.to_id
)
SELECT project_id, unique_id, kind, name, schema_name,
       (SELECT count(*) FROM inside e WHERE e.project_id = v.project_id AND to_id = unique_id) AS in_degree,
       (SELECT count(*) FROM inside e WHERE e.project_id = v.project_id AND from_id = unique_id) AS out_degree
FROM own v
