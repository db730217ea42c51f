-- What lies downstream of each failure. No shortest path is longer than the number of vertices reached.
WITH RECURSIVE failed AS (
    SELECT DISTINCT project_id, result ->> 'unique_id' AS unique_id
    FROM (SELECT project_id, unnest(document -> '$.results[*]') AS result
          FROM newest_documents WHERE file_name = 'run_results.json')
    WHERE (result ->> 'status') IN ('error', 'fail')
), walks AS (
    SELECT p.project_id, from_id AS failed_id, from_id AS affected_id, 0 AS hops, count(*) AS longest
    FROM graph_paths p JOIN failed f ON f.project_id = p.project_id AND f.unique_id = p.from_id
    GROUP BY p.project_id, from_id
    UNION
    SELECT w.project_id, failed_id, e.to_id, hops + 1, longest
    FROM walks w JOIN model_graph_export e ON e.project_id = w.project_id AND e.from_id = w.affected_id
    WHERE hops < longest
)
SELECT w.project_id, failed_id, affected_id, min(hops) AS hops, count(f.unique_id) > 0 AS also_failed
FROM walks w LEFT JOIN failed f ON f.project_id = w.project_id AND f.unique_id = w.affected_id
WHERE failed_id <> affected_id
GROUP BY w.project_id, failed_id, affected_id
