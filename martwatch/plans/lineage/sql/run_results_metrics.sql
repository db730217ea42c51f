-- The totals and per-node metrics of every readable result document.
WITH readable AS (
    SELECT file_id, try_cast(content AS JSON) AS document FROM project_files
    WHERE file_name = 'run_results.json' AND json_type(document) = 'OBJECT'
), nodes AS (
    SELECT file_id, position::INT AS position, coalesce(result ->> 'unique_id', 'unknown') AS unique_id,
           coalesce(result ->> 'status', 'unknown') AS status,
           coalesce((result ->> 'execution_time')::DOUBLE, 0) AS seconds, split_part(unique_id, '.', -1) AS model_name
    FROM (SELECT file_id, unnest(document -> '$.results[*]') AS result,
                 generate_subscripts(json_extract(document, '$.results[*]'), 1) AS position FROM readable)
), totals AS (
    SELECT file_id, [count(position), count(*) FILTER (status IN ('success', 'pass')),
                     count(*) FILTER (status IN ('error', 'fail')), count(*) FILTER (status = 'skipped'),
                     coalesce(sum(seconds), 0)] AS figures
    FROM readable LEFT JOIN nodes USING (file_id) GROUP BY file_id
)
SELECT file_id, position, 'ModelExecutionTime' AS metric_name, seconds AS value, 'Seconds' AS unit, model_name,
       if(unique_id LIKE '%.%', split_part(unique_id, '.', 1), 'unknown') AS resource_type, NULL::VARCHAR AS status
FROM nodes
UNION ALL
SELECT file_id, position, 'ModelStatus', if(status IN ('success', 'pass'), 1, 0), 'Count', model_name, NULL, status
FROM nodes
UNION ALL
SELECT file_id, 0, unnest(['ModelsTotal', 'ModelsPassed', 'ModelsFailed', 'ModelsSkipped', 'TotalExecutionTime']),
       unnest(figures), unnest(['Count', 'Count', 'Count', 'Count', 'Seconds']), NULL, NULL, NULL
FROM totals
