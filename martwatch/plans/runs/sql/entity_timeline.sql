-- The span and worst status of each entity in each invocation.
SELECT invocation_id, entity, min(start_time) AS start_time, max(end_time) AS end_time,
       ['OK', 'unknown', 'running', 'error'][max(CASE final_status WHEN 'error' THEN 4 WHEN 'running' THEN 3
           WHEN 'OK' THEN 1 WHEN 'skipped' THEN 1 ELSE 2 END)] AS final_status,
       count(*) AS model_count, count(*) FILTER (final_status = 'error') AS error_count,
       (epoch_us(coalesce(max(end_time), TIMESTAMP '2025-03-15')) - epoch_us(min(start_time))) / 1e6 AS duration_s
FROM model_run_status
WHERE start_time IS NOT NULL
GROUP BY invocation_id, entity
