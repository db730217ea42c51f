-- Each model's durations.
SELECT entity, model_name, count(*) AS runs,
       avg(duration_s) AS avg_s, min(duration_s) AS min_s, max(duration_s) AS max_s,
       string_agg(DISTINCT invocation_id, ', ' ORDER BY invocation_id) AS invocation_ids
FROM model_run_status
WHERE final_status <> 'running' AND duration_s IS NOT NULL
GROUP BY entity, model_name
