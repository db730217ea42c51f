-- The models whose outcome changed at least twice from one run to the next.
SELECT entity, model_name, count(*) AS runs, count(*) FILTER (final_status = 'error') AS failures,
       count(*) FILTER (final_status <> previous) AS flips,
       last(final_status ORDER BY start_time, invocation_id) AS last_status
FROM (
    SELECT *, lag(final_status) OVER (PARTITION BY entity, model_name ORDER BY start_time, invocation_id) AS previous
    FROM model_run_status WHERE final_status IN ('OK', 'error') AND start_time IS NOT NULL
)
GROUP BY entity, model_name
HAVING flips >= 2
