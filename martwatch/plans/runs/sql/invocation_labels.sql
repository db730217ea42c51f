-- A label for each invocation with completed models.
SELECT invocation_id, min(start_time) AS started,
       string_agg(DISTINCT entity, ', ' ORDER BY entity) || ' | '
           || coalesce(strftime(started, '%Y-%m-%d %H:%M'), '—') || ' | ' || invocation_id[:10] AS label
FROM model_run_status
WHERE final_status <> 'running'
GROUP BY invocation_id
