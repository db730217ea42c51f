-- The status of every model and data test.
SELECT resource_type = 'test' AS is_test, invocation_id, entity, model_name,
       coalesce(last(status ORDER BY logged_at, event_id) FILTER (code <> 'Q011'),
                if(invocation_id IN (SELECT invocation_id FROM invocation_summary)
                   OR min(start_time) < TIMESTAMP '2025-03-14 23:30:00', 'unknown', 'running')) AS final_status,
       min(start_time) AS start_time, max(end_time) AS end_time, max(duration) AS duration_s,
       first(thread_name ORDER BY logged_at, event_id) AS thread
FROM node_steps
WHERE model_name <> ''
GROUP BY is_test, invocation_id, entity, model_name
