-- The failed model runs with their last error text.
SELECT invocation_id, entity, model_name, start_time, thread,
       coalesce((SELECT last(error_message ORDER BY logged_at, event_id) FROM node_steps s
                 WHERE s.invocation_id = m.invocation_id AND s.model_name = m.model_name AND s.error_message <> ''),
                '') AS error_message
FROM model_run_status m
WHERE final_status = 'error'
