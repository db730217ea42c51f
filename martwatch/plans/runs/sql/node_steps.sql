-- The starts and finishes of named nodes, with their times.
SELECT e.*, if(code = 'Q011', event_time, f.start_time) AS start_time, end_time, duration, status, error_message
FROM run_log_events e LEFT JOIN node_finishes f USING (event_id)
WHERE code IN ('Q011', 'Q012', 'Q007') AND e.unique_id <> ''
