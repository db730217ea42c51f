-- The distinct lines that mention a run event.
SELECT DISTINCT event_id, timezone('UTC', logged_at) AS logged_at, log_stream, message
FROM run_log_lines
WHERE regexp_matches(message, 'Q011|Q012|Q007|Z038|container_start')
