-- The first ten thousand lines that mention a run event.
SELECT event_id, (row_number() OVER (ORDER BY logged_at, event_id))::INT AS position, logged_at, log_stream, message
FROM raw_event_lines
QUALIFY position <= 10000
