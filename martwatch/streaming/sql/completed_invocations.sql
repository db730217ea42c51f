-- The first line of run totals of each invocation.
SELECT invocation_id, logged_at AS completed_at, status_message
FROM events_with_lines
WHERE code = 'Z038'
QUALIFY row_number() OVER (PARTITION BY invocation_id ORDER BY logged_at, event_id) = 1
