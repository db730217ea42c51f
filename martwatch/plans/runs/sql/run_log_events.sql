-- The run events.
SELECT * EXCLUDE (status_message, message, line) FROM events_with_lines
