-- The span and first closing message of each finished invocation.
SELECT invocation_id, min(event_time) AS start_time, max(event_time) AS end_time,
       round((epoch_us(end_time) - epoch_us(start_time)) / 10000) / 100 AS total_duration_s,
       first(status_message ORDER BY logged_at, event_id) FILTER (code = 'Z038') AS status_message
FROM events_with_lines
GROUP BY invocation_id
HAVING bool_or(code = 'Z038')
