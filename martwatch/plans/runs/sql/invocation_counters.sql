-- The finishes of each invocation by outcome.
SELECT e.invocation_id, count(*) FILTER (status = 'OK') AS passed, count(*) FILTER (status = 'error') AS failed,
       count(*) FILTER (status = 'skipped') AS skipped, bool_or(code = 'Z038') AS completed
FROM run_log_events e LEFT JOIN node_finishes USING (event_id)
WHERE e.invocation_id <> ''
GROUP BY e.invocation_id
