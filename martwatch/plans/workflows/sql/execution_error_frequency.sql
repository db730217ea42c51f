-- Errors from the most frequent.
SELECT error_name, count(*) AS executions, row_number() OVER (ORDER BY count(*) DESC, error_name) AS position
FROM execution_history
WHERE status IN ('FAILED', 'TIMED_OUT')
GROUP BY error_name
