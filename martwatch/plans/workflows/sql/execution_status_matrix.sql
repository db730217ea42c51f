-- Executions by environment and status.
SELECT environment, status, count(*) AS executions FROM execution_history GROUP BY ALL
