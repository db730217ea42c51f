-- Durations and success rate of each business data entity.
SELECT bde_name, count(duration_seconds) AS execution_count, avg(duration_seconds) AS avg_duration,
       min(duration_seconds) AS min_duration, max(duration_seconds) AS max_duration,
       median(duration_seconds) AS median_duration, avg(if(status = 'SUCCEEDED', 100, 0)) AS success_rate
FROM executions_with_bde
GROUP BY bde_name
HAVING execution_count > 0
