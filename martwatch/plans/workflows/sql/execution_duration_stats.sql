-- The known durations of each environment.
SELECT environment, count(*) AS executions, min(duration_seconds) AS min_s, max(duration_seconds) AS max_s,
       avg(duration_seconds) AS avg_s, median(duration_seconds) AS median_s
FROM execution_history
WHERE duration_seconds IS NOT NULL
GROUP BY environment
