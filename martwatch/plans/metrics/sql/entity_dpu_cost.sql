-- Each entity's cost at the current worker type.
SELECT entity, (SELECT billed_type FROM latest_run_config) AS billed_type,
       sum((value + 1) * 300 / 3600 * (SELECT dpu_per_worker FROM latest_run_config)) AS dpu_hours,
       sum((value + 1) * 300 / 3600 * (SELECT dpu_per_worker FROM latest_run_config)) * 0.44 AS cost,
       avg(value) AS avg_executors, max(value) AS peak_executors
FROM active_executors
GROUP BY entity
