-- Completed model runs by status.
SELECT final_status, count(*) AS models FROM model_run_status WHERE final_status <> 'running' GROUP BY final_status
