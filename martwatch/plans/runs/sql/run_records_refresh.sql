-- The distinct records, cut back to a quarter of an hour if they reach back more than half an hour.
SELECT DISTINCT * FROM run_log_records
WHERE start_time IS NULL OR start_time >= TIMESTAMP '2025-03-14 23:45:00'
   OR NOT EXISTS (SELECT 1 FROM run_log_records WHERE start_time < TIMESTAMP '2025-03-14 23:30:00')
