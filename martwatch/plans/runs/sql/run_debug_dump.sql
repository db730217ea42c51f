-- The size of each dumped data set.
WITH of_nodes AS (
    SELECT * FROM run_log_records WHERE record_type IN ('MODEL_START', 'MODEL_END', 'STATUS') AND model_name <> ''
)
SELECT 'raw_events' AS dataset, count(*) AS row_count FROM raw_event_lines
UNION ALL SELECT 'all_records', count(*) FROM run_log_records
UNION ALL SELECT 'model_records', count(*) FROM of_nodes WHERE resource_type <> 'test'
UNION ALL SELECT 'test_records', count(*) FROM of_nodes WHERE resource_type = 'test'
UNION ALL SELECT 'classified_models', count(*) FROM model_run_status
UNION ALL SELECT 'classified_tests', count(*) FROM data_test_run_status
UNION ALL SELECT 'session_metrics', count(*) FROM session_metric_series
