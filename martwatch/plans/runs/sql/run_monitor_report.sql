-- The totals of the report week, from nothing but the lines logged in it.
WITH logged AS (
    SELECT e.*, f.status FROM run_log_events e LEFT JOIN node_finishes f USING (event_id)
    WHERE logged_at BETWEEN '2025-03-08' AND '2025-03-15'
), closed AS (
    SELECT invocation_id, min(event_time) AS start_time, max(event_time) AS end_time
    FROM logged GROUP BY invocation_id HAVING bool_or(code = 'Z038')
), steps AS (
    SELECT *, if(code = 'Q011', NULL, event_time) AS end_time,
           coalesce(last_value(if(code = 'Q011', [event_time], NULL) IGNORE NULLS)
                        OVER (PARTITION BY invocation_id, unique_id ORDER BY logged_at, event_id),
                    [event_time])[1] AS start_time
    FROM logged WHERE code IN ('Q011', 'Q012', 'Q007') AND unique_id <> ''
), kept AS (
    SELECT * FROM (SELECT * FROM steps UNION ALL BY NAME SELECT * FROM closed)
    WHERE start_time IS NULL OR start_time BETWEEN '2025-03-08' AND '2025-03-15'
), nodes AS (
    SELECT resource_type = 'test' AS is_test, entity,
           coalesce(last(status ORDER BY logged_at, event_id) FILTER (code <> 'Q011'),
                    if(invocation_id IN (SELECT invocation_id FROM closed)
                       OR min(start_time) < TIMESTAMP '2025-03-14 23:30:00', 'unknown', 'running')) AS outcome
    FROM kept WHERE model_name <> '' GROUP BY is_test, invocation_id, entity, model_name
)
SELECT count(*) FILTER (NOT is_test) AS total_models,
       count(*) FILTER (NOT is_test AND outcome = 'OK') AS ok_models,
       count(*) FILTER (NOT is_test AND outcome = 'error') AS error_models,
       count(*) FILTER (NOT is_test AND outcome = 'skipped') AS skipped_models,
       count(*) FILTER (NOT is_test AND outcome = 'running') AS running_models,
       count(*) FILTER (NOT is_test AND outcome = 'unknown') AS unknown_models,
       count(DISTINCT entity) FILTER (NOT is_test) AS entities,
       count(*) FILTER (is_test) AS total_tests,
       count(*) FILTER (is_test AND outcome = 'OK') AS tests_passed,
       count(*) FILTER (is_test AND outcome = 'error') AS tests_failed,
       total_tests - tests_passed - tests_failed AS tests_other,
       (SELECT min(start_time) FROM kept) AS data_from,
       (SELECT max(end_time) FROM kept) AS data_to
FROM nodes
