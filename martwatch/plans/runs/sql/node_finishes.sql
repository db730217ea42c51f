-- Each finish with the last start of its node before it.
WITH paired AS (
    SELECT f.event_id, f.invocation_id, f.unique_id, f.code, f.line,
           if(s.event_id IS NULL, f.event_time, s.event_time) AS start_time, f.event_time AS end_time,
           coalesce(f.line ->> '$.data.node_info.node_status', '') AS written
    FROM events_with_lines f
    LEFT JOIN events_with_lines s ON s.code = 'Q011' AND s.invocation_id = f.invocation_id
        AND s.unique_id = f.unique_id AND (s.logged_at, s.event_id) < (f.logged_at, f.event_id)
    WHERE f.code IN ('Q012', 'Q007') AND f.unique_id <> ''
    QUALIFY row_number() OVER (PARTITION BY f.event_id ORDER BY s.logged_at DESC, s.event_id DESC) = 1
)
SELECT event_id, invocation_id, unique_id, start_time, end_time,
       round((epoch_us(end_time) - epoch_us(start_time)) / 10000) / 100 AS duration,
       CASE WHEN lower(written) IN ('success', 'pass', '') THEN 'OK'
            WHEN lower(written) IN ('error', 'fail') THEN 'error'
            WHEN lower(written) = 'skipped' THEN 'skipped' ELSE written END AS status,
       if(status <> 'error', '', coalesce(nullif(if(code = 'Q012', line ->> '$.data.run_result.message', ''), ''),
                                          nullif(line ->> '$.data.description', ''), line ->> '$.info.msg', '')
       ) AS error_message
FROM paired
