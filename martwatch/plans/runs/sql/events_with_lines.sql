-- The run events, each still with its line.
WITH kept AS (
    SELECT event_id, logged_at, log_stream, message, 'container_start' AS code, logged_at AS event_time,
           '{}'::JSON AS line
    FROM json_log_lines WHERE (line ->> 'event') = 'container_start'
    UNION ALL
    SELECT event_id, logged_at, log_stream, message, line ->> '$.info.code',
           if(stamp_text IS NULL, logged_at, stamp), line
    FROM json_log_lines
    WHERE (line ->> 'event') IS DISTINCT FROM 'container_start'
      AND (line ->> '$.info.code') IN ('Q011', 'Q012', 'Q007', 'Z038') AND (line ->> '$.info.invocation_id') <> ''
)
SELECT event_id, logged_at, log_stream, code,
       coalesce(line ->> '$.info.invocation_id', '') AS invocation_id,
       event_time,
       coalesce(line ->> '$.info.thread_name', '') AS thread_name,
       coalesce(line ->> '$.data.node_info.unique_id', '') AS unique_id,
       split_part(unique_id, '.', -1) AS model_name,
       CASE WHEN unique_id LIKE '%.%.%.%.%' THEN regexp_replace(split_part(unique_id, '.', -2), '_transform$', '')
            WHEN unique_id LIKE '%.%.%' THEN regexp_replace(model_name, '^(stg_|int_|dim_|fact_)', '')
            ELSE '' END AS entity,
       coalesce(line ->> '$.data.node_info.resource_type',
                CASE WHEN code = 'Q007' THEN 'test' WHEN code IN ('Q011', 'Q012') THEN 'model' ELSE '' END
       ) AS resource_type,
       coalesce(line ->> '$.data.node_info.materialized', '') AS "materialized",
       coalesce(line ->> '$.data.stat_line', line ->> '$.info.msg', '') AS status_message,
       message, line
FROM kept
