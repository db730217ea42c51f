-- The row counts that builds log, each with the one before it for the same relation.
WITH reports AS (
    SELECT event_id, logged_at, coalesce(line ->> '$.info.invocation_id', '') AS invocation_id,
           string_split(line ->> '$.info.msg', '|') AS parts
    FROM json_log_lines
    WHERE (line ->> '$.info.msg') SIMILAR TO 'ROW_COUNT [|] [^|]+ [|] rows: [0-9]{1,18}'
)
SELECT event_id, parts[2][2:-2] AS relation, row_number() OVER history AS position, logged_at, invocation_id,
       parts[3][8:]::BIGINT AS row_count, lag(row_count) OVER history AS previous_count,
       row_count - lag(row_count) OVER history AS row_change, lead(event_id) OVER history IS NULL AS is_latest
FROM reports
WINDOW history AS (PARTITION BY parts[2] ORDER BY logged_at, event_id)
