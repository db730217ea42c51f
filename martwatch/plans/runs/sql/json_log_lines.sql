-- The distinct lines that are JSON objects, with their own time stamp where it is readable.
WITH objects AS (
    SELECT DISTINCT event_id, timezone('UTC', logged_at) AS logged_at, log_stream, message,
           try_cast(message AS JSON) AS line
    FROM run_log_lines
)
SELECT *, line ->> '$.info.ts' AS stamp_text,
       timezone('UTC', try_cast(stamp_text || if(stamp_text SIMILAR TO '.*T[0-9:.]+', 'Z', '') AS TIMESTAMPTZ)) AS stamp
FROM objects
WHERE json_type(line) = 'OBJECT'
