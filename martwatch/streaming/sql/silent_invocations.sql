-- The invocations without run totals whose last line of any kind is over half an hour old.
SELECT line ->> '$.info.invocation_id' AS invocation_id, min(logged_at) AS active_from, max(logged_at) AS last_heard
FROM json_log_lines
WHERE invocation_id <> ''
GROUP BY invocation_id
HAVING count(*) FILTER ((line ->> '$.info.code') = 'Z038') = 0 AND last_heard < TIMESTAMP '2025-03-14 23:30:00'
