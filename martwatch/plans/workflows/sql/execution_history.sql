-- Each execution as its latest poll shows it.
WITH latest AS (
    SELECT *,
        timezone('UTC', try_cast(start_date || if(start_date SIMILAR TO '.*T[0-9:.]+', 'Z', '') AS TIMESTAMPTZ))
            AS start_time,
        timezone('UTC', try_cast(stop_date || if(stop_date SIMILAR TO '.*T[0-9:.]+', 'Z', '') AS TIMESTAMPTZ))
            AS stop_time
    FROM execution_polls
    QUALIFY row_number() OVER (PARTITION BY execution_arn ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT state_machine_arn,
       regexp_extract(state_machine_arn, '(^|:)(raw-to-base|base-to-prepared)-([^:]*)-eu-west-1$', 3) AS environment,
       execution_arn, name AS execution_name, status, start_time, stop_time,
       (epoch_us(stop_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
       if(status IN ('FAILED', 'TIMED_OUT'), coalesce(error, ''), '') AS error_name,
       if(status IN ('FAILED', 'TIMED_OUT'), coalesce(cause, ''), '') AS error_cause
FROM latest
WHERE start_time IS NOT NULL
