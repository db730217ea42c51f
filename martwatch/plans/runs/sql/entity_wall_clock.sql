-- Each entity's time from first start to last end, over its invocations.
WITH done AS (
    SELECT * FROM model_run_status WHERE final_status <> 'running'
), clocks AS (
    SELECT entity, (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1e6 AS seconds,
           count(*) FILTER (final_status = 'error') AS errors
    FROM done GROUP BY entity, invocation_id
)
SELECT entity, (SELECT count(DISTINCT model_name) FROM done WHERE done.entity = clocks.entity) AS model_count,
       sum(errors)::BIGINT AS error_count,
       count(seconds) AS runs, avg(seconds) AS avg_s, min(seconds) AS min_s, max(seconds) AS max_s
FROM clocks
GROUP BY entity
