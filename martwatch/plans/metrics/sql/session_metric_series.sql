-- The bucket means of build sessions and of their jobs' roll-ups.
WITH sessions AS (
    SELECT job_name, job_run_id, metric_name, bucket_start,
           CASE WHEN starts_with(job_run_id, 'wh_build_')
                THEN coalesce(nullif(regexp_replace(job_run_id[10:], '_[0-9]{8}$', ''), ''), job_run_id)
                WHEN starts_with(job_run_id, 'legacy-session__') THEN 'legacy-session' ELSE job_name END AS entity,
           'session' AS run_id_type, average AS value
    FROM metric_buckets
    WHERE starts_with(job_run_id, 'wh_build') OR starts_with(job_run_id, 'legacy-session__')
)
SELECT * FROM sessions
UNION ALL
SELECT job_name, job_run_id, metric_name, bucket_start, entity, 'ALL', average
FROM metric_buckets
JOIN (SELECT job_name, arg_min(entity, job_run_id) AS entity FROM sessions GROUP BY job_name) USING (job_name)
WHERE job_run_id = 'ALL'
