-- Five statistics of each gauge per five minutes.
SELECT job_name, job_run_id, metric_name, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', sampled_at)) AS bucket_start,
       avg(value) AS average, max(value) AS maximum, min(value) AS minimum, sum(value) AS total,
       count(*) AS sample_count
FROM metric_samples
WHERE metric_type = 'gauge' AND job_run_id IS NOT NULL AND isfinite(value)
GROUP BY ALL
