-- The session series with what is known of each metric.
SELECT s.*, coalesce(label, metric_name) AS label, coalesce(unit, '') AS unit, coalesce(category, 'Other') AS category
FROM session_metric_series s LEFT JOIN known_metrics USING (metric_name)
