-- Each entity's metrics, from its roll-up rows if it has any.
SELECT entity, metric_name, unit, category,
       avg(value) AS average, max(value) AS peak, sum(value) AS total, count(*) AS samples
FROM (SELECT * FROM metric_series_enriched QUALIFY run_id_type = min(run_id_type) OVER (PARTITION BY entity))
GROUP BY ALL
