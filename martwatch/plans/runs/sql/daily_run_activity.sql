-- The exact figures that the daily activity job estimates.
SELECT logged_at::DATE AS log_date, count(*) AS event_count, count(DISTINCT invocation_id) AS invocations,
       count(DISTINCT entity) AS entities, count(DISTINCT unique_id) AS nodes
FROM node_steps
GROUP BY log_date
