-- Each customer's versions, numbered from the newest.
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC))::INT AS position,
       (count(*) OVER (PARTITION BY customer_id))::INT AS versions,
       effective_date, end_date, is_current, first_name, last_name, address, city, state, zip_code, status
FROM dim_customers
