-- One current version per customer of the newest extract.
SELECT * EXCLUDE (row_id, extract_date, created_at, updated_at),
       extract_date AS effective_date, NULL::DATE AS end_date, 'Y' AS is_current,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM src_customers
WHERE extract_date = (SELECT max(extract_date) FROM src_customers)
QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
