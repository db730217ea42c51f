-- One version per record whose contact details differ from those of the customer's previous record.
WITH opening AS (
    SELECT * FROM src_customers
    QUALIFY [first_name, last_name, email, phone, address, city, state, zip_code] IS DISTINCT FROM
        lag([first_name, last_name, email, phone, address, city, state, zip_code])
            OVER (PARTITION BY customer_id ORDER BY extract_date, row_id)
)
SELECT * EXCLUDE (extract_date, created_at, updated_at), extract_date AS effective_date,
       lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date, row_id) AS end_date,
       if(end_date IS NULL, 'Y', 'N') AS is_current,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM opening
