-- Every version of every customer: each version leads to the first later row that differs from it.
WITH RECURSIVE counted AS (
    SELECT * FROM src_customers
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, extract_date)
), successors AS (
    SELECT v.row_id, arg_min(r.row_id, r.extract_date) AS next_id, min(r.extract_date) AS end_date
    FROM counted v JOIN counted r ON r.customer_id = v.customer_id AND r.extract_date > v.extract_date
    WHERE r.updated_at > v.updated_at OR r.first_name <> v.first_name OR r.last_name <> v.last_name
       OR r.email <> v.email OR r.phone <> v.phone OR r.address <> v.address OR r.city <> v.city
       OR r.state <> v.state OR r.zip_code <> v.zip_code OR r.status <> v.status
    GROUP BY v.row_id
), opened AS (
    SELECT arg_min(row_id, extract_date) AS row_id FROM counted GROUP BY customer_id
    UNION ALL
    SELECT next_id FROM opened JOIN successors USING (row_id)
)
SELECT counted.* EXCLUDE (row_id, extract_date, created_at, updated_at),
       extract_date AS effective_date, end_date, if(end_date IS NULL, 'Y', 'N') AS is_current,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM counted JOIN opened USING (row_id) LEFT JOIN successors USING (row_id)
