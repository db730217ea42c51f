-- Every version of every product: each version leads to the first later row that differs from it.
WITH RECURSIVE counted AS (
    SELECT * FROM src_products
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, extract_date)
), successors AS (
    SELECT v.row_id, arg_min(r.row_id, r.extract_date) AS next_id, min(r.extract_date) AS end_date
    FROM counted v JOIN counted r ON r.product_id = v.product_id AND r.extract_date > v.extract_date
    WHERE r.updated_at > v.updated_at OR r.name <> v.name OR r.category <> v.category OR r.price <> v.price
       OR r.cost <> v.cost OR r.supplier <> v.supplier OR r.status <> v.status
    GROUP BY v.row_id
), opened AS (
    SELECT arg_min(row_id, extract_date) AS row_id FROM counted GROUP BY product_id
    UNION ALL
    SELECT next_id FROM opened JOIN successors USING (row_id)
)
SELECT counted.* EXCLUDE (row_id, extract_date, stock_quantity, created_at, updated_at),
       extract_date AS effective_date, end_date, if(end_date IS NULL, 'Y', 'N') AS is_current,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM counted JOIN opened USING (row_id) LEFT JOIN successors USING (row_id)
